"""Jobs that write a set of reports from a single snapshot of the inputs."""

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model.warehouse import Model
from pitchmart.operators.profile import compute_control_totals
from pitchmart.reports import olap
from pitchmart.storage.tables import Store

# The column of each output that is summed as a control total, to verify that the write was complete.
CONTROL_COLUMNS = {
    "round_result_cube": "total_goals",
    "points_grouping_sets": "total_points",
    "points_pivot": f"month_{olap.PIVOT_MONTHS[0]}",
    "home_away_split": "total_goals_for",
    "standings": "rank_pos",
    "running_totals": "running_points",
    "home_goal_stats": "max_goals",
    "matches_report": "total_goals",
    "team_matches_report": "points",
    "points_by_team": "total_points",
    "goals_by_month": "goals_for",
}


def run_analytical_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven analytical reports, each to its own table, and return their control totals.

    All seven read the same input files, and none becomes visible to readers unless all were written.
    Each report's files preserve its sort order.
    """
    model = Model.from_landing(spark, data_dir)
    fact_matches = model.fact_matches
    fact_team_matches = model.fact_team_matches
    hit_directory = model.hit_directory
    reports = {
        "round_result_cube": olap.build_round_result_cube(fact_matches),
        "points_grouping_sets": olap.build_points_grouping_sets(fact_team_matches),
        "points_pivot": olap.build_points_pivot(fact_team_matches),
        "home_away_split": olap.compute_home_away_split(fact_team_matches),
        "standings": lambda: olap.compute_standings(fact_team_matches),
        "running_totals": lambda: olap.compute_running_totals(fact_team_matches),
        "home_goal_stats": lambda: olap.compute_home_goal_stats(
            olap.compute_home_goals_by_club(fact_matches, hit_directory)
        ),
    }
    return compute_control_totals(
        Store(spark, output_dir).replace(reports), CONTROL_COLUMNS, "report"
    )


def refresh_dashboard_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the datasets for the dashboard's match listing, team grid and two charts, and return control totals.

    All four read the same input files, so the dashboard pages are consistent. The listing and the grid
    include scheduled matches.
    """
    model = Model.from_landing(spark, data_dir)
    datasets = {
        "matches_report": model.resolved_matches,
        "team_matches_report": model.fact_team_matches,
        "points_by_team": olap.points_by_team(model.fact_team_matches),
        "goals_by_month": olap.goals_by_month(model.fact_matches),
    }
    return compute_control_totals(
        Store(spark, output_dir).replace(datasets), CONTROL_COLUMNS, "dataset"
    )
