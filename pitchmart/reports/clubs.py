"""Club-level reports across competitions and seasons."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from pitchmart.functions.scores import DRAW, LOSS, WIN
from pitchmart.model.archive import archive_sides
from pitchmart.model.fixtures import unpivot_fixtures
from pitchmart.model.resolution import SPELLING_KEY, spelling_key_columns
from pitchmart.operators.joins import lookup_join, plain_lookup_join
from pitchmart.operators.ranking import with_rank
from pitchmart.operators.runs import compute_run_lengths
from pitchmart.operators.windows import partition_into_blocks

FORM_MATCHES = 5
WORKLOAD_WINDOW_DAYS = 14


def compute_resolved_standings(
    results: DataFrame, club_directory: DataFrame
) -> DataFrame:
    """Compute overall standings, merging each club's name variants. An unresolved name gets its own row with a null id."""
    totals_by_name = (
        unpivot_fixtures(results)
        .groupBy("team_name")
        .agg(
            count("*").alias("played"),
            F.sum("points").alias("total_points"),
            F.sum("goal_diff").alias("goal_diff"),
        )
    )
    totals_by_club = (
        plain_lookup_join(
            totals_by_name,
            club_directory,
            SPELLING_KEY,
            {"": spelling_key_columns("team_name")},
        )
        .groupBy(
            "team_api_id", coalesce("team_long_name", "team_name").alias("team_name")
        )
        .agg(*(F.sum(name).alias(name) for name in totals_by_name.columns[1:]))
    )
    return with_rank(totals_by_club, ["total_points", "goal_diff"])


def compute_head_to_head(archive_results: DataFrame) -> DataFrame:
    """Compute the head-to-head record of every pair of clubs that have met. `team_a` is the club with the smaller id."""
    sides = archive_sides(archive_results, "match_date").where(
        col("team_api_id") < col("opponent_id")
    )
    outcome = col("outcome")
    return sides.groupBy(
        col("team_api_id").alias("team_a"), col("opponent_id").alias("team_b")
    ).agg(
        count("*").alias("meetings"),
        count_if(outcome == WIN).alias("wins_a"),
        count_if(outcome == DRAW).alias("draws"),
        count_if(outcome == LOSS).alias("wins_b"),
        F.sum("goals_for").alias("goals_a"),
        F.sum("goals_against").alias("goals_b"),
        F.max("match_date").alias("last_meeting"),
    )


def compute_recent_form(results: DataFrame) -> DataFrame:
    """Compute each team's pre-match form: totals over its last five results, rest days and matches in the past 14 days."""
    day = unix_date("match_date").alias("day")
    sides = unpivot_fixtures(results, "record_id", day).select(
        "team_name", "day", "record_id", "points", "goal_diff"
    )
    by_team = partition_into_blocks(sides, ["team_name"], ["day", "record_id"])

    def build_form_columns(team_window: WindowSpec) -> dict[str, Column]:
        form_window = team_window.rowsBetween(-FORM_MATCHES, -1)
        return {
            "form_matches": count("*").over(form_window),
            "form_points": F.sum("points").over(form_window),
            "form_goal_diff": F.sum("goal_diff").over(form_window),
            "rest_days": col("day") - lag("day").over(team_window),
            "load": count("*").over(
                team_window.orderBy("day").rangeBetween(-WORKLOAD_WINDOW_DAYS, -1)
            ),
        }

    form = by_team.with_neighbours(build_form_columns, before=FORM_MATCHES)
    if by_team.split_keys is not None:
        # A date range can contain any number of rows, so teams split across blocks get their workload from daily counts.
        workload_window = (
            Window.partitionBy("team_name")
            .orderBy("day")
            .rangeBetween(-WORKLOAD_WINDOW_DAYS, -1)
        )
        daily_counts = by_team.split_rows().groupBy("team_name", "day").count()
        workloads = daily_counts.select(
            "team_name", "day", F.sum("count").over(workload_window).alias("whole_load")
        )
        form = lookup_join(form, workloads, ["team_name", "day"]).withColumn(
            "load", coalesce("whole_load", "load")
        )
    return form.select(
        "record_id",
        "team_name",
        date_from_unix_date("day").alias("match_date"),
        "form_matches",
        zeroifnull("form_points").alias("form_points"),
        zeroifnull("form_goal_diff").alias("form_goal_diff"),
        "rest_days",
        col("load").alias(f"matches_last_{WORKLOAD_WINDOW_DAYS}_days"),
    )


def compute_team_streaks(archive_results: DataFrame) -> DataFrame:
    """Compute each club's longest winning, unbeaten and losing streaks, and its current streak."""
    order_by = ["match_date", "id"]
    sides = archive_sides(
        archive_results.dropna(subset="match_date"), *order_by
    ).select("team_api_id", *order_by, "outcome")
    outcomes = [WIN, DRAW, LOSS]
    streak_conditions = {
        "unbeaten": col("outcome") != LOSS,
        **{outcome: col("outcome") == outcome for outcome in outcomes},
    }
    current_lengths = {outcome: col(outcome)["current"] for outcome in outcomes}
    return compute_run_lengths(
        sides, ["team_api_id"], order_by, streak_conditions
    ).select(
        "team_api_id",
        col(WIN)["longest"].alias("longest_wins"),
        col("unbeaten")["longest"].alias("longest_unbeaten"),
        col(LOSS)["longest"].alias("longest_losses"),
        coalesce(
            *(when(length > 0, outcome) for outcome, length in current_lengths.items())
        ).alias("current_result"),
        greatest(*current_lengths.values()).alias("current_length"),
    )
