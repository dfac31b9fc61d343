"""OLAP reports over the star schema, using raw team names and all played match records without deduplication."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    stddev_samp,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from pitchmart.functions.dates import year_month_columns
from pitchmart.model.resolution import SPELLING_KEY, spelling_key_columns
from pitchmart.model.star import TEAM_MONTH_KEY, filter_played
from pitchmart.operators.joins import lookup_join, plain_lookup_join
from pitchmart.operators.ranking import get_top_ranked, with_ranks
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.storage.scratch import checkpoint

ALL_RESULTS = "ALL_RESULTS"
PIVOT_YEAR = 2025
PIVOT_MONTHS = (8, 9, 10, 11, 12)
QUANTILE_ACCURACY = 100_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def build_round_result_cube(match_fact: DataFrame) -> DataFrame:
    """Build a cube of match counts and goals by matchday label and result.

    Matches without a label are excluded, so a null label always marks a subtotal across matchdays.
    """
    labelled_df = filter_played(match_fact).where(col("round").isNotNull())
    goals = zeroifnull("ft_home").cast("long") + zeroifnull("ft_away")
    agg_df = labelled_df.groupBy("round", "result").agg(
        count("*").alias("matches"), F.sum(goals).alias("goals")
    )
    cube_df = agg_df.cube("round", "result").agg(
        F.sum("matches").alias("no_matches"), F.sum("goals").alias("total_goals")
    )
    return cube_df.fillna({"result": ALL_RESULTS}).orderBy("round", "result")


def build_points_grouping_sets(team_fact: DataFrame) -> DataFrame:
    """Sum points per team and month, per team, and overall. With no grouping ID, null keys look like subtotals."""
    points_df = filter_played(team_fact).select(
        "team_name", *year_month_columns("match_date"), "points"
    )
    grouped = points_df.groupingSets(
        [TEAM_MONTH_KEY, ["team_name"], []], *TEAM_MONTH_KEY
    )
    return grouped.agg(F.sum("points").alias("total_points")).orderBy(*TEAM_MONTH_KEY)


def build_points_pivot(
    team_fact: DataFrame, year: int = PIVOT_YEAR, months: Sequence[int] = PIVOT_MONTHS
) -> DataFrame:
    """Pivot points by month for each team that played in `year`. Null means no matches and 0 means no points."""
    year_df = filter_played(team_fact).where(
        col("match_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    month_cols = (
        F.sum(when(F.month("match_date") == month, col("points"))).alias(
            f"month_{month}"
        )
        for month in months
    )
    return year_df.groupBy("team_name").agg(*month_cols).orderBy("team_name")


def compute_home_away_split(team_fact: DataFrame) -> DataFrame:
    """Sum each team's points and goals by venue, labelled `HOME_STATS` or `AWAY_STATS`."""
    sum_cols = (
        F.sum(name).alias(f"total_{name}")
        for name in ("points", "goals_for", "goals_against")
    )
    totals_df = filter_played(team_fact).groupBy("venue", "team_name").agg(*sum_cols)
    labelled_df = totals_df.select(
        concat("venue", lit("_STATS")).alias("venue_type"), *totals_df.columns[1:]
    )
    return labelled_df.orderBy("venue_type", desc("total_points"), "team_name")


def compute_team_totals(team_fact: DataFrame) -> DataFrame:
    """Compute each team's `total_points` and `goal_diff`."""
    return (
        filter_played(team_fact)
        .groupBy("team_name")
        .agg(
            F.sum("points").alias("total_points"),
            (F.sum("goals_for") - F.sum("goals_against")).alias("goal_diff"),
        )
    )


def compute_standings(team_fact: DataFrame) -> DataFrame:
    """Return all teams sorted by points, then goal difference, with rank, dense rank and row number."""
    return with_ranks(
        compute_team_totals(team_fact),
        scores=["total_points", "goal_diff"],
        tiebreak=["team_name"],
    )


def compute_top_standings(team_fact: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of `compute_standings` without ranking the remaining teams."""
    return get_top_ranked(
        compute_team_totals(team_fact),
        limit,
        scores=["total_points", "goal_diff"],
        tiebreak=["team_name"],
    )


def compute_running_totals(team_fact: DataFrame) -> DataFrame:
    """Compute each team's cumulative points and goals, sorted by team and date.

    Matches on the same date are ordered by points and goals to keep the totals deterministic.
    """
    order_cols = ["match_date", "points", "goals_for"]
    team_blocks = partition_into_blocks(
        filter_played(team_fact).select("team_name", *order_cols),
        ["team_name"],
        order_cols,
    )
    return team_blocks.with_running_sums(
        running_points="points", running_goals_for="goals_for"
    )


def compute_home_goals_by_club(
    match_fact: DataFrame, hit_directory: DataFrame
) -> DataFrame:
    """Sum resolved home rows and goals per registered club name, falling back to the raw name if unmatched.

    Where name resolution would fan out, the match is weighted by its hit count instead of being duplicated.
    """
    hits_df = checkpoint(hit_directory)
    fanout_df = (
        hits_df.groupBy(*SPELLING_KEY)
        .agg(F.sum("hits").alias("hits"))
        .where(col("hits") > 1)
    )
    scored_df = match_fact.where(col("ft_home").isNotNull())
    weighted_df = lookup_join(
        scored_df, fanout_df, SPELLING_KEY, {"away_": spelling_key_columns("away_team")}
    )

    away_hits = coalesce("away_hits", lit(1))
    home_hits = coalesce("hits", lit(1))
    home_totals_df = weighted_df.groupBy("home_team").agg(
        F.sum(away_hits).alias("rows"), F.sum(away_hits * col("ft_home")).alias("goals")
    )
    return (
        plain_lookup_join(
            home_totals_df,
            hits_df,
            SPELLING_KEY,
            {"": spelling_key_columns("home_team")},
        )
        .groupBy(coalesce("team_pg", "home_team").alias("team_name"))
        .agg(
            F.sum(home_hits * col("rows")).alias("home_rows"),
            F.sum(home_hits * col("goals")).alias("total_goals_home"),
        )
    )


def compute_home_goal_stats(club_totals: DataFrame) -> DataFrame:
    """Return one row of summary statistics for `compute_home_goals_by_club`. Quartiles are not interpolated."""
    goals = col("total_goals_home")
    quartiles = percentile_approx(goals, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return club_totals.agg(
        F.round(avg(goals), 2).alias("avg_goals"),
        quartiles[1].alias("median_goals"),
        F.min(goals).alias("min_goals"),
        F.max(goals).alias("max_goals"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
        F.round(stddev_samp(goals), 2).alias("stddev_goals"),
        F.round(var_samp(goals), 2).alias("variance_goals"),
    )


def points_by_team(team_fact: DataFrame) -> DataFrame:
    """Return the total points of every team that played, in descending order."""
    totals_df = (
        filter_played(team_fact)
        .groupBy("team_name")
        .agg(F.sum("points").alias("total_points"))
    )
    return totals_df.orderBy(desc("total_points"), "team_name")


def goals_by_month(match_fact: DataFrame) -> DataFrame:
    """Sum goals per calendar month, counting each goal once. The total is null if all the month's scores are null."""
    goals = coalesce(col("ft_home").cast("long") + col("ft_away"), "ft_home", "ft_away")
    monthly_df = (
        filter_played(match_fact)
        .groupBy(*year_month_columns("match_date"))
        .agg(F.sum(goals).alias("goals_for"))
    )
    return monthly_df.orderBy("year_val", "month_val")


def estimate_active_teams(match_fact: DataFrame) -> DataFrame:
    """Estimate the number of distinct team names and home/away pairings per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the higher rollup levels.
    """

    def build_sketch(*columns: str):
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    monthly_df = (
        filter_played(match_fact)
        .dropna(subset=["home_team", "away_team", "match_date"])
        .groupBy(*year_month_columns("match_date"))
        .agg(
            count("*").alias("matches"),
            hll_union(build_sketch("home_team"), build_sketch("away_team")).alias(
                "teams"
            ),
            build_sketch("home_team", "away_team").alias("pairings"),
        )
    )
    return monthly_df.rollup("year_val", "month_val").agg(
        F.sum("matches").alias("no_matches"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("teams", "pairings")
        ),
    )
