"""The star schema: three dimensions, two fact tables and a monthly aggregate.

Match records are not deduplicated, and their team names are not normalized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    get,
    lit,
    try_add,
    when,
    zeroifnull,
)

from pitchmart import schemas
from pitchmart.functions import scores
from pitchmart.functions.dates import parse_day, round_number, year_month_columns
from pitchmart.functions.names import normalize

TEAM_MONTH_KEY = ["team_name", "year_val", "month_val"]
TEAM_MONTH_MEASURES = ["matches_played", "goals_for", "goals_against", "points"]


def dim_calendar(matches: DataFrame) -> DataFrame:
    """Return the distinct match dates, plus one all-null row if any date is unparseable."""
    dates = matches.select(parse_day("date").alias("day_val")).distinct()
    return dates.select(
        "day_val",
        *year_month_columns("day_val"),
        date_format("day_val", "yyyy-MM").alias("year_month"),
    )


def dim_teams(teams: DataFrame) -> DataFrame:
    """Return distinct team records with their normalized name. Teams with the same name remain separate rows."""
    return (
        teams.select(*schemas.TEAM_RECORD.names)
        .distinct()
        .withColumn("team_name_norm", normalize("teamLongName"))
    )


def dim_round(matches: DataFrame) -> DataFrame:
    """Return distinct matchday labels with their parsed round number."""
    return (
        matches.select("round").distinct().withColumn("round_no", round_number("round"))
    )


def goal_columns() -> list[Column]:
    """Extract `ht_home`, `ht_away`, `ft_home` and `ft_away` from the nested score; missing elements become null."""
    return [
        get(f"score.{period}", index).alias(f"{period}_{side}")
        for period in ("ht", "ft")
        for index, side in enumerate(("home", "away"))
    ]


def fact_matches(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one flattened row per match record, with the `keep` columns first.

    A match is played if its full-time array is non-null, regardless of its date or the array's contents.
    `total_goals` is null on 32-bit integer overflow.
    """
    flattened = matches.select("*", *goal_columns())
    has_score = col("score.ft").isNotNull()
    return flattened.select(
        *keep,
        "round",
        parse_day("date").alias("match_date"),
        col("time").alias("match_time"),
        col("team1").alias("home_team"),
        col("team2").alias("away_team"),
        "ht_home",
        "ht_away",
        "ft_home",
        "ft_away",
        try_add(zeroifnull("ft_home"), zeroifnull("ft_away")).alias("total_goals"),
        when(has_score, scores.match_result("ft_home", "ft_away")).alias("result"),
        when(has_score, scores.PLAYED).otherwise(scores.SCHEDULED).alias("match_state"),
    )


def fact_team_matches(
    fact: DataFrame,
    keep: Sequence[str] = (),
    rule: scores.PointsRule = scores.DEFAULT_POINTS_RULE,
) -> DataFrame:
    """Unpivot each match into one row per team. Neither team earns points if the score is incomplete."""
    team_columns = scores.explode_home_away(
        team_name=("home_team", "away_team"),
        opponent=("away_team", "home_team"),
        venue=(lit(scores.HOME), lit(scores.AWAY)),
        goals_for=("ft_home", "ft_away"),
        goals_against=("ft_away", "ft_home"),
    )
    return fact.select("*", team_columns).select(
        *keep,
        "match_date",
        "round",
        "team_name",
        "opponent",
        "venue",
        "goals_for",
        "goals_against",
        scores.team_points(rule).alias("points"),
        scores.team_result().alias("team_result"),
        "match_state",
    )


def filter_played(fact: DataFrame) -> DataFrame:
    """Filter either fact table to played matches."""
    return fact.where(col("match_state") == scores.PLAYED)


def agg_team_month(team_fact: DataFrame) -> DataFrame:
    """Aggregate played matches, goals and points by team and calendar month."""
    sums = (
        F.sum(name).alias(name) for name in ("goals_for", "goals_against", "points")
    )
    grouped = filter_played(team_fact).groupBy(
        "team_name", *year_month_columns("match_date")
    )
    return grouped.agg(count("*").alias("matches_played"), *sums)
