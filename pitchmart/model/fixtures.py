"""The match feed, deduplicated to the latest record per fixture.

The feed sends separate records to schedule a fixture and to report, correct or annul its result. The
star schema counts all of them; league tables and ratings must count each fixture only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pitchmart.functions.dates import parse_day, season_start_year
from pitchmart.functions.scores import explode_home_away, goal_difference, team_points
from pitchmart.model.star import goal_columns
from pitchmart.operators.latest import latest_per_key
from pitchmart.sources.landing import read_landed

# The natural key of a fixture, using the feed's column names and the fact table's respectively.
FIXTURE_KEY = ["competition", "date_text", "team1", "team2"]
FLAT_FIXTURE_KEY = ["competition", "date_text", "home_team", "away_team"]
DELIVERY_COLUMNS = ["record_id", "competition", "received_at"]
ARRIVAL_ORDER = ["received_at", "record_id"]
SEASON_KEY = ["competition", "season"]


def get_latest_fixtures(feed: DataFrame) -> DataFrame:
    """Return the latest record for each fixture with two different teams and a parseable date."""
    return latest_versions(get_valid_fixtures(feed))


def latest_versions(flat_records: DataFrame) -> DataFrame:
    """Deduplicate by fixture key, keeping the most recently received record."""
    return latest_per_key(flat_records, FLAT_FIXTURE_KEY, ARRIVAL_ORDER)


def get_valid_fixtures(feed: DataFrame) -> DataFrame:
    """Flatten feed records with two different teams and a parseable date. `is_open` means no full-time score."""
    flattened = feed.where(col("team1") != col("team2")).select(
        *DELIVERY_COLUMNS,
        "round_label",
        "date_text",
        parse_day("date_text").alias("match_date"),
        col("team1").alias("home_team"),
        col("team2").alias("away_team"),
        *goal_columns(),
        col("score.ft").isNull().alias("is_open"),
    )
    return flattened.where(col("match_date").isNotNull()).withColumn(
        "season", season_start_year("match_date")
    )


def is_scored() -> Column:
    """Check that both full-time goal counts are non-null and non-negative. Never evaluates to null."""
    return coalesce((col("ft_home") >= 0) & (col("ft_away") >= 0), lit(False))


def current_results(feed: DataFrame) -> DataFrame:
    """Return fixtures whose latest record has a complete score. A later record without one annuls the result."""
    return get_latest_fixtures(feed).where(is_scored())


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed match feed and apply `current_results`."""
    return current_results(read_landed(spark, data_dir, "match_feed"))


def unpivot_fixtures(fixtures: DataFrame, *keep: str | Column) -> DataFrame:
    """Unpivot each fixture into one row per team: the `keep` columns, `team_name`, goals, `goal_diff` and `points`."""
    team_columns = explode_home_away(
        team_name=("home_team", "away_team"),
        goals_for=("ft_home", "ft_away"),
        goals_against=("ft_away", "ft_home"),
    )
    return fixtures.select(*keep, team_columns).withColumns(
        {"goal_diff": goal_difference(), "points": team_points()}
    )
