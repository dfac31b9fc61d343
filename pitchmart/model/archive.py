"""The flat table of historical matches, which references clubs by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchmart.functions.scores import explode_home_away, team_result
from pitchmart.sources.landing import read_landed


def filter_valid_results(archive: DataFrame) -> DataFrame:
    """Keep rows with two different clubs and non-null goals. Results come from the goals, not the entered label."""
    return archive.where(col("home_team_id") != col("away_team_id")).where(
        col("home_team_goal").isNotNull() & col("away_team_goal").isNotNull()
    )


def read_archive_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed match archive and apply `filter_valid_results`."""
    return filter_valid_results(read_landed(spark, data_dir, "match_archive"))


def archive_sides(results: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each match into one row per team, with `team_api_id`, `opponent_id`, goals and `outcome`."""
    team_columns = explode_home_away(
        team_api_id=("home_team_id", "away_team_id"),
        opponent_id=("away_team_id", "home_team_id"),
        goals_for=("home_team_goal", "away_team_goal"),
        goals_against=("away_team_goal", "home_team_goal"),
    )
    return results.select(*keep, team_columns).withColumn("outcome", team_result())
