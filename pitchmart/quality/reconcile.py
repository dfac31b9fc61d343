"""Cross-source reconciliation using a union followed by aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pitchmart import schemas
from pitchmart.functions.names import normalize
from pitchmart.operators.profile import union_all


def compare_feed_with_archive(results: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare row counts and scores between the feed and the archive, per date and normalized team pair."""

    def to_common_schema(
        df: DataFrame, home_goals_col: str, away_goals_col: str, in_feed: bool
    ) -> DataFrame:
        return df.dropna(
            subset=[
                "match_date",
                "home_team",
                "away_team",
                home_goals_col,
                away_goals_col,
            ]
        ).select(
            col("match_date").cast("date"),
            normalize("home_team").alias("home_key"),
            normalize("away_team").alias("away_key"),
            col(home_goals_col).cast("long").alias("home_goals"),
            col(away_goals_col).cast("long").alias("away_goals"),
            lit(in_feed).alias("in_feed"),
        )

    combined = to_common_schema(results, "ft_home", "ft_away", True).union(
        to_common_schema(archive, "home_team_goal", "away_team_goal", False)
    )
    feed_count = count_if("in_feed")
    archive_count = count_if(~col("in_feed"))
    scores_agree = (F.min("home_goals") == F.max("home_goals")) & (
        F.min("away_goals") == F.max("away_goals")
    )
    status = (
        when(archive_count == 0, "feed_only")
        .when(feed_count == 0, "archive_only")
        .when(scores_agree, "agree")
    )
    return combined.groupBy("match_date", "home_key", "away_key").agg(
        feed_count.alias("feed_rows"),
        archive_count.alias("archive_rows"),
        status.otherwise("conflict").alias("status"),
    )


def compare_endpoints_with_register(
    camel_teams: DataFrame, snake_teams: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each club id's presence in the register, record count per endpoint and number of `variants`."""
    columns = list(schemas.TEAM_FIELDS)
    sources = {
        "camel": camel_teams.select(*schemas.TEAM_RECORD.names).toDF(*columns),
        "snake": snake_teams.select(*columns),
        "register": register.select(*columns),
    }
    in_register = (col("register_records") > 0).alias("in_register")
    comparison = compare_sources(sources, "team_api_id")
    return comparison.select(
        "team_api_id", in_register, "camel_records", "snake_records", "variants"
    )


def compare_player_endpoints(
    camel_players: DataFrame, snake_players: DataFrame
) -> DataFrame:
    """Return each player id's record count per endpoint and number of `variants`."""
    columns = schemas.PLAYERS.names
    sources = {
        "camel": camel_players.select(*schemas.PLAYER_RECORD.names).toDF(*columns),
        "snake": snake_players.select(*columns),
    }
    return compare_sources(sources, "player_api_id")


def compare_sources(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count each non-null key's rows per source (`<source>_records`) and distinct rows overall (`variants`).

    All sources must have the same columns. A single variant means there are no conflicts within or across sources.
    """
    combined = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    variants = (
        combined.dropna(subset=key)
        .groupBy(*combined.drop("source").columns)
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    record_counts = (F.sum(name).alias(f"{name}_records") for name in sources)
    return variants.groupBy(key).agg(*record_counts, count("*").alias("variants"))
