"""Entry points that each extract a single source."""

from pyspark.sql import DataFrame, SparkSession

from pitchmart import schemas
from pitchmart.functions.scores import score_to_json
from pitchmart.sources.endpoints import append_fetches
from pitchmart.sources.feeds import read_feed
from pitchmart.sources.landing import read_landed
from pitchmart.sources.relational import read_relational
from pitchmart.storage.tables import Store


def fetch_endpoints(
    spark: SparkSession, data_dir: str, endpoints_path: str
) -> DataFrame:
    """Fetch the endpoints listed in a CSV file with `feed` and `url` columns, and land the responses.

    Each run appends to `feed_documents`, so downstream jobs reuse the stored responses instead of
    fetching again. A request that keeps failing aborts the job with an error that includes its URL.
    """
    endpoints_df = spark.read.csv(
        endpoints_path, schemas.ADDRESSES, header=True, mode="FAILFAST"
    )
    return append_fetches(endpoints_df, data_dir).drop("body")


def read_matches_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read match records from all fetches, with both score arrays serialized as JSON strings.

    A document is either an array of records or a single record. Malformed documents yield no rows.
    A malformed score becomes null, and the rest of its record is kept.
    """
    score_cols = {
        "ht_score": score_to_json("score.ht"),
        "ft_score": score_to_json("score.ft"),
    }
    return (
        _read_all_fetches(spark, data_dir, "matches")
        .withColumns(score_cols)
        .drop("score")
    )


def read_teams_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read team records from all fetches. An id that is not a JSON integer becomes null.

    Records with missing or duplicate ids are kept.
    """
    return _read_all_fetches(spark, data_dir, "teams")


def read_players_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read player records from all fetches. Birthdays remain strings and implausible values are kept."""
    return _read_all_fetches(spark, data_dir, "players")


def read_aliases_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (source name, canonical name) pairs from all fetches.

    Nothing is trimmed or deduplicated, so conflicting entries are preserved.
    """
    return _read_all_fetches(spark, data_dir, "aliases")


def read_teams_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read teams from the snake_case service, casting quoted numbers.

    Each column is defined by a JSON path and a type. Values that cannot be cast become null.
    """
    return _read_all_fetches(spark, data_dir, "teams_snake")


def read_players_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players from the snake_case service, casting quoted numbers.

    Each column is defined by a JSON path and a type. Values that cannot be cast become null.
    """
    return _read_all_fetches(spark, data_dir, "players_snake")


def read_teams_table(
    spark: SparkSession, location: str, table: str = "teams"
) -> DataFrame:
    """Read the teams reference table from a JDBC URL or a directory of extracts."""
    return read_relational(spark, location, table, schemas.TEAMS)


def read_matches_table(
    spark: SparkSession, location: str, table: str = "match_archive"
) -> DataFrame:
    """Read the flat table of historical matches from a JDBC URL or a directory of extracts.

    JDBC reads are partitioned by `id` range. Kick-off times keep their wall-clock value in any
    time zone. The `result_label` column may also be named `result` in the database.
    """
    return read_relational(
        spark, location, table, schemas.MATCH_ARCHIVE, rename={"result": "result_label"}
    )


def _read_all_fetches(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_feed(
        read_landed(spark, data_dir, "feed_documents"), feed, keep=["fetch_id"]
    )
