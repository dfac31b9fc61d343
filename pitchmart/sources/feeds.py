"""Parse the six feed types and select the latest snapshot of fetched documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchmart import schemas
from pitchmart.operators.joins import semi_join_values
from pitchmart.operators.latest import latest_per_key
from pitchmart.operators.sizing import measure
from pitchmart.sources.json_documents import (
    PathColumn,
    explode_json_records,
    json_table,
)

FETCH_ORDER = ["fetched_at", "fetch_id"]

# Feeds are parsed either with a record schema or with one JSON path per column.
RECORD_FEEDS = {
    "matches": schemas.MATCH_RECORD,
    "teams": schemas.TEAM_RECORD,
    "players": schemas.PLAYER_RECORD,
    "aliases": schemas.ALIAS_RECORD,
}
PATH_FEEDS = {
    "teams_snake": [
        PathColumn(name, data_type, f"$.{name}")
        for name, data_type in schemas.TEAM_FIELDS.items()
    ],
    "players_snake": [
        PathColumn(field.name, field.dataType, f"$.{field.name}")
        for field in schemas.PLAYERS
    ],
}
FEED_KEYS = {
    **{feed: schema.names for feed, schema in RECORD_FEEDS.items()},
    **{
        feed: [column.name for column in columns]
        for feed, columns in PATH_FEEDS.items()
    },
}


def read_feed(documents: DataFrame, feed: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse one feed into typed records, preceded by the `keep` columns. Malformed documents produce no rows."""
    feed_df = documents.where(col("feed") == feed)
    if feed in PATH_FEEDS:
        return json_table(feed_df, "body", PATH_FEEDS[feed], keep)
    return explode_json_records(feed_df, "body", RECORD_FEEDS[feed], keep)


def latest_fetches(documents: DataFrame) -> DataFrame:
    """Return the `url`, `fetched_at` and `fetch_id` of the latest fetch for each URL."""
    return latest_per_key(documents.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER)


def filter_documents_by_fetch(documents: DataFrame, fetches: DataFrame) -> DataFrame:
    """Filter documents to the given fetch IDs. Bodies are not shuffled as long as the IDs can be broadcast."""
    return semi_join_values(
        documents, col("fetch_id"), measure(fetches.select("fetch_id"))
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per URL, even if malformed. The fetch IDs are selected eagerly, at call time."""
    return filter_documents_by_fetch(documents, latest_fetches(documents))
