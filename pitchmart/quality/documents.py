"""Health checks for fetched documents, and change detection between consecutive fetches."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    inline,
    json_object_keys,
    lag,
    lead,
    lit,
    replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from pitchmart import schemas
from pitchmart.model.star import goal_columns
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.sources.feeds import FEED_KEYS, FETCH_ORDER
from pitchmart.sources.json_documents import (
    is_single_record,
    parse_records,
    parse_raw_records,
)
from pitchmart.storage.scratch import spill

COMPARED_FIELDS = ["round", "date", "team1", "team2", "ft_home", "ft_away"]


def check_document_health(documents: DataFrame) -> DataFrame:
    """Report each document's `status`, `records` count, and counts of records with missing or extra keys. No shuffle."""
    body = col("body")
    expected_key_cases = (
        when(col("feed") == feed, lit(keys)) for feed, keys in FEED_KEYS.items()
    )
    parsed = documents.select(
        "fetch_id",
        "feed",
        coalesce(*expected_key_cases, array().cast("array<string>")).alias("expected"),
        (body.isNull() | ~body.rlike(r"\S")).alias("is_empty"),
        is_single_record(body).alias("is_lone"),
        _record_keys(body).alias("record_keys"),
    )
    status = (
        when(col("is_empty"), "empty")
        .when(col("record_keys").isNull(), "broken")
        .when(col("is_lone"), "object")
        .otherwise("array")
    )
    with_missing_keys = F.filter(
        "record_keys", lambda keys: array_size(array_except("expected", keys)) > 0
    )
    with_extra_keys = F.filter(
        "record_keys", lambda keys: array_size(array_except(keys, "expected")) > 0
    )
    return parsed.select(
        "fetch_id",
        "feed",
        status.alias("status"),
        _array_size_or_zero(col("record_keys")).alias("records"),
        _array_size_or_zero(with_missing_keys).alias("with_absent_keys"),
        _array_size_or_zero(with_extra_keys).alias("with_extra_keys"),
    )


def diff_snapshots(documents: DataFrame) -> DataFrame:
    """Return the match records each fetch adds (`delta` > 0) or removes relative to the previous fetch of its URL.

    Fetches without records are skipped. Each record counts +1 for its own fetch and -1 for the
    next, so a single aggregation yields all differences without a record-level join.
    """
    records = parse_records(col("body"), schemas.MATCH_RECORD).alias("records")
    parsed = documents.where(col("feed") == "matches").select(
        "url", *FETCH_ORDER, records
    )
    # Store the count in its own column so that fetches can be listed without reading their records.
    fetches = spill(parsed.withColumn("n_records", array_size("records"))).where(
        "n_records > 0"
    )

    def adjacent_fetch_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": lag("fetch_id").over(window),
            "after": lead("fetch_id").over(window),
        }

    fetch_blocks = partition_into_blocks(fetches.drop("records"), ["url"], FETCH_ORDER)
    adjacent_fetches = fetch_blocks.with_neighbours(
        adjacent_fetch_columns, before=1, after=1
    )
    linked_fetches = lookup_join(
        fetches, adjacent_fetches.select("fetch_id", "before", "after"), ["fetch_id"]
    )

    def build_comparison(current_col: str, previous_col: str, sign: int) -> Column:
        return struct(
            col(current_col).alias("fetch_id"),
            col(previous_col).alias("previous_fetch_id"),
            lit(sign).alias("sign"),
        )

    fetch_pair_key = ["fetch_id", "previous_fetch_id"]
    comparisons = array(
        build_comparison("fetch_id", "before", 1),
        build_comparison("after", "fetch_id", -1),
    )
    return (
        linked_fetches.select("records", inline(comparisons))
        .dropna(subset=fetch_pair_key)
        .select(*fetch_pair_key, "sign", inline("records"))
        .select("*", *goal_columns())
        .groupBy(*fetch_pair_key, *COMPARED_FIELDS)
        .agg(F.sum("sign").alias("delta"))
        .where(col("delta") != 0)
    )


def _record_keys(body: Column) -> Column:
    """Return the JSON keys of each element in a document, or null for elements that are not objects.

    Parsing strips the quotes from string elements, so strings that start like an object are prefixed first.
    """
    raw_records = parse_raw_records(replace(body, lit('"{'), lit('"_{')))
    return transform(
        raw_records,
        lambda record: when(record.startswith("{"), json_object_keys(record)),
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return zeroifnull(array_size(array_col)).cast("long")
