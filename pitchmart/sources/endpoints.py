"""Fetch endpoints in parallel on the executors, reading each response body as a single string."""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchmart import schemas
from pitchmart.operators.numbering import assign_ids
from pitchmart.operators.sizing import repartition_for_growth
from pitchmart.sources.landing import landed_path, read_landed
from pitchmart.storage import files
from pitchmart.storage.tables import replace_table

WEB_SCHEMES = ("http", "https")
# Typical ratio of response body size to URL length.
RESPONSE_GROWTH_FACTOR = 200


def fetch_bodies(
    urls_df: DataFrame,
    source_col: str = "url",
    *,
    schemes: tuple[str, ...] = WEB_SCHEMES,
    timeout_seconds: float = 30,
    attempts: int = 3,
    pause_seconds: float = 0.5,
    connections: int = 8,
) -> DataFrame:
    """Add the full response `body` to each distinct row with a `url`. Every action refetches; see `land_documents`.

    `source_col` names the column to fetch from if it differs from `url`, such as a mirror URL. Only
    `schemes` are allowed, so input URLs cannot read an executor's local files unless explicitly
    enabled. Each task runs up to `connections` concurrent requests. Transient failures are retried with
    exponential backoff; a request that still fails aborts the job with its URL in the error message.
    """

    def is_non_retryable(error: Exception) -> bool:
        if not isinstance(error, urllib.error.HTTPError):
            return False
        return (
            error.code < HTTPStatus.INTERNAL_SERVER_ERROR
            and error.code != HTTPStatus.TOO_MANY_REQUESTS
        )

    def fetch(url: str, source_url: str) -> str:
        if (source_url or "").partition(":")[0].lower() not in schemes:
            raise ValueError(
                f"could not fetch {url}: its scheme is not one of {schemes}"
            )
        for attempt in range(1, attempts + 1):
            try:
                with urllib.request.urlopen(
                    source_url, timeout=timeout_seconds
                ) as response:
                    return response.read().decode(
                        response.headers.get_content_charset("utf-8")
                    )
            except (OSError, HTTPException, ValueError, LookupError) as error:
                if is_non_retryable(error) or attempt == attempts:
                    raise OSError(f"could not fetch {url}: {error}") from error
                time.sleep(pause_seconds * 2 ** (attempt - 1))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                # Yield small chunks so that a task never holds all of its response bodies in memory.
                for chunk in pa.Table.from_batches([batch]).to_batches(4 * connections):
                    bodies = pool.map(
                        fetch, chunk["url"].to_pylist(), chunk[source_col].to_pylist()
                    )
                    yield chunk.append_column("body", pa.array(bodies, pa.string()))

    output_schema = urls_df.withColumn("body", lit(None).cast("string")).schema
    return repartition_for_growth(
        urls_df.distinct(), RESPONSE_GROWTH_FACTOR
    ).mapInArrow(fetch_partition, output_schema)


def land_documents(
    urls_df: DataFrame, path: str, source_col: str = "url", **options
) -> DataFrame:
    """Fetch each URL once and persist the responses so that downstream jobs read the same snapshot."""
    return replace_table(
        fetch_bodies(urls_df, source_col, **options).select("url", "body"), path
    )


def append_fetches(urls_df: DataFrame, data_dir: str, **options) -> DataFrame:
    """Fetch each distinct (`feed`, `url`), append the responses to `feed_documents` and return the new rows."""
    spark = urls_df.sparkSession
    path = landed_path(data_dir, "feed_documents")
    last_id = 0
    if files.exists(spark, f"{path}/*"):
        last_id = (
            read_landed(spark, data_dir, "feed_documents")
            .agg(F.max("fetch_id"))
            .first()[0]
            or 0
        )
    requests_df = assign_ids(
        urls_df.select("feed", "url").distinct(),
        ["url", "feed"],
        last_id + 1,
        "fetch_id",
    )
    now = lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    responses_df = fetch_bodies(requests_df, **options).withColumn("fetched_at", now)
    responses_df.select(*schemas.FEED_DOCUMENTS.names).write.mode("append").parquet(
        path
    )
    return read_landed(spark, data_dir, "feed_documents").where(
        col("fetch_id") > last_id
    )


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read response files saved by another tool, returning the file path as `url` and the content as `body`."""
    text_df = spark.read.text(path, wholetext=True)
    return text_df.select(
        col("_metadata.file_path").alias("url"), col("value").alias("body")
    )
