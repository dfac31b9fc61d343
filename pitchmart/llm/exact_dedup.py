"""Exact deduplication by most-significant-digit (MSD) radix partitioning, without relying on hash digests.

A digit is the next slice of a text's bytes. Digits widen with depth, so long common prefixes take few passes.
Documents are bucketed by their first digit. Spark splits any bucket too large for one task on the next digit,
until it is small enough or its texts are exhausted and therefore equal. Each small bucket is shuffled once to a
task, which continues the radix partitioning locally. No task ever has to hold an entire large duplicate group.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pitchmart.llm.tasks import prepare_session, rebatch_by_key
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import SizedTable, estimate_table_bytes
from pitchmart.session import shuffle_partitions
from pitchmart.storage.scratch import spill

FIRST_DIGIT_BYTES = 48
DIGIT_GROWTH_FACTOR = 8
MAX_DIGIT_BYTES = 2**29
# The default bucket size limit is the average bytes per task divided by BUCKETS_PER_TASK, clamped to the range below.
BUCKETS_PER_TASK = 4
BUCKET_BYTES_RANGE = (2**18, 2**25)
# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 256
RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    part_bytes: int | None = None,
) -> DataFrame:
    """Add `keep_id` (the largest id among rows with the same text), `group_size` (their count) and a `kept` flag.

    Texts are compared byte for byte, and null equals empty. Exactly one row per group is kept, even if whole rows are
    duplicated; null ids sort lowest. Existing result columns are overwritten, and empty input gives empty output.
    `part_bytes` is the largest bucket a single task processes; by default it is derived from the input size.
    """
    return _mark_duplicates(
        docs.drop(*RESULT_COLUMNS), id_column, text, part_bytes
    ).select("doc.*", *RESULT_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all input columns regardless of their names."""
    return _mark_duplicates(docs, id_column, text, None).where("kept").select("doc.*")


def _mark_duplicates(
    docs: DataFrame, id_column: str, text: str, part_bytes: int | None
) -> DataFrame:
    """Return each input row as a `doc` struct, alongside the result columns."""
    prepare_session(docs.sparkSession)
    df = docs.select(struct("*").alias("doc"), lit(0).cast("long").alias("parent"))
    text_bytes = coalesce(col("doc")[text].cast("binary"), lit(b""))
    small_bucket_dfs, large_group_dfs = [], []
    offset, width = 0, FIRST_DIGIT_BYTES
    while True:
        df = df.withColumn("digit", substring(text_bytes, offset + 1, width))
        is_last_digit = octet_length("digit") < width
        # The hash only selects a partition. Collisions are harmless because the task compares the actual bytes.
        partition_key = xxhash64(lit(offset), "parent", "digit").alias("route")
        oversized_df, part_bytes = _find_oversized_buckets(
            df, text_bytes, col("doc")[id_column], part_bytes
        )
        num_oversized, num_unfinished, size_bytes = oversized_df.agg(
            count("*"), count_if(~is_last_digit), estimate_table_bytes(oversized_df)
        ).first()
        if not num_oversized:
            small_bucket_dfs.append(df.select("doc", partition_key))
            break

        df = lookup_join(df, SizedTable(oversized_df, size_bytes), ["parent", "digit"])
        small_bucket_dfs.append(df.where(isnull("part")).select("doc", partition_key))
        df = df.where(isnotnull("part")).withColumn("parent", col("part"))
        if offset == 0:
            # Later passes read only these rows. The materialized `serial` id distinguishes identical rows.
            df = spill(
                df.select(
                    "doc", "parent", monotonically_increasing_id().alias("serial")
                )
            )
        else:
            if num_unfinished < num_oversized:
                is_kept = col("serial") == col("last.serial")
                large_group_dfs.append(
                    df.where(is_last_digit).select("doc", "last.id", "rows", is_kept)
                )
            if not num_unfinished:
                break
            df = df.where(~is_last_digit).select("doc", "parent", "serial")
        offset = offset + width
        width = min(width * DIGIT_GROWTH_FACTOR, MAX_DIGIT_BYTES)

    marked_df = _mark_within_partitions(
        reduce(DataFrame.union, small_bucket_dfs), id_column, text
    )
    return reduce(DataFrame.union, large_group_dfs, marked_df)


def _find_oversized_buckets(
    df: DataFrame, text_bytes: Column, doc_id: Column, part_bytes: int | None
) -> tuple[DataFrame, int]:
    """Return the buckets too large for one task and the size limit used.

    Each bucket has an id (`part`), a row count (`rows`) and, if `df` has a `serial` column, the row to keep (`last`).
    """
    aggs = [
        count("*").alias("rows"),
        F.sum(octet_length(text_bytes) + ROW_OVERHEAD_BYTES).alias("bytes"),
    ]
    if "serial" in df.columns:
        aggs.append(F.max(struct(doc_id.alias("id"), "serial")).alias("last"))
    metrics = Observation()
    buckets_df = (
        df.groupBy("parent", "digit")
        .agg(*aggs)
        .observe(metrics, zeroifnull(F.sum("bytes")).alias("bytes"))
    )
    candidates_df = buckets_df.where(
        (col("rows") > 1) & (col("bytes") > (part_bytes or BUCKET_BYTES_RANGE[0]))
    )
    materialized_df = spill(
        candidates_df.withColumn("part", monotonically_increasing_id())
    )
    if not part_bytes:
        target_bytes = (
            metrics.get["bytes"]
            / shuffle_partitions(df.sparkSession)
            / BUCKETS_PER_TASK
        )
        part_bytes = int(np.clip(target_bytes, *BUCKET_BYTES_RANGE))
    return materialized_df.where(col("bytes") > part_bytes), part_bytes


def _mark_within_partitions(df: DataFrame, id_column: str, text: str) -> DataFrame:
    def mark_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "route"):
            ids = batch["doc"].field(id_column)
            texts = batch["doc"].field(text)
            id_ranks = pc.rank(
                ids, null_placement="at_start", tiebreaker="first"
            ).to_pylist()
            keep_indices, group_sizes = np.zeros((2, len(batch)), np.int64)
            for group in _group_equal_texts(
                texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ):
                keep_indices[group], group_sizes[group] = max(
                    group, key=id_ranks.__getitem__
                ), len(group)
            columns = [
                batch["doc"],
                ids.take(keep_indices),
                group_sizes,
                keep_indices == np.arange(len(batch)),
            ]
            yield pa.record_batch(columns, ["doc", *RESULT_COLUMNS])

    doc_field = df.schema["doc"]
    schema = StructType([doc_field]).add(
        "keep_id", doc_field.dataType[id_column].dataType
    )
    schema = schema.add("group_size", "long").add("kept", "boolean")
    return (
        df.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(mark_batches, schema)
    )


def _group_equal_texts(texts: Sequence[bytes]) -> Iterator[Sequence[int]]:
    """Yield the indices of each group of equal texts, splitting buckets until one text remains or the texts end."""
    stack = [(range(len(texts)), 0, FIRST_DIGIT_BYTES)]
    while stack:
        indices, offset, width = stack.pop()
        buckets = defaultdict(list)
        for index in indices:
            buckets[texts[index][offset : offset + width]].append(index)
        for digit, bucket in buckets.items():
            if len(bucket) == 1 or len(digit) < width:
                yield bucket
            else:
                stack.append((bucket, offset + width, width * DIGIT_GROWTH_FACTOR))
