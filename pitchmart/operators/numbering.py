"""Gapless sequential IDs for tables of any size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from pitchmart.storage.scratch import checkpoint


def assign_ids(
    df: DataFrame, order: Sequence[Column | str], start: int = 1, name: str = "id"
) -> DataFrame:
    """Add sequential IDs from `start` in the given sort order. Tied rows get consecutive IDs."""
    return assign_ids_with_boundaries(df, order, start, name)[0]


def assign_ids_with_boundaries(
    df: DataFrame, order: Sequence[Column | str], start: int, name: str
) -> tuple[DataFrame, list[int]]:
    """Return the `assign_ids` result, with one sorted ID range per partition, and the first ID of each partition.

    A global `row_number` would move all data into one task. Instead the table is range-partitioned and
    sorted, each partition numbers its own rows, and the partition row counts determine the ID offsets.
    Spark resamples range boundaries on every run, so the partitions are checkpointed before being counted.
    """
    # Break ties by input partition ID so that many equal rows do not end up in one range partition.
    partitioned_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id")
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    next_id = start
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_id - first_id
        next_id += row_count

    # Encode the offsets as JSON so the plan holds a single literal regardless of the partition count.
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    numbered_df = partitioned_df.select((col("_id") + offset).alias(name), *df.columns)
    return numbered_df, [
        first_id + offsets[partition_id]
        for partition_id, first_id, _ in partition_stats
    ]
