"""Table size estimation, and size-based broadcast and partitioning decisions."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from pitchmart.session import shuffle_partitions
from pitchmart.storage.scratch import checkpoint_and_measure

BROADCAST_LIMIT_BYTES = 64 * 2**20
SLOT_BYTES = 8


class SizedTable(NamedTuple):
    """A materialized table and its in-memory size, or an upper bound on that size."""

    rows: DataFrame
    size_bytes: int


def measure(table: DataFrame) -> SizedTable:
    """Checkpoint a table and measure its size in the same pass."""
    checkpointed_df, metrics = checkpoint_and_measure(
        table, size=estimate_table_bytes(table)
    )
    return SizedTable(checkpointed_df, metrics["size"])


def repartition_for_growth(
    table: DataFrame, growth_factor: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint distinct rows and repartition them ahead of a step that expands them by about `growth_factor`.

    Spark sizes tasks by their input, so it would otherwise give each task too much work.
    Pass a unique key as `partition_cols` so a later `groupBy` on it needs no shuffle. The default is all columns.
    """
    checkpointed_df, size_bytes = measure(table)
    return checkpointed_df.repartition(
        estimate_num_partitions(table.sparkSession, growth_factor * size_bytes),
        *(partition_cols or checkpointed_df.columns)
    )


def estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size: a fixed slot per field, plus variable-length data."""
    fixed_bytes = lit(SLOT_BYTES * (len(table.columns) + 1)).cast("long")
    variable_sizes = (
        size
        for field in table.schema
        for size in _variable_length_bytes(col(field.name), field.dataType)
    )
    return coalesce(F.sum(sum(variable_sizes, fixed_bytes)), lit(0))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a measured size is within the broadcast limit.

    Measured sizes are more reliable than optimizer estimates, so the limit is higher than
    Spark's default. A broadcast threshold set explicitly on the session takes precedence.
    """
    configured_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    return size_bytes <= (
        BROADCAST_LIMIT_BYTES
        if configured_threshold is None
        else _parse_bytes(configured_threshold)
    )


def estimate_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Return the partition count for a measured size. Small data gets fewer partitions, mirroring AQE coalescing."""
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if any(spark.conf.get(flag).lower() == "false" for flag in aqe_flags):
        return shuffle_partitions(spark)
    min_partition_bytes = _parse_bytes(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    )
    return min(
        shuffle_partitions(spark), max(2, math.ceil(size_bytes / min_partition_bytes))
    )


def _parse_bytes(setting: str) -> int:
    """Parse a Spark size setting such as '10MB', '512k' or '-1' into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _variable_length_bytes(value: Column, data_type: DataType) -> list[Column]:
    """Return expressions that sum to the bytes a value occupies beyond its fixed slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [zeroifnull(octet_length(value))]
    if isinstance(data_type, StructType):
        field_sizes = (
            size
            for field in data_type
            for size in _variable_length_bytes(value[field.name], field.dataType)
        )
        return [lit(SLOT_BYTES * (len(data_type) + 1)), *field_sizes]
    if not isinstance(data_type, ArrayType):
        return []
    fixed_bytes = SLOT_BYTES * array_size(value).cast("long")
    if isinstance(data_type.elementType, NumericType):
        return [zeroifnull(fixed_bytes)]
    total_bytes = aggregate(
        value,
        fixed_bytes,
        lambda acc, element: sum(
            _variable_length_bytes(element, data_type.elementType), acc
        ),
    )
    return [zeroifnull(total_bytes)]
