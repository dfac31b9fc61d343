"""Skew-resistant ordered windows that never send all rows of a hot key to one task.

A plain window sends every row of a key to the same task. Here range partitioning distributes the
rows into blocks of about equal size, ordered by key. Most keys fit in one block, while a key with
a third of the rows spans a third of the blocks. Windows are evaluated per block, and a key that
spans blocks gets the context it needs from the others: a few replicated boundary rows, or one
carry-over total per block. Results never depend on where the block boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pitchmart.operators.joins import null_safe_join
from pitchmart.operators.latest import top_per_key
from pitchmart.storage.scratch import spill_and_measure

BLOCK_ID = "_block"
# Constant key used when the whole table is a single group.
GLOBAL_GROUP_KEY = "_whole_table"
# Tiebreaker for identical rows, so that a block boundary can fall within a run of duplicates.
ROW_ID = "_row_id"
HELPER_COLUMNS = [BLOCK_ID, GLOBAL_GROUP_KEY, ROW_ID]
# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class RangeBlocks:
    """Materialized, range-partitioned `rows`, each with its `BLOCK_ID`. Created by `partition_into_blocks`.

    A piece is the set of rows for one key in one block. `split_keys` holds the first key of each block
    after the first, which includes every key that spans blocks. It is `None` if there is only one block,
    in which case nothing has to be carried over.
    """

    rows: DataFrame
    keys: list[str]
    order: list[Column]
    count: int
    split_keys: DataFrame | None

    def with_running_sums(self, **values: Column | str) -> DataFrame:
        """Add a running sum of each value per key, ignoring nulls. The result is sorted."""
        running_window = self.within_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }
        if self.split_keys is None:
            return self.arranged().withColumns(local_sums).drop(*HELPER_COLUMNS)

        preceding_window = self.across_pieces().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {name: f"_carried_{name}" for name in values}
        pieces = self.split_rows().groupBy(*self.keys, BLOCK_ID)
        offsets = pieces.agg(
            *(
                F.sum(F.sum(values[name]))
                .over(preceding_window)
                .alias(offset_cols[name])
                for name in values
            )
        )
        global_sums = {
            name: coalesce(col(name) + col(offset_cols[name]), name, offset_cols[name])
            for name in values
        }
        return (
            self.arranged(offsets)
            .withColumns(local_sums)
            .withColumns(global_sums)
            .drop(*offset_cols.values(), *HELPER_COLUMNS)
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that look at most `before` rows back and `after` rows ahead within a key."""
        rows = self.rows.withColumn("_lent", lit(False))
        for overlap, sort_fn in ((before, desc), (after, asc)):
            if overlap and self.split_keys is not None:
                rows = rows.unionByName(
                    self._lent_rows(overlap, sort_fn).withColumn("_lent", lit(True))
                )
        window = self.within_piece().orderBy(*self.order, ROW_ID)
        windowed = rows.repartitionById(self.count, BLOCK_ID).withColumns(
            dict(build_columns(window))
        )
        return windowed.where(~col("_lent")).drop("_lent", *HELPER_COLUMNS)

    def arranged(self, piece_values: DataFrame | None = None) -> DataFrame:
        """Return the sorted rows with one block per partition, so that `within_piece` needs no further shuffle.

        If given, `piece_values`, which has one row per piece of a split key, is left-joined to the rows.
        It is safe to broadcast because a block holds at most two such pieces.
        """
        rows = self.rows.repartitionById(self.count, BLOCK_ID)
        if piece_values is not None:
            rows = null_safe_join(
                rows, broadcast(piece_values), [*self.keys, BLOCK_ID], "left"
            )
        return rows.sortWithinPartitions(*self.keys, BLOCK_ID, *self.order)

    def split_rows(self) -> DataFrame:
        """Return the rows whose key is in `split_keys`."""
        if self.keys == [GLOBAL_GROUP_KEY]:
            return self.rows
        return null_safe_join(
            self.rows, broadcast(self.split_keys), self.keys, "left_semi"
        )

    def within_piece(self) -> WindowSpec:
        """Return an ordered window partitioned by key and block."""
        return Window.partitionBy(*self.keys, BLOCK_ID).orderBy(*self.order)

    def across_pieces(self) -> WindowSpec:
        """Return a window partitioned by key and ordered by block, for a table with one row per piece."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_ID)

    def _lent_rows(
        self, overlap: int, sort_fn: Callable[[Column | str], Column]
    ) -> DataFrame:
        """Replicate the boundary rows at one end of each piece to the other blocks whose windows need them."""
        boundary_order = [sort_fn(column) for column in (*self.order, ROW_ID)]
        boundary_rows = top_per_key(
            self.split_rows(), [*self.keys, BLOCK_ID], boundary_order, overlap
        )
        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*boundary_order)
            .rowsBetween(-overlap, -1)
        )
        target_blocks = array_remove(
            collect_set(BLOCK_ID).over(overlap_window), col(BLOCK_ID)
        )
        return boundary_rows.withColumn(BLOCK_ID, target_blocks).withColumn(
            BLOCK_ID, explode(BLOCK_ID)
        )


def partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> RangeBlocks:
    """Range-partition rows by `keys`, then `order_by`, and materialize the blocks.

    Both sort ascending with nulls first. Without keys, the whole table is one group.
    """
    if not keys:
        df = df.withColumn(GLOBAL_GROUP_KEY, lit(True))
        keys = [GLOBAL_GROUP_KEY]
    order_by = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    # Sort by content hash first so that a retried task assigns the same row ids regardless of input order.
    hash_sorted = df.withColumn(ROW_ID, xxhash64(*df.columns)).sortWithinPartitions(
        ROW_ID
    )
    with_row_ids = hash_sorted.withColumn(ROW_ID, monotonically_increasing_id())
    is_block_start = monotonically_increasing_id() % 2**ROW_NUMBER_BITS == 0
    partitioned = with_row_ids.repartitionByRange(
        *keys, *order_by, ROW_ID
    ).sortWithinPartitions(*keys)
    partitioned = partitioned.withColumns(
        {BLOCK_ID: spark_partition_id(), "_opens_block": is_block_start}
    )

    # Materialize the blocks, because Spark resamples the range bounds on every run.
    materialized, metrics = spill_and_measure(
        partitioned, last=zeroifnull(F.max(BLOCK_ID))
    )
    split_keys = (
        materialized.where(col("_opens_block") & (col(BLOCK_ID) > 0)).select(*keys)
        if metrics["last"]
        else None
    )
    return RangeBlocks(
        materialized.drop("_opens_block"),
        list(keys),
        order_by,
        metrics["last"] + 1,
        split_keys,
    )
