"""Run lengths (streaks) of consecutive rows that meet a condition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from pitchmart.operators.windows import BLOCK_ID, partition_into_blocks


def compute_run_lengths(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key, with a struct per condition holding its `longest` and `current` (trailing) run lengths.

    Each segment (one key's rows in one block) is aggregated to its leading, longest and trailing
    runs. A key's segments, at most one per block, are then merged in order.
    """
    blocks = partition_into_blocks(df, keys, order)
    running_window = blocks.within_piece().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = col("_number")

    def compute_current_run(condition: Column) -> Column:
        return row_number - F.max(when(condition, 0).otherwise(row_number)).over(
            running_window
        )

    def summarize_runs(run_col: str) -> Column:
        leading_run = count_if(col(run_col) == row_number)
        trailing_run = max_by(run_col, row_number)
        return struct(
            leading_run.alias("at_start"),
            F.max(run_col).alias("longest"),
            trailing_run.alias("at_end"),
        ).alias(run_col)

    segment_stats = (
        blocks.arranged()
        .withColumn("_number", F.row_number().over(running_window))
        .withColumns(
            {
                name: compute_current_run(condition)
                for name, condition in conditions.items()
            }
        )
        .groupBy(*keys, BLOCK_ID)
        .agg(count("*").alias("_rows"), *map(summarize_runs, conditions))
    )
    sorted_segments = sort_array(collect_list(struct(BLOCK_ID, "_rows", *conditions)))
    segments_by_key = segment_stats.groupBy(*keys).agg(sorted_segments.alias("_pieces"))
    return segments_by_key.select(
        *keys,
        *(_merge_partial_runs("_pieces", name).alias(name) for name in conditions)
    )


def _merge_partial_runs(segments_col: str, condition_name: str) -> Column:
    def build_run_lengths(longest: Column, current: Column) -> Column:
        return struct(
            longest.cast("long").alias("longest"), current.cast("long").alias("current")
        )

    def merge_segment(acc: Column, segment: Column) -> Column:
        runs = segment[condition_name]
        boundary_run = acc["current"] + runs["at_start"]
        spans_segment = runs["at_start"] == segment["_rows"]
        longest = greatest(acc["longest"], boundary_run, runs["longest"])
        return build_run_lengths(
            longest, when(spans_segment, boundary_run).otherwise(runs["at_end"])
        )

    return aggregate(segments_col, build_run_lengths(lit(0), lit(0)), merge_segment)
