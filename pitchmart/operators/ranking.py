"""Ranking by descending scores, globally or within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lag,
    max_by,
    struct,
    when,
    zeroifnull,
)

from pitchmart.operators.windows import BLOCK_ID, RangeBlocks, partition_into_blocks

RANK_COLUMNS = ["rank_pos", "dense_rank_pos", "row_num_pos"]


def with_ranks(
    df: DataFrame,
    scores: Sequence[str],
    within: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add the three `RANK_COLUMNS`, per group or globally, and sort by group and row number.

    Scores are ordered descending with nulls last. Tied rows share `rank_pos`, which leaves gaps,
    and `dense_rank_pos`, which does not. `tiebreak` only affects `row_num_pos`.
    """
    score_order = [
        sort_key for name in scores for sort_key in (isnull(name), -col(name))
    ]
    blocks = partition_into_blocks(df, within, [*score_order, *tiebreak])
    score_window = blocks.within_piece().orderBy(*score_order)
    local_ranks = [
        F.rank().over(score_window),
        F.dense_rank().over(score_window),
        F.row_number().over(blocks.within_piece()),
    ]
    rank, dense_rank, row_number = map(col, RANK_COLUMNS)

    if blocks.split_keys is None:
        partitioned_df = blocks.arranged()
    else:
        partitioned_df = blocks.arranged(
            _compute_rank_offsets(blocks, struct(*score_order))
        )
        rank += zeroifnull(
            col("_rows_before") - when(rank == 1, col("_tied_before")).otherwise(0)
        )
        dense_rank += zeroifnull("_scores_ahead")
        row_number += zeroifnull("_rows_before")
    ranks = (
        value.cast("int").alias(name)
        for name, value in zip(RANK_COLUMNS, (rank, dense_rank, row_number))
    )
    return partitioned_df.withColumns(dict(zip(RANK_COLUMNS, local_ranks))).select(
        *df.columns, *ranks
    )


def with_rank(
    df: DataFrame, scores: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add only `rank_pos`: one plus the number of higher-ranked rows in the group."""
    return with_ranks(df, scores, within).select(*df.columns, "rank_pos")


def get_top_ranked(
    df: DataFrame, limit: int, scores: Sequence[str], tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows of a global `with_ranks`. Their ranks do not depend on the remaining rows."""
    score_order = [desc_nulls_last(name) for name in scores]
    score_window = Window.orderBy(*score_order)
    tiebreak_window = Window.orderBy(*score_order, *tiebreak)
    ranks = [
        F.rank().over(score_window),
        F.dense_rank().over(score_window),
        F.row_number().over(tiebreak_window),
    ]
    return (
        df.orderBy(*score_order, *tiebreak)
        .limit(limit)
        .withColumns(dict(zip(RANK_COLUMNS, ranks)))
    )


def _compute_rank_offsets(blocks: RangeBlocks, score: Column) -> DataFrame:
    """Compute rank offsets for each segment (one group's rows in one block) of the groups that span blocks.

    `_rows_before` counts the group's rows in preceding blocks. Of those, `_tied_before` tie with the
    segment's top row, and the rest have `_scores_ahead` distinct scores.
    """
    segment_keys = [*blocks.keys, BLOCK_ID]
    tie_counts = (
        blocks.split_rows()
        .groupBy(*segment_keys, score.alias("_score"))
        .agg(count("*").alias("_tied"))
    )
    segment_stats = tie_counts.groupBy(*segment_keys).agg(
        F.sum("_tied").alias("_rows"),
        count("*").alias("_scores"),
        F.min("_score").alias("_best"),
        F.max("_score").alias("_worst"),
        max_by("_tied", "_score").alias("_tied_at_end"),
    )

    # A tie can cross a block boundary, or even span several whole blocks.
    segment_window = blocks.across_pieces()
    segments_with_ties = segment_stats.withColumns(
        {
            "_continues_tie": col("_best").eqNullSafe(
                lag("_worst").over(segment_window)
            ),
            "_tied_so_far": F.sum("_tied_at_end").over(
                segment_window.partitionBy(*blocks.keys, "_worst")
            ),
        }
    )
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    return segments_with_ties.select(
        *segment_keys,
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        when(col("_continues_tie"), lag("_tied_so_far").over(segment_window))
        .otherwise(0)
        .alias("_tied_before"),
        (
            F.sum("_scores").over(preceding_window)
            - count_if("_continues_tie").over(segment_window)
        ).alias("_scores_ahead"),
    )
