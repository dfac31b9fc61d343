"""Column profiles and control totals for job outputs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

MASK_BITS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in one scan. Empty input yields zeros.

    Each value is shuffled once, with a bitmask of the columns that contain it. Nulls are counted per column.
    """
    cells = df.select(
        posexplode(array(*(col(name).cast("string") for name in df.columns)))
    )
    group_position = when(isnull("col"), col("pos")).otherwise(
        col("pos") - col("pos") % MASK_BITS
    )
    value_stats = cells.groupBy(group_position.alias("place"), "col").agg(
        bit_or(expr(f"shiftleft(1L, pos % {MASK_BITS})")).alias("held_by"),
        count("*").alias("cells"),
    )

    def build_column_stats(position: int, name: str) -> Column:
        bit = position % MASK_BITS
        is_null = isnull("col") & (col("place") == position)
        is_column_value = (
            isnotnull("col")
            & (col("place") == position - bit)
            & (getbit("held_by", lit(bit)) == 1)
        )
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(expr(f"sum(cells) div {len(df.columns)}")).alias("row_count"),
            zeroifnull(F.sum(when(is_null, col("cells")))).alias("null_count"),
            count_if(is_column_value).alias("distinct_count"),
        )

    column_stats = array(
        *(
            build_column_stats(position, name)
            for position, name in enumerate(df.columns)
        )
    )
    return value_stats.agg(column_stats.alias("columns")).select(inline("columns"))


def profile_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Run `profile_columns` on each table and union the results, with the table name in `name_column`."""
    return union_all(
        profile_columns(df).select(lit(name).alias(name_column), "*")
        for name, df in tables.items()
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], sum_columns: Mapping[str, str], name_column: str
) -> DataFrame:
    """Return each table's `row_count` and `control_total`, the sum of its column in `sum_columns`."""
    return union_all(
        df.agg(
            lit(name).alias(name_column),
            count("*").alias("row_count"),
            coalesce(F.sum(sum_columns[name]), lit(0)).alias("control_total"),
        )
        for name, df in tables.items()
    )
