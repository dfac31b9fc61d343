"""Top-N and latest-record selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `row_number_col` if given.

    Spark applies a row number limit both before and after the shuffle, so a hot key
    shuffles only `limit` rows from each input partition.
    """
    numbered_df = df.withColumn(
        "_number", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_df = numbered_df.where(col("_number") <= limit)
    return (
        top_df.withColumnRenamed("_number", row_number_col)
        if row_number_col
        else top_df.drop("_number")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_cols`. Null keys are treated as equal."""
    return top_per_key(df, keys, [desc(column) for column in version_cols])
