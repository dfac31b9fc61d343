"""Streaming aggregations backed by Spark's state store. Writes are idempotent because they overwrite totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, window

from pitchmart.functions.dates import parse_day
from pitchmart.model import star
from pitchmart.sources.landing import as_match_records, stream_landed
from pitchmart.storage.tables import Store
from pitchmart.streaming.runner import AVAILABLE_NOW, Pace, run_micro_batches

WINDOW_LENGTH, WINDOW_STEP = "7 days", "1 day"
GRACE_DAYS = 1
ARRIVAL_COUNT_COLUMNS = ["deliveries", "results", "late_results"]


def count_daily_arrivals(feed_df: DataFrame) -> DataFrame:
    """Count deliveries, results and late results by date received."""
    received_date = col("received_at").cast("date")
    is_result = col("score.ft").isNotNull()
    is_late = datediff(received_date, parse_day("date_text")) > GRACE_DAYS
    return feed_df.groupBy(received_date.alias("day")).agg(
        count("*").alias("deliveries"),
        count_if(is_result).alias("results"),
        count_if(is_result & is_late).alias("late_results"),
    )


def sum_sliding_weeks(daily_counts_df: DataFrame) -> DataFrame:
    """Sum daily counts over seven-day sliding windows that start at each midnight."""
    return (
        daily_counts_df.groupBy(
            window(col("day").cast("timestamp_ntz"), WINDOW_LENGTH, WINDOW_STEP)
        )
        .agg(*(F.sum(name).alias(name) for name in ARRIVAL_COUNT_COLUMNS))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            *ARRIVAL_COUNT_COLUMNS
        )
    )


def stream_team_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the monthly team aggregate. Each micro-batch upserts only the groups it changed."""
    table = Store(spark, output_dir).keyed_table("live_team_month", star.TEAM_MONTH_KEY)
    records_df = as_match_records(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch)
    )
    team_month_df = star.agg_team_month(
        star.fact_team_matches(star.fact_matches(records_df))
    )
    run_micro_batches(team_month_df, table.upsert, [table], pace, output_mode="update")
    return table.read()


def stream_arrival_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor feed volume and late results over seven-day sliding windows, keeping one state row per day."""
    table = Store(spark, output_dir).table("arrival_windows")
    daily_counts_df = count_daily_arrivals(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch)
    )

    def process_batch(all_days_df: DataFrame, label: str) -> None:
        table.replace(sum_sliding_weeks(all_days_df), label)

    run_micro_batches(
        daily_counts_df, process_batch, [table], pace, output_mode="complete"
    )
    return table.read()
