"""Streaming jobs in which a later record can correct or annul an earlier one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, struct, when, zeroifnull

from pitchmart.functions.dates import parse_day, season_start_year
from pitchmart.model.fixtures import (
    ARRIVAL_ORDER,
    FIXTURE_KEY,
    FLAT_FIXTURE_KEY,
    SEASON_KEY,
    is_scored,
    latest_versions,
    get_valid_fixtures,
)
from pitchmart.model.star import goal_columns
from pitchmart.reports.seasons import compute_league_tables
from pitchmart.sources.landing import stream_landed
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store
from pitchmart.streaming.facts import filter_new_records
from pitchmart.streaming.runner import AVAILABLE_NOW, Pace, run_micro_batches


def season_cluster_key(season: Column | str) -> Column:
    """Encode season and competition as a numeric clustering key, so a batch scans only the seasons it affects."""
    return (
        shiftleft(zeroifnull(season).cast("long"), 32) + F.hash("competition")
    ).alias("league")


def select_record_outcomes(feed_df: DataFrame) -> DataFrame:
    """Select the feed columns that determine a fixture's state."""
    flattened_df = feed_df.select(
        "*", *goal_columns(), col("score.ft").isNotNull().alias("is_result")
    )
    return flattened_df.select(
        *FIXTURE_KEY, *ARRIVAL_ORDER, "is_result", "ft_home", "ft_away"
    )


def to_fixture_summaries(outcomes_df: DataFrame) -> DataFrame:
    """Convert each record to a single-record fixture summary, the partial aggregate used by `merge_summaries`."""
    score = when(col("is_result"), struct("ft_home", "ft_away"))
    return outcomes_df.select(
        *FIXTURE_KEY,
        season_cluster_key(season_start_year(parse_day("date_text"))),
        lit(1).cast("long").alias("records"),
        when(col("is_result"), col("received_at")).alias("first_result_at"),
        struct(*ARRIVAL_ORDER, "is_result").alias("latest"),
        score.alias("lowest_score"),
        score.alias("highest_score"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate summaries to one row per fixture and derive its `state`. The result is independent of merge order."""
    merged_df = summaries.groupBy(*FIXTURE_KEY, "league").agg(
        F.sum("records").alias("records"),
        *(F.min(name).alias(name) for name in ("first_result_at", "lowest_score")),
        *(F.max(name).alias(name) for name in ("latest", "highest_score")),
    )
    state = (
        when(col("first_result_at").isNull(), "scheduled")
        .when(~col("latest.is_result"), "annulled")
        .when(col("lowest_score") != col("highest_score"), "corrected")
        .otherwise("played")
    )
    return merged_df.withColumn("state", state)


def stream_fixture_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the state of each fixture: scheduled, played, corrected or annulled."""
    store = Store(spark, output_dir)
    states_table = store.keyed_table("fixture_states", FIXTURE_KEY, cluster_by="league")
    processed_table = store.table("fixture_records", cluster_by="record_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Commit the processed ids last, so retrying an interrupted batch selects the same new records.
        if not processed_table.has(label):
            new_records_df = checkpoint(
                filter_new_records(select_record_outcomes(batch_df), processed_table)
            )
            states_table.merge(
                to_fixture_summaries(new_records_df), merge_summaries, label
            )
            processed_table.append(new_records_df.select("record_id"), label)

    run_micro_batches(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch),
        process_batch,
        [states_table, processed_table],
        pace,
    )
    return states_table.read().select(
        *FIXTURE_KEY, "records", "first_result_at", "state"
    )


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live league standings in which corrections and annulments retract earlier results.

    Each micro-batch upserts its fixtures, then recomputes standings only for the affected competitions and seasons.
    """
    store = Store(spark, output_dir)
    standings_table = store.keyed_table("live_standings", SEASON_KEY)
    fixtures_table = store.keyed_table(
        "live_fixtures", FLAT_FIXTURE_KEY, cluster_by="league"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        fixtures_table.merge(batch_df, latest_versions, label)
        if not standings_table.has(label):
            affected_seasons_df = checkpoint(
                batch_df.select(*SEASON_KEY, "league").distinct()
            )
            standings_df = compute_league_tables(
                fixtures_table.rows_for(affected_seasons_df, SEASON_KEY).where(
                    is_scored()
                )
            )
            updates_df = standings_df.select(
                *SEASON_KEY, "team_name", "played", "points", "goal_diff", "rank_pos"
            )
            standings_table.upsert(updates_df, label, replacing=affected_seasons_df)

    records_df = get_valid_fixtures(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch)
    )
    projected_df = records_df.select(
        *FLAT_FIXTURE_KEY,
        "season",
        season_cluster_key("season"),
        *ARRIVAL_ORDER,
        "ft_home",
        "ft_away",
    )
    run_micro_batches(
        projected_df, process_batch, [standings_table, fixtures_table], pace
    )
    return standings_table.read()
