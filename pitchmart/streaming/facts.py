"""Streaming jobs that load match records into fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchmart.model import star
from pitchmart.model.fixtures import DELIVERY_COLUMNS
from pitchmart.model.resolution import (
    RESOLVED_COLUMNS,
    SPELLING_KEY,
    home_away_spelling_keys,
    build_full_lookup,
    look_up_names,
)
from pitchmart.model.warehouse import Model
from pitchmart.operators.sizing import measure
from pitchmart.sources.feeds import (
    FETCH_ORDER,
    filter_documents_by_fetch,
    latest_fetches,
    read_feed,
)
from pitchmart.sources.landing import as_match_records, stream_landed
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store, Table
from pitchmart.streaming.runner import AVAILABLE_NOW, Pace, run_micro_batches


def filter_new_records(batch_df: DataFrame, processed_table: Table) -> DataFrame:
    """Deduplicate a batch and drop records whose `record_id` is already in `processed_table`.

    A record can be redelivered at any time, so ids are looked up in storage instead of being kept in
    unbounded streaming state. Only the batch's id range is scanned, and only matching stored rows
    are shuffled.
    """
    if not processed_table.exists():
        return batch_df.distinct()
    deduped_df = checkpoint(batch_df.distinct())
    return deduped_df.join(
        processed_table.rows_for(deduped_df, ["record_id"]), "record_id", "left_anti"
    )


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load the feed into a fact table, deduplicating redelivered records no matter how late they arrive."""
    table = Store(spark, output_dir).table("delivered_matches", cluster_by="record_id")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not table.has(label):
            records_df = as_match_records(filter_new_records(batch_df, table))
            table.append(star.fact_matches(records_df, keep=DELIVERY_COLUMNS), label)

    run_micro_batches(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch),
        process_batch,
        [table],
        pace,
    )
    return table.read()


def stream_resolve_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Resolve team names as records arrive, producing the same rows as `resolve_matches` plus `record_id`.

    The aliases and the team dimension are read once at startup. Restart the stream to pick up changes to them.
    """
    table = Store(spark, output_dir).table("resolved_deliveries")
    model = Model.from_landing(spark, data_dir)
    team_lookup = measure(build_full_lookup(model.records.aliases, model.dim_teams))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not table.has(label):
            fact_df = star.fact_matches(as_match_records(batch_df), keep=["record_id"])
            resolved_df = look_up_names(
                fact_df, team_lookup, SPELLING_KEY, home_away_spelling_keys()
            )
            table.append(resolved_df.select("record_id", *RESOLVED_COLUMNS), label)

    run_micro_batches(
        stream_landed(spark, data_dir, "match_feed", pace.files_per_batch),
        process_batch,
        [table],
        pace,
    )
    return table.read()


def stream_documents_to_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert fetched documents into the match fact table. Each document replaces all rows for its URL.

    A second table tracks the latest fetch per URL, including fetches that produced no rows, so that
    an older fetch arriving out of order is ignored.
    """
    store = Store(spark, output_dir)
    facts_table = store.keyed_table("document_matches", ["url"])
    fetches_table = store.keyed_table("document_fetches", ["url"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Every scan of a micro-batch reads all its columns, so pick the latest fetches from a checkpoint without bodies.
        fetches_df = checkpoint(batch_df.select("url", *FETCH_ORDER))
        fetches_table.merge(fetches_df, latest_fetches, label)
        if not facts_table.has(label):
            latest_df = checkpoint(
                fetches_df.join(
                    fetches_table.rows_for(fetches_df, ["url"]), "fetch_id", "left_semi"
                )
            )
            lineage_cols = ["url", "fetch_id"]
            records_df = read_feed(
                filter_documents_by_fetch(batch_df, latest_df), "matches", lineage_cols
            )
            facts_table.upsert(
                star.fact_matches(records_df, lineage_cols), label, replacing=latest_df
            )

    documents_df = stream_landed(
        spark, data_dir, "feed_documents", pace.files_per_batch
    )
    run_micro_batches(
        documents_df.where(col("feed") == "matches"),
        process_batch,
        [facts_table, fetches_table],
        pace,
    )
    return facts_table.read()
