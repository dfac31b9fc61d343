"""Run streaming queries with configurable triggers and checkpoint recovery."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pitchmart.session import using_settings
from pitchmart.storage.scratch import temporary_spills
from pitchmart.storage.tables import Table

# RocksDB keeps state on the executors' disks, so state size is not limited by the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction settings for a streaming query.

    Without an `interval`, the query processes all available input and terminates. With one, such as
    '1 minute', it runs until stopped. Output tables are compacted every `compact_every` batches.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    compact_every: int = 100


AVAILABLE_NOW = Pace()


def run_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    tables: Sequence[Table],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and a commit label for its writes to `tables`.

    After a restart Spark may replay the last batch with the same label, so `process_batch` must either skip
    labels that are already committed or be idempotent. The checkpoint is stored in the first table's directory.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_spills(spark):
            process_batch(batch_df, f"batch_{batch_id}")
        if (batch_id + 1) % trigger_config.compact_every == 0:
            for table in tables:
                table.compact()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    with using_settings(spark, ROCKSDB_STATE_SETTINGS):
        query = _apply_trigger(writer, trigger_config).start(
            checkpointLocation=f"{tables[0].path}/_progress"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not tables[0].exists():
        process_batch(spark.createDataFrame([], stream_df.schema), "no_input")


def _apply_trigger(writer: DataStreamWriter, trigger_config: Pace) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=trigger_config.interval)
        if trigger_config.interval
        else writer.trigger(availableNow=True)
    )
