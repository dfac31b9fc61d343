"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchmart.session import using_settings
from pitchmart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spill paths written so far in the innermost `temporary_spills` block, or None outside of one.
_scoped_spill_paths: ContextVar[list[str] | None] = ContextVar(
    "block_spills", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pitchmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/pitchmart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe(df, aggregates)
    return checkpoint(observed_df), observation.get


def spill(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `checkpoint`, but materialize as Parquet in a new directory that is deleted when Spark exits.

    This is more expensive to write and much cheaper to read, so it suits large results that are read
    several times. It also gives the optimizer accurate size statistics, whereas a checkpoint keeps the
    original estimate, which iterative self-joins square on every iteration.
    """
    spill_path = new_scratch_path(df.sparkSession, "spill")
    df.write.parquet(spill_path, partitionBy=list(partition_by))
    if (scoped_paths := _scoped_spill_paths.get()) is not None:
        scoped_paths.append(spill_path)
    else:
        fs, hadoop_path = files.get_fs_and_path(df.sparkSession, spill_path)
        fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(spill_path)


def spill_and_measure(
    df: DataFrame, partition_by: Sequence[str] = (), /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Spill a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe(df, aggregates)
    return spill(observed_df, partition_by), observation.get


@contextmanager
def temporary_spills(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the spill directories that the current thread wrote inside the block."""
    spill_paths: list[str] = []
    token = _scoped_spill_paths.set(spill_paths)
    try:
        yield
    finally:
        _scoped_spill_paths.reset(token)
        for spill_path in spill_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, spill_path)
            fs.delete(hadoop_path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each write instead of at a later GC."""
    return using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _observe(
    df: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        ),
        observation,
    )
