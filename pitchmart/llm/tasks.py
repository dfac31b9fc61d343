"""Helpers for running NumPy code on Arrow batches inside Spark tasks with bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import pitchmart
from pitchmart.storage import files
from pitchmart.storage.scratch import new_scratch_path

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_prepared_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    package_dir = Path(pitchmart.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    files.create(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def make_batched_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to a string or binary column in chunks of about `batch_bytes`."""
    prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in slice_by_bytes(values, batch_bytes)]
        )

    # Nondeterministic so the optimizer doesn't duplicate this expensive call in every filter and column that uses it.
    return arrow_udf(apply, return_type).asNondeterministic()


def slice_by_bytes(
    values: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array into consecutive slices of about `batch_bytes`, keeping each value intact."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets[-1] if len(end_offsets) else 0
    num_slices = max(1, round(total_bytes / batch_bytes))
    bounds = np.unique(
        np.searchsorted(
            end_offsets, np.arange(1, num_slices) * total_bytes / num_slices
        )
    )
    return (
        values[start:stop]
        for start, stop in pairwise([0, *bounds[bounds > 0].tolist(), len(values)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered_key != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)
