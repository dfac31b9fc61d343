"""Write and read sharded WARC archives.

Output is byte-for-byte deterministic. Shards are page id ranges derived from exact cumulative sizes rather than
sampling; each shard's records are sorted and roll over to a new file at a compressed size limit; and all headers
and digests are regenerated from the content. Tasks write each file under a temporary name and then rename it,
so retries are idempotent. The manifest commits the archive, and readers only open the files it lists.

Tasks access files through PyArrow, so the folder must be on a file system that both PyArrow and Spark support.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchmart.llm.tasks import BATCH_BYTES, prepare_session, sanitize_text
from pitchmart.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import measure, estimate_num_partitions
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.storage import files
from pitchmart.storage.scratch import shuffle_cleanup, spill_and_measure

MANIFEST_NAME = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

TARGET_FILE_BYTES = 128 * 2**20
# Target shard count, adjusted to keep the uncompressed shard size within the bounds below.
NUM_SHARDS = 256
SMALLEST_SHARD_BYTES = 2**18
LARGEST_SHARD_BYTES = 2**30
# Smaller shards are packed into one task, up to about this size.
TARGET_TASK_BYTES = 16 * 2**20
# Estimated per-record overhead, excluding the payload.
HEADER_BYTES = 512
# Shards consist of whole runs of 2 ** RUN_BITS consecutive ids, which keeps the shard lookup table small.
RUN_BITS = 8


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the largest id are written
    as responses and the rest as revisits. Null html becomes an empty payload, a null URL becomes `about:blank`,
    and null ids sort first. A file exceeds `file_bytes` only if a single record pushes it over on its own. Other
    columns are ignored, and empty input produces an empty manifest. A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    if files.exists(spark, f"{folder}/{MANIFEST_NAME}"):
        raise FileExistsError(f"{folder} already holds an archive")
    folder_uri = files.qualify_path(spark, folder)
    manifest = _shard_and_sort_pages(pages, min_revisit_bytes).mapInArrow(
        lambda batches: _write_shards(batches, folder_uri, file_bytes, date),
        from_arrow_schema(MANIFEST_SCHEMA),
    )
    staging_path = f"{folder}/{_temporary_name()}"
    with shuffle_cleanup(spark):
        manifest.write.json(staging_path)
    files.rename(spark, staging_path, f"{folder}/{MANIFEST_NAME}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a committed archive, with its size, checksum, record count and id range."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST_NAME}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records, streaming each file. Revisits have a null `payload`.

    Digests and record counts are validated, so a corrupt or truncated file raises an error.
    """
    prepare_session(spark)
    folder_uri = files.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)
    num_partitions = estimate_num_partitions(
        spark, manifest.agg(F.sum("bytes")).first()[0] or 0
    )
    file_list = manifest.select("file", "records").repartition(num_partitions, "file")
    return file_list.mapInArrow(
        lambda batches: _read_files(batches, folder_uri),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _shard_and_sort_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return sorted pages with their `shard` and, for revisits, their `original`. Payloads are shuffled only once."""
    page_id = col("page_id").cast("long")
    records = pages.select(
        page_id,
        coalesce(shiftright(page_id, RUN_BITS), lit(-(2**63))).alias("run"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    size_sum = F.sum(col("size") + HEADER_BYTES)
    metadata, metrics = spill_and_measure(
        records.withColumn("size", length("payload")).drop("payload"), bytes=size_sum
    )

    total_bytes = metrics["bytes"] or 1
    shard_bytes = min(
        max(math.ceil(total_bytes / NUM_SHARDS), SMALLEST_SHARD_BYTES),
        LARGEST_SHARD_BYTES,
    )
    runs = partition_into_blocks(
        metadata.groupBy("run").agg(size_sum.alias("bytes")), [], ["run"]
    )
    shard = floor((col("end") - col("bytes")) / shard_bytes).cast("int").alias("shard")
    shard_lookup = measure(runs.with_running_sums(end="bytes").select("run", shard))

    # Union in a marker row per revisit and sort it next to its page, to avoid joining against the payloads.
    revisit_markers = _find_revisits(metadata.where(col("size") >= min_revisit_bytes))
    combined = lookup_join(
        records.unionByName(revisit_markers, allowMissingColumns=True),
        shard_lookup,
        ["run"],
    )
    # Shards are already equal-sized ranges, so partitioning by shard id needs no sampling pass over the payloads.
    partitioned = combined.repartitionById(
        _estimate_writer_tasks(pages.sparkSession, total_bytes, shard_bytes), "shard"
    )
    ordered = partitioned.sortWithinPartitions("shard", "page_id", "digest", "url")
    annotated = ordered.withColumn(
        "original",
        F.max("original").over(Window.partitionBy("shard", "page_id", "digest")),
    )
    return annotated.where(isnotnull("payload")).sortWithinPartitions(
        "shard", "page_id", "digest", "url"
    )


def _estimate_writer_tasks(
    spark: SparkSession, total_bytes: int, shard_bytes: int
) -> int:
    """Return enough tasks to use every core at up to about `TARGET_TASK_BYTES` each, capped at the shard count."""
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TARGET_TASK_BYTES),
    )
    return min(target_tasks, math.ceil(total_bytes / shard_bytes))


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Find the `original` of each page whose payload also appears under a larger id, without collecting groups."""
    latest = F.max(struct("page_id", "url")).alias("original")
    duplicates = (
        metadata.groupBy("digest")
        .agg(latest, count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    joined = lookup_join(
        metadata.select("run", "page_id", "digest"), duplicates, ["digest"]
    )
    return joined.where(
        isnotnull("original") & ~col("page_id").eqNullSafe(col("original.page_id"))
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder_uri: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        records = _iter_compressed_records(shard_rows, date)
        next_record, entries = next(records), []
        while next_record:
            with _PendingFile(folder_uri) as pending_file:
                pending_file.append(build_warcinfo_record(shard, len(entries), date))
                page_ids = []
                while next_record and (
                    not page_ids
                    or pending_file.size + len(next_record[1]) <= file_bytes
                ):
                    page_ids.append(next_record[0])
                    pending_file.append(next_record[1])
                    next_record = next(records, None)
                entry = pending_file.publish(f"{shard:06d}-{len(entries):04d}")
            entries.append(
                dict(
                    entry,
                    records=len(page_ids),
                    first_page_id=page_ids[0],
                    last_page_id=page_ids[-1],
                )
            )
        yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)


def _iter_compressed_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, url, _), duplicate_rows in groupby(
        rows, itemgetter("page_id", "url", "digest")
    ):
        for copy_index, row in enumerate(duplicate_rows):
            original = row["original"] and Capture(**row["original"])
            yield page_id, build_page_record(
                Capture(page_id, url, copy_index), row["payload"], date, original
            )


class _PendingFile(ExitStack):
    """An output file with a unique temporary name, deleted on exit unless it has been published."""

    def __init__(self, folder_uri: str):
        super().__init__()
        self.file_system, self.folder = FileSystem.from_uri(folder_uri)
        self.file_system.create_dir(self.folder)
        self.path = f"{self.folder}/{_temporary_name()}"
        self.callback(self._discard)
        self.stream = self.enter_context(
            self.file_system.open_output_stream(self.path, None, BATCH_BYTES)
        )
        self.checksum = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> None:
        self.stream.write(content)
        self.checksum.update(content)
        self.size += len(content)

    def publish(self, stem: str) -> dict:
        """Move the file to its final name and return its name, size and checksum.

        The name includes the checksum, so an existing file with that name is identical output from an earlier attempt.
        """
        self.stream.close()
        name = f"{stem}-{self.checksum.hexdigest()[:16]}.warc.gz"
        if not self._exists(f"{self.folder}/{name}"):
            self.file_system.move(self.path, f"{self.folder}/{name}")
        return {"file": name, "bytes": self.size, "sha256": self.checksum.hexdigest()}

    def _discard(self) -> None:
        if self._exists(self.path):
            self.file_system.delete_file(self.path)

    def _exists(self, path: str) -> bool:
        return self.file_system.get_file_info(path).type != FileType.NotFound


def _temporary_name() -> str:
    return f"pending-{uuid.uuid4().hex}.open"


def _read_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        num_records, buffer, buffer_bytes = 0, [], 0
        with file_system.open_input_stream(
            f"{folder}/{entry['file']}", None
        ) as gzipped, gzip.open(gzipped) as stream:
            for num_records, page in enumerate(read_pages(stream), 1):
                buffer.append(page | {"file": entry["file"]})
                buffer_bytes += page["payload_bytes"] + HEADER_BYTES
                if buffer_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {num_records} records, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
