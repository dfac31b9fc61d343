"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory. Each write goes to a new subdirectory of plain Parquet, JSON or CSV files and is
committed by creating an empty marker of the same name in `_commits/`. Readers therefore see either the
old snapshot or the new one, and a job can read the table it is about to overwrite. A write can carry a
label, such as a batch ID, that a restarted job uses as an idempotency key. Tables replaced in one transaction
share a `set_<id>` label, and their commits become visible only once it exists in the sibling `_sets/` directory.

Nothing is deleted: `superseded` lists what a retention job may remove. Concurrent writers are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, xxhash64
from pyspark.sql.types import DateType, IntegralType, StructType

from pitchmart.operators.joins import null_safe_join, semi_join_values
from pitchmart.operators.sizing import SizedTable, estimate_table_bytes
from pitchmart.session import run_concurrently
from pitchmart.storage import files
from pitchmart.storage.scratch import (
    checkpoint,
    checkpoint_and_measure,
    new_scratch_path,
)

FULL, DELTA = "full", "delta"
SET_LABEL, SET_MARKERS = "set_", "_sets"
# Maximum number of clustering column values to push down to the file scan as an IN filter.
MAX_IN_FILTER_VALUES = 10_000
FORMAT_OPTIONS = {
    # Parquet falls back to plain encoding once a column's dictionary is full, by default at about 40,000 club names.
    "parquet": {"parquet.dictionary.page.size": 8 * 2**20},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Gzip is not splittable, so keep files small. Level 3 compresses best among zlib's fast levels.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 500_000,
}

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A single write: either a complete snapshot (`full`) or an incremental change (`delta`)."""

    number: int
    kind: str
    token: str
    label: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        number, kind, token, *label = name.split("-", 3)
        return cls(int(number), kind, token, "".join(label))

    @property
    def name(self) -> str:
        return "-".join(
            filter(None, [f"{self.number:08d}", self.kind, self.token, self.label])
        )


class Table:
    """A table that supports atomic overwrites and appends.

    If `cluster_by` is set, files are sorted by that column to enable data skipping in `rows_for`. If `gzip` is
    set, files are gzip-compressed, which readers detect automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        cluster_by: str | None = None,
        gzip: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.cluster_by = cluster_by
        self.gzip = gzip

    def commits(self) -> Iterator[Commit]:
        """Yield the completed commits, newest first."""
        set_markers_dir = f"{self.path}/../{SET_MARKERS}"
        for commit in map(
            Commit.parse,
            files.iter_file_names_desc(self.spark, f"{self.path}/_commits/*"),
        ):
            if not commit.label.startswith(SET_LABEL) or files.exists(
                self.spark, f"{set_markers_dir}/{commit.label}"
            ):
                yield commit

    def exists(self) -> bool:
        return any(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        marker_names = files.iter_file_names_desc(
            self.spark, f"{self.path}/_commits/*-{label}"
        )
        return any(Commit.parse(name).label == label for name in marker_names)

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, oldest first."""
        return [self._folder(commit) for commit in self._current_commits()]

    def superseded(self) -> list[str]:
        """Return the directories of old snapshots and abandoned writes, which no new reader will open."""
        current_commits = self._current_commits()
        all_writes = map(
            Commit.parse,
            files.iter_file_names_desc(
                self.spark, f"{self.path}/[0-9]*-{{{FULL},{DELTA}}}-*"
            ),
        )
        # A write numbered higher than the latest commit may still be in progress.
        return [
            self._folder(write)
            for write in all_writes
            if write not in current_commits
            and write.number <= current_commits[-1].number
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        commits = self._current_commits()
        return self._visible(self._load(commits), commits)

    def rows_for(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Look up the stored rows for a batch's keys, pruning the scan to the batch's `cluster_by` values.

        The keys must functionally determine `cluster_by`. They are compared by hash, which keeps the key set
        small and the match null-safe, but a hash collision can also return all rows of an unrelated key.
        """
        cluster_col = col(self.cluster_by) if self.cluster_by else lit(0)
        lookup_df = batch_df.select(
            xxhash64(*keys).alias("hash"), cluster_col.alias("place")
        ).distinct()
        # Collect the bounds as strings, because Spark supports dates outside Python's range.
        lookup_df, stats = checkpoint_and_measure(
            lookup_df,
            size=estimate_table_bytes(lookup_df.select("hash")),
            low=F.min("place").cast("string"),
            high=F.max("place").cast("string"),
            nulls=count_if(isnull("place")),
        )
        low, high = (
            lit(stats[bound]).cast(lookup_df.schema["place"].dataType)
            for bound in ("low", "high")
        )
        scan_filter = cluster_col.between(low, high) & self._among_places(lookup_df)
        if stats["nulls"]:
            scan_filter |= cluster_col.isNull()

        commits = self._current_commits()
        matched_df = semi_join_values(
            self._load(commits).where(scan_filter),
            xxhash64(*keys),
            SizedTable(lookup_df, stats["size"]),
        )
        return self._visible(matched_df, commits)

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        self.commit(self.stage(df, FULL, label, partition_by))

    def append(self, df: DataFrame, label: str = "") -> None:
        self.commit(self.stage(df, DELTA, label))

    def compact(self) -> None:
        """Rewrite the current snapshot as a single full commit."""
        df = self.read()
        self.replace(
            df.repartitionByRange(self.cluster_by, xxhash64(*df.columns))
            if self.cluster_by
            else df
        )

    def stage(
        self,
        df: DataFrame,
        kind: str = FULL,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> Commit:
        """Write the data files without committing them."""
        if not re.fullmatch(r"[\w-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        commit_number = self._next_number()
        commit = Commit(
            commit_number,
            kind if commit_number > 1 else FULL,
            uuid.uuid4().hex[:8],
            label,
        )
        commit_dir = self._folder(commit)
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_by, self.cluster_by)
        options = FORMAT_OPTIONS[self.file_format] | self._compression()
        df.write.save(
            commit_dir, self.file_format, partitionBy=list(partition_by), **options
        )
        files.create(self.spark, f"{commit_dir}/_schema.json", df.schema.json())
        return commit

    def commit(self, staged: Commit) -> None:
        """Make a staged write visible to readers."""
        files.create(self.spark, f"{self.path}/_commits/{staged.name}")
        log.info("committed %s", self._folder(staged))

    def _compression(self) -> dict[str, str | int]:
        """Return compression options: gzip if enabled, else for Parquet the session's codec or Zstandard if unset."""
        if self.gzip:
            return GZIP_OPTIONS
        session_codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None)
        return (
            {"compression": session_codec or "zstd"}
            if self.file_format == "parquet"
            else {}
        )

    def _among_places(self, lookup_df: DataFrame) -> Column:
        """Build a pushdown IN filter so the scan skips gaps between a batch's integer or date clustering values."""
        data_type = lookup_df.schema["place"].dataType
        if self.cluster_by and isinstance(data_type, (IntegralType, DateType)):
            cluster_values = (
                lookup_df.select(col("place").cast("string"))
                .dropna()
                .distinct()
                .take(MAX_IN_FILTER_VALUES + 1)
            )
            if 0 < len(cluster_values) <= MAX_IN_FILTER_VALUES:
                in_list = ", ".join(
                    f"CAST('{value}' AS {data_type.simpleString()})"
                    for (value,) in sorted(cluster_values)
                )
                return expr(f"`{self.cluster_by}` IN ({in_list})")
        return lit(True)

    def _current_commits(self) -> list[Commit]:
        """Return the latest full commit and all subsequent deltas, oldest first."""
        current_commits = []
        for commit in self.commits():
            current_commits.insert(0, commit)
            if commit.kind == FULL:
                return current_commits
        raise FileNotFoundError(f"no table has been written at {self.path}")

    def _load(self, commits: list[Commit]) -> DataFrame:
        commit_dirs = [self._folder(commit) for commit in commits]
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{commit_dirs[-1]}/_schema.json"))
        )
        df = self.spark.read.load(
            commit_dirs, self.file_format, schema, **FORMAT_OPTIONS[self.file_format]
        )
        return df.select(*schema.names)

    def _visible(self, df: DataFrame, commits: list[Commit]) -> DataFrame:
        """Return the rows that have not been deleted or replaced by a later commit."""
        return df

    def _next_number(self) -> int:
        return next((commit.number for commit in self.commits()), 0) + 1

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key, writing only the changes.

    Each delta records the keys it replaces, and readers filter out earlier rows with those
    keys. Keys need not be unique, and key matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster_by: str | None = None,
    ):
        super().__init__(spark, path, cluster_by=cluster_by)
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Delete the stored rows whose keys appear in `replacing` (default: `df`), then insert `df`."""
        staged = self.stage(df, DELTA, label)
        if staged.kind == DELTA:
            replaced_keys_df = (
                self._load([staged]) if replacing is None else replacing
            ).select(*self.keys)
            replaced_keys_df.withColumn("_write", lit(staged.number)).write.parquet(
                self._replaced_keys_folder(staged)
            )
        self.commit(staged)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Apply `merge_fn` to `df` unioned with the stored rows for its keys, and upsert the result once per label.

        `df` is evaluated twice, so checkpoint it first if it is expensive to compute.
        """
        if not self.exists():
            self.replace(merge_fn(df), label)
        elif not self.has(label):
            existing_df = checkpoint(self.rows_for(df, self.keys).select(*df.columns))
            self.upsert(
                merge_fn(df.unionByName(existing_df)), label, replacing=existing_df
            )

    def append(self, df: DataFrame, label: str = "") -> None:
        self.upsert(df, label, replacing=df.where(lit(False)))

    def stage(
        self,
        df: DataFrame,
        kind: str = FULL,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> Commit:
        return super().stage(
            df.withColumn("_write", lit(self._next_number())), kind, label, partition_by
        )

    def _visible(self, df: DataFrame, commits: list[Commit]) -> DataFrame:
        if len(commits) > 1:
            reader = self.spark.read.schema(df.select(*self.keys, "_write").schema)
            replaced_keys_df = reader.parquet(
                *map(self._replaced_keys_folder, commits[1:])
            )
            tombstones_df = replaced_keys_df.groupBy(*self.keys).agg(
                F.max("_write").alias("_replaced_by")
            )
            df = null_safe_join(
                df,
                tombstones_df,
                self.keys,
                "left_anti",
                col("_write") < col("_replaced_by"),
            )
        return df.drop("_write")

    def _replaced_keys_folder(self, commit: Commit) -> str:
        return f"{self._folder(commit)}/_replaces/keys"


class Store:
    """A directory of named tables. Defaults to a new scratch path in the cluster's shared directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        file_format: str = "parquet",
        gzip: bool = False,
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "output")
        self.file_format = file_format
        self.gzip = gzip

    def table(self, name: str, cluster_by: str | None = None) -> Table:
        return Table(
            self.spark, f"{self.path}/{name}", self.file_format, cluster_by, self.gzip
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], cluster_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, cluster_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.table(name).replace(df)
        return self.read(name)

    def replace(
        self, sources: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, commit them atomically with one marker, and read them back.

        If building a DataFrame triggers Spark jobs, pass a callable so that those jobs also run concurrently.
        """
        label = SET_LABEL + uuid.uuid4().hex[:16]

        def stage_table(name: str) -> Commit:
            source = sources[name]
            return self.table(name).stage(
                source() if callable(source) else source, label=label
            )

        for name, staged in run_concurrently(
            self.spark, {name: partial(stage_table, name) for name in sources}
        ).items():
            self.table(name).commit(staged)
        files.create(self.spark, f"{self.path}/{SET_MARKERS}/{label}")
        return {name: self.read(name) for name in sources}


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at `path` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()
