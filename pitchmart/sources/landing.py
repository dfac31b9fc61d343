"""Readers for the landing zone, which holds one `<table>.parquet` file or directory per raw source."""

from collections.abc import Collection
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from pitchmart import schemas
from pitchmart.storage import files


class LandedFile(NamedTuple):
    """Metadata for one file of a landed table. A file overwritten at the same path is treated as a new file."""

    path: str
    size: int
    modified: int


def landed_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the landing zone."""
    return f"{data_dir}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema. Files that arrive after this call are not included."""
    return spark.read.schema(schemas.LANDED_TABLES[table]).parquet(
        landed_path(data_dir, table)
    )


def is_landed(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether a table exists in the landing zone."""
    return files.exists(spark, landed_path(data_dir, table))


def list_landed_files(
    spark: SparkSession, data_dir: str, table: str
) -> frozenset[LandedFile]:
    """List the current files of a landed table without opening them."""
    files_df = spark.read.load(landed_path(data_dir, table), "binaryFile")
    metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
    return frozenset(map(LandedFile._make, metadata_df.collect()))


def read_landed_files(
    spark: SparkSession, table: str, landed_files: Collection[LandedFile]
) -> DataFrame:
    """Read only the given files of a landed table."""
    return spark.read.schema(schemas.LANDED_TABLES[table]).parquet(
        *sorted(file.path for file in landed_files)
    )


def stream_landed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a landed table as a streaming file source."""
    reader = spark.readStream.schema(schemas.LANDED_TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming source only accepts a single file through a glob pattern. This one also matches a directory.
    return reader.parquet(landed_path(data_dir, "{" + table + "}"))


def as_match_records(feed: DataFrame) -> DataFrame:
    """Rename feed columns to the match document field names that the model expects."""
    return feed.withColumnsRenamed(
        {"round_label": "round", "date_text": "date", "time_text": "time"}
    )


def as_team_records(teams: DataFrame) -> DataFrame:
    """Select the team columns and rename them to the team document field names."""
    return teams.select(*schemas.TEAM_FIELDS).toDF(*schemas.TEAM_RECORD.names)


def as_alias_records(aliases: DataFrame) -> DataFrame:
    """Select the alias columns and rename them to the alias document field names."""
    return aliases.select(*schemas.TEAM_ALIASES.names).toDF(*schemas.ALIAS_RECORD.names)


class LandedRecords:
    """Model inputs from the landed tables. Each table's files are listed once, so all readers see the same snapshot."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def matches(self) -> DataFrame:
        return as_match_records(read_landed(self.spark, self.data_dir, "match_feed"))

    @cached_property
    def teams(self) -> DataFrame:
        return as_team_records(read_landed(self.spark, self.data_dir, "teams"))

    @cached_property
    def aliases(self) -> DataFrame:
        return as_alias_records(read_landed(self.spark, self.data_dir, "team_aliases"))
