"""Merge alias CSV files into the manually maintained alias list, skipping entries that conflict with it or each other.

Entries are compared as pairs of upper-cased source and target. Entries missing either value are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    upper,
    when,
)

from pitchmart import schemas
from pitchmart.operators.joins import lookup_join
from pitchmart.sources.csv_files import scan_alias_files
from pitchmart.sources.landing import read_landed
from pitchmart.storage.scratch import spill, temporary_spills
from pitchmart.storage.tables import Store

KNOWN = "known"
CONFLICT = "conflict"
ADDED = "added"
ALIAS_PAIR_KEY = ["source_key", "target_key"]


def count_alias_pairs(csv_records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate both inputs by `ALIAS_PAIR_KEY` into `records` and `files` counts, one `spelling` and a `listed` flag."""
    alias_cols = schemas.TEAM_ALIASES.names
    entries = csv_records.unionByName(
        aliases.select(*alias_cols), allowMissingColumns=True
    ).dropna(subset=alias_cols)
    return entries.groupBy(
        *(upper(name).alias(key) for name, key in zip(alias_cols, ALIAS_PAIR_KEY))
    ).agg(
        count("file_name").alias("records"),
        count_distinct("file_name").alias("files"),
        F.min(struct(*alias_cols)).alias("spelling"),
        bool_or(isnull("file_name")).alias("listed"),
    )


def classify_alias_pairs(pair_counts: DataFrame) -> DataFrame:
    """Assign a `status` to each pair found in a file. Materialize `pair_counts` first, as it is read more than once."""
    conflicting_sources = (
        pair_counts.groupBy("source_key")
        .agg(count("*").alias("targets"))
        .where("targets > 1")
    )
    status = (
        when(col("listed"), KNOWN).when(isnotnull("targets"), CONFLICT).otherwise(ADDED)
    )
    incoming_pairs = lookup_join(
        pair_counts.where("records > 0"), conflicting_sources, ["source_key"]
    )
    return incoming_pairs.select(
        *ALIAS_PAIR_KEY, "records", "files", status.alias("status"), "spelling"
    )


def import_alias_folder(
    spark: SparkSession, data_dir: str, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a directory of alias CSV files into the alias list and return the import status of each pair in the files.

    A pair is 'known' if it is already listed, a 'conflict' if the list or any file maps its source to another target,
    and otherwise 'added'. Four tables are written together: `team_aliases`, the unchanged landed list plus one row
    for each added pair; `alias_conflicts`, for manual resolution; `alias_rejects`, the overlong records; and
    `alias_import`, the result. `csv_path` may also be the table written by `repair_aliases`.
    """
    scan = scan_alias_files(spark, csv_path)
    aliases = read_landed(spark, data_dir, "team_aliases")
    with temporary_spills(spark):
        classified_pairs = classify_alias_pairs(
            spill(count_alias_pairs(scan.records, aliases))
        )
        import_results = classified_pairs.drop("spelling")
        tables = {
            "team_aliases": aliases.unionByName(
                classified_pairs.where(col("status") == ADDED).select("spelling.*")
            ),
            "alias_conflicts": import_results.where(col("status") == CONFLICT),
            "alias_rejects": scan.rejected,
            "alias_import": import_results,
        }
        return Store(spark, output_dir).replace(tables)["alias_import"]
