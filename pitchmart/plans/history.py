"""History tables: club names as a type 2 slowly changing dimension (SCD), and all known matches keyed by club id."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lag, lit, struct

from pitchmart.model.fixtures import current_results
from pitchmart.model.resolution import SPELLING_KEY, home_away_spelling_keys
from pitchmart.model.warehouse import Model
from pitchmart.operators.joins import LookupKeyUsage
from pitchmart.operators.latest import latest_per_key
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.sources.landing import read_landed
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store

MATCH_KEY = ["match_date", "home_team_id", "away_team_id"]


def build_name_versions(team_loads: DataFrame) -> DataFrame:
    """Build one SCD type 2 row for each run of consecutive exports in which a club has the same long name."""
    club_key = ["team_api_id"]
    order_by = ["exported_at"]
    exports = latest_per_key(
        team_loads.dropna(subset=club_key), [*club_key, *order_by], ["load_id"]
    )

    def flag_name_changes(window: WindowSpec) -> dict[str, Column]:
        # Wrap the name in a struct to distinguish a null name from a missing previous export.
        name = struct("team_long_name")
        return {"renamed": ~name.eqNullSafe(lag(name).over(window))}

    export_blocks = partition_into_blocks(
        exports.select(*club_key, *order_by, "team_long_name"), club_key, order_by
    )
    version_starts = export_blocks.with_neighbours(flag_name_changes, before=1).where(
        "renamed"
    )
    versions = checkpoint(
        partition_into_blocks(version_starts, club_key, order_by).with_running_sums(
            version_no=lit(1)
        )
    )
    version_ends = versions.select(
        *club_key,
        (col("version_no") - 1).alias("version_no"),
        col("exported_at").alias("valid_to")
    )
    return versions.join(version_ends, [*club_key, "version_no"], "left").select(
        "team_api_id",
        col("version_no").cast("int"),
        "team_long_name",
        col("exported_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def merge_match_histories(
    results: DataFrame,
    archive: DataFrame,
    club_directory: DataFrame,
    names: DataFrame | None = None,
) -> DataFrame:
    """Merge feed and archive matches, deduplicated by date and club ids. Prefer the feed, then the latest row.

    `names` is an optional, cheaper-to-scan table containing at least every `home_team` and `away_team` in `results`.
    """
    key_usage = LookupKeyUsage(
        results if names is None else names, home_away_spelling_keys()
    )
    output_cols = [*MATCH_KEY, "home_goals", "away_goals", "origin", "origin_id"]
    club_ids = club_directory.select(*SPELLING_KEY, col("team_api_id").alias("team_id"))
    feed_matches = key_usage.lookup_join(results, club_ids, SPELLING_KEY).select(
        *MATCH_KEY, "ft_home", "ft_away", lit("feed"), "record_id", "received_at"
    )
    archive_matches = archive.select(
        col("match_date").cast("date"),
        *MATCH_KEY[1:],
        "home_team_goal",
        "away_team_goal",
        lit("archive"),
        "id"
    )
    all_matches = feed_matches.toDF(*output_cols, "received_at").unionByName(
        archive_matches.toDF(*output_cols), allowMissingColumns=True
    )
    # Archive rows have a null `received_at`, so they rank below all feed rows.
    return latest_per_key(
        all_matches.dropna(subset=output_cols), MATCH_KEY, ["received_at", "origin_id"]
    ).select(*output_cols)


def team_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each club's registered names with their validity periods.

    Exports may arrive in any order. A club's periods have no gaps or overlaps, and reverting to an
    earlier name starts a new version.
    """
    versions = build_name_versions(read_landed(spark, data_dir, "team_loads"))
    return Store(spark, output_dir).write("team_name_history", versions)


def unified_match_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed and the archive as one history table keyed by date and club ids.

    Where the two overlap, the feed's latest result takes precedence. Feed matches with an unresolved team
    name cannot be keyed and are dropped; `unresolved_team_names` lists those names.
    """
    feed = read_landed(spark, data_dir, "match_feed")
    history = merge_match_histories(
        current_results(feed),
        read_landed(spark, data_dir, "match_archive"),
        Model.from_landing(spark, data_dir).club_directory,
        names=feed.select(
            col("team1").alias("home_team"), col("team2").alias("away_team")
        ),
    )
    return Store(spark, output_dir).write("match_history", history)
