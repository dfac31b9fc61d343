"""Entry points for data quality checks on the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, when
from pitchmart.model.fixtures import read_results
from pitchmart.model.star import fact_matches
from pitchmart.model.warehouse import Model
from pitchmart.operators.profile import union_all
from pitchmart.quality import documents, names, reconcile, records
from pitchmart.session import using_settings
from pitchmart.sources.feeds import get_latest_documents, read_feed
from pitchmart.sources.landing import LandedRecords, read_landed
from pitchmart.storage.tables import Store

CHECKED_TABLES = {}


def validate_match_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine feed records that the model would miscount and return their rule violations.

    Valid and quarantined records are written as two partitions of the `checked_records` table, so
    every record ends up in exactly one of them.
    """
    validated = records.with_rule_violations(read_landed(spark, data_dir, "match_feed"))
    status = when(array_size("broken_rules") == 0, "valid").otherwise("quarantined")
    table = Store(spark, output_dir).table("checked_records")
    # Allowing more concurrent writers than output partitions avoids sorting each task's records by status.
    with using_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        table.replace(validated.withColumn("status", status), partition_by=["status"])
    quarantined = table.read().where(col("status") == "quarantined")
    return quarantined.select(
        "record_id", "competition", explode("broken_rules").alias("rule")
    )


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive rows with unknown clubs, team name mismatches, wrong result labels or duplicate matches.

    Returns one row per archive id and issue. Among duplicates, the row with the smallest id is treated
    as the original.
    """
    return records.find_archive_issues(
        read_landed(spark, data_dir, "match_archive"),
        read_landed(spark, data_dir, "teams"),
    )


def document_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetched documents are malformed and how many of their records have schema drift.

    The readers silently skip malformed documents and read missing keys as null. This check surfaces
    that data loss.
    """
    return documents.check_document_health(
        read_landed(spark, data_dir, "feed_documents")
    )


def feed_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed by diffing consecutive snapshots of each match endpoint.

    `delta` is the number of copies of a record that a snapshot added (positive) or removed (negative),
    so a corrected result produces two rows. Empty snapshots are skipped.
    """
    return documents.diff_snapshots(read_landed(spark, data_dir, "feed_documents"))


def unresolved_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names in the feed that do not resolve to a club.

    Intended for alias maintenance: shows how often and when each name occurs, and whether its alias is
    missing or dangling.
    """
    model = Model.from_landing(spark, data_dir)
    return names.find_unresolved_names(model.fact_matches, model.club_directory)


def resolution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team name resolution coverage per competition and season.

    Shows which feeds produce reliable club-level reports and where to prioritize alias maintenance. Matches
    with an unparseable date are grouped under a null season, and a missing name counts as unresolved.
    """
    model = Model.from_landing(spark, data_dir)
    return names.compute_resolution_coverage(
        fact_matches(model.records.matches, keep=["competition"]), model.hit_directory
    )


def resolver_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that exact and normalized resolution map to different clubs.

    Neither rule subsumes the other, so the two resolved tables differ. Each row is a mapping produced
    only by the rule in `found_by`.
    """
    model = Model.from_landing(spark, data_dir)
    return names.find_resolver_disagreements(
        model.fact_matches, model.records.aliases, model.records.teams
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit aliases for join fan-out, conflicting mappings and dangling targets.

    Returns one row per upper-cased source. A valid entry has one row, one target, one club and no alias chain.
    """
    landed = LandedRecords(spark, data_dir)
    return names.audit_aliases(landed.aliases, landed.teams)


def reconcile_feed_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and conflicts between the feed's results and the archive.

    Matches are keyed by date and normalized team names. The status is 'feed_only' or 'archive_only' for
    a match in one source, and otherwise 'agree' or 'conflict' depending on the scores.
    """
    return reconcile.compare_feed_with_archive(
        read_results(spark, data_dir), read_landed(spark, data_dir, "match_archive")
    )


def reconcile_team_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both team endpoints with the team register they should mirror.

    Returns one row per club id in the register or the latest snapshots. `variants` > 1 indicates
    conflicting records.
    """
    latest_documents = get_latest_documents(
        read_landed(spark, data_dir, "feed_documents")
    )
    register = read_landed(spark, data_dir, "teams")
    return reconcile.compare_endpoints_with_register(
        read_feed(latest_documents, "teams"),
        read_feed(latest_documents, "teams_snake"),
        register,
    )


def reconcile_player_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two player endpoints with each other.

    Returns one row per player id in the latest snapshots. A record count of zero means the player is
    missing from that endpoint, and `variants` > 1 indicates conflicting records.
    """
    latest_documents = get_latest_documents(
        read_landed(spark, data_dir, "feed_documents")
    )
    return reconcile.compare_player_endpoints(
        read_feed(latest_documents, "players"),
        read_feed(latest_documents, "players_snake"),
    )
