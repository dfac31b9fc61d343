"""Jobs that integrate sources in different formats."""

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model.views import multi_format_views, register_views
from pitchmart.model.warehouse import Model, ModelInputs
from pitchmart.operators.profile import profile_tables
from pitchmart.reports.olap import compute_home_goals_by_club
from pitchmart.sources.csv_files import scan_aliases
from pitchmart.sources.feeds import get_latest_documents, read_feed
from pitchmart.sources.landing import as_alias_records, as_team_records, read_landed
from pitchmart.sources.queries import read_aliases_csv, read_teams_table
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store

# Each source is scanned once and pre-aggregated by club and name. Each aggregated row is then duplicated: one
# copy supplies the counts and the other joins to the aliases, so that join fan-out cannot inflate the counts.
SOURCES_PER_CLUB_SQL = r"""
    WITH mentions AS (
        SELECT team_api_id, team_long_name AS name, 1 AS records, 0 AS sides, NULL AS match_date
        FROM endpoint_teams
        UNION ALL
        SELECT team_api_id, name, 0, 1, match_date
        FROM match_archive
        LATERAL VIEW stack(2, home_team_id, home_team, away_team_id, away_team) AS team_api_id, name
    ),
    club_names AS (
        SELECT team_api_id, upper(regexp_replace(name, r' FC\z', '')) AS name_key,
               sum(records) AS records, sum(sides) AS sides, max(match_date) AS last_match
        FROM mentions
        WHERE team_api_id IS NOT NULL
        GROUP BY ALL
    ),
    aliases AS (SELECT DISTINCT upper(source_name) AS source_key, upper(canonical_name) AS target_key FROM alias_folder)
    SELECT team_api_id,
           sum(records) FILTER (WHERE counted) AS endpoint_records,
           sum(sides) FILTER (WHERE counted) AS archive_sides,
           max(last_match) AS last_match,
           count(name_key) FILTER (WHERE counted) AS name_count,
           count(DISTINCT source_key) AS alias_sources
    FROM (SELECT *, explode(array(true, false)) AS counted FROM club_names)
    LEFT JOIN aliases ON name_key = target_key AND NOT counted
    GROUP BY team_api_id
"""


def load_access_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the snake_case endpoints and the alias CSV files into typed tables, and profile their columns.

    Writes `teams`, `players` and `aliases` from the latest fetch of each URL and from all CSV files, and
    `alias_rejects` for overlong CSV records. Returns row, null and distinct counts per column.
    `csv_path` specifies CSV files to read instead of the landed ones.
    """
    documents = get_latest_documents(read_landed(spark, data_dir, "feed_documents"))
    alias_scan = scan_aliases(spark, data_dir, csv_path)
    tables = {
        "teams": read_feed(documents, "teams_snake"),
        "players": read_feed(documents, "players_snake"),
        "aliases": alias_scan.accepted,
    }
    written_tables = Store(spark, output_dir).replace(
        {**tables, "alias_rejects": alias_scan.rejected}
    )
    return profile_tables({name: written_tables[name] for name in tables}, "table_name")


def federated_home_goals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    register: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Compute home goals per club from JSON matches, CSV aliases and the relational team register.

    `register` is a JDBC URL or a directory, and `csv_path` specifies CSV files; both default to the landed data.
    """
    documents = get_latest_documents(read_landed(spark, data_dir, "feed_documents"))
    model = Model(
        ModelInputs(
            matches=read_feed(documents, "matches"),
            teams=as_team_records(read_teams_table(spark, register or data_dir)),
            aliases=as_alias_records(
                read_aliases_csv(spark, data_dir, output_dir, csv_path)
            ),
        )
    )
    checkpointed_matches = checkpoint(
        model.fact_matches.select("home_team", "away_team", "ft_home")
    )
    return compute_home_goals_by_club(checkpointed_matches, model.hit_directory)


def access_layer_sql(
    spark: SparkSession, data_dir: str, csv_path: str, sql: str = SOURCES_PER_CLUB_SQL
) -> DataFrame:
    """Run a SQL query across a table, CSV files and JSON documents; by default, summarize the sources per club.

    The views are `match_archive`, `alias_folder` over the files at `csv_path`, and `endpoint_teams` over the latest
    fetch of each snake_case URL. Rejected records and malformed documents produce no rows. The default query returns
    each club's last match date and counts of its team records, archive appearances, normalized names and their aliases.
    """
    register_views(multi_format_views(spark, data_dir, csv_path))
    return spark.sql(sql)
