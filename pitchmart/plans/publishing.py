"""JSON exports for consumers outside Spark: full datasets, and paginated collections servable as static files."""

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model.resolution import LINK_COLUMNS, RESOLVED_COLUMNS, resolve_matches
from pitchmart.model.star import TEAM_MONTH_KEY
from pitchmart.model.warehouse import Model
from pitchmart.operators import paging
from pitchmart.operators.paging import PAGE_SIZE
from pitchmart.operators.profile import profile_tables
from pitchmart.reports import olap
from pitchmart.sources.landing import list_landed_files
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store

# Sort by date and teams, then all other columns. Rows that still tie are identical, so pagination is deterministic.
MATCH_ORDER = list(
    dict.fromkeys(["match_date", "home_team", "away_team", *RESOLVED_COLUMNS])
)
DEFAULT_PAGE = 3
# JSON output can be up to 60 times the size of the landed feed, so above this feed size it is written as `.json.gz`.
GZIP_THRESHOLD_FEED_BYTES = 16 * 2**20


def paginate_matches(
    resolved_matches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate resolved matches into rows of `page` and `items`, ordered by date and teams."""
    return paging.paginate(resolved_matches, MATCH_ORDER, page_size)


def paginate_team_month(team_month: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the monthly aggregate into rows of `page` and `items`, ordered by team and month."""
    return paging.paginate(team_month, TEAM_MONTH_KEY, page_size)


def paginate_standings(
    fact_team_matches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the standings into rows of `page` and `items`, ordered by rank and team. Tied teams may span pages."""
    return paging.paginate_numbered(
        olap.compute_standings(fact_team_matches).drop("dense_rank_pos"),
        "row_num_pos",
        page_size,
    )


def export_model_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both fact tables, the resolved matches and the monthly aggregate as JSON, and profile the files.

    Each dataset is written as JSON Lines with all fields, including nulls. Returns row, null and
    distinct counts per column, read back from the files. Output is gzipped if the feed is large.
    """
    model = Model.from_landing(spark, data_dir)
    datasets = {
        "fb_fact_matches": model.fact_matches,
        "fb_fact_team_matches": model.fact_team_matches,
        "fb_matches_mapped": model.resolved_matches,
        "fb_agg_team_month": model.agg_team_month,
    }
    return profile_tables(
        _get_json_store(spark, data_dir, output_dir).replace(datasets), "dataset"
    )


def publish_matches_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish all resolved matches in pages, ordered by date and teams. Scheduled matches are included."""
    resolved_matches = Model.from_landing(spark, data_dir).resolved_matches
    return _publish_collection(
        _get_json_store(spark, data_dir, output_dir),
        "matches",
        paginate_matches(resolved_matches, page_size),
    )


def publish_team_month_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish the monthly aggregate in pages, ordered by team and month."""
    team_month = Model.from_landing(spark, data_dir).agg_team_month
    return _publish_collection(
        _get_json_store(spark, data_dir, output_dir),
        "team-month",
        paginate_team_month(team_month, page_size),
    )


def publish_standings_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Publish the standings in pages, ordered by rank and team."""
    fact_team_matches = Model.from_landing(spark, data_dir).fact_team_matches
    return _publish_collection(
        _get_json_store(spark, data_dir, output_dir),
        "team-standings",
        paginate_standings(fact_team_matches, page_size),
    )


def matches_collection_page(
    spark: SparkSession,
    data_dir: str,
    page: int = DEFAULT_PAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute one page of the matches collection directly from the sources, without publishing the collection.

    Every match produces at least one row and the club columns come last in the sort order, so the first n rows come
    from the first n matches. For an early page, only those matches are resolved.
    """
    model = Model.from_landing(spark, data_dir)
    row_limit = page * page_size
    fact_matches = model.fact_matches
    if 0 < row_limit <= paging.TOP_K_MAX_ROWS:
        fact_matches = checkpoint(
            fact_matches.orderBy(
                *(name for name in MATCH_ORDER if name not in LINK_COLUMNS)
            ).limit(row_limit)
        )
    return paging.get_page(
        resolve_matches(fact_matches, model.records.aliases, model.dim_teams),
        MATCH_ORDER,
        page,
        page_size,
    )


def team_month_collection_page(
    spark: SparkSession,
    data_dir: str,
    page: int = DEFAULT_PAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute one page of the monthly aggregate directly from the sources, without publishing the collection."""
    return paging.get_page(
        Model.from_landing(spark, data_dir).agg_team_month,
        TEAM_MONTH_KEY,
        page,
        page_size,
    )


def standings_collection_page(
    spark: SparkSession,
    data_dir: str,
    page: int = DEFAULT_PAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute one page of the standings directly from the sources, without publishing the collection."""
    fact_team_matches = Model.from_landing(spark, data_dir).fact_team_matches
    row_limit = page * page_size
    standings = (
        olap.compute_top_standings(fact_team_matches, row_limit)
        if 0 < row_limit <= paging.TOP_K_MAX_ROWS
        else olap.compute_standings(fact_team_matches)
    )
    return paging.get_page_by_row_number(
        standings.drop("dense_rank_pos"), "row_num_pos", page, page_size
    )


def _get_json_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    feed_bytes = sum(
        file.size for file in list_landed_files(spark, data_dir, "match_feed")
    )
    return Store(spark, output_dir, "json", gzip=feed_bytes > GZIP_THRESHOLD_FEED_BYTES)


def _publish_collection(store: Store, name: str, pages: DataFrame) -> DataFrame:
    """Write a collection as JSON, one page per line, and return its items read back from the output."""
    return paging.explode_pages(store.write(name, pages))
