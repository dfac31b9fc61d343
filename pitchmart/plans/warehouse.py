"""Pipeline that builds the warehouse tables from fetched documents.

Documents are parsed once, into source tables. Every later stage reads only tables written by earlier
stages, so all outputs reflect one snapshot even if new fetches land during the run.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model import resolution
from pitchmart.model.warehouse import Model, ModelInputs
from pitchmart.operators.paging import explode_pages
from pitchmart.plans.publishing import (
    paginate_matches,
    paginate_standings,
    paginate_team_month,
)
from pitchmart.sources.feeds import RECORD_FEEDS, get_latest_documents, read_feed
from pitchmart.sources.landing import read_landed
from pitchmart.storage import files
from pitchmart.storage.tables import Store

STAGES = ["sources", "star_schema", "resolution", "collections"]

log = logging.getLogger(__name__)


def write_sources(
    store: Store, data_dir: str, feeds: Iterable[str] = tuple(RECORD_FEEDS)
) -> None:
    """Snapshot the sources by parsing the latest document of each URL into one `source_` table per feed."""
    documents = get_latest_documents(
        read_landed(store.spark, data_dir, "feed_documents")
    )
    store.replace({f"source_{feed}": read_feed(documents, feed) for feed in feeds})


def write_star_schema(store: Store) -> None:
    """Build the dimensions, facts and monthly aggregate from the stored sources."""
    store.replace(_load_model(store).star_tables())


def write_resolution(store: Store) -> None:
    """Resolve team names in the stored matches using both exact and normalized matching."""
    model = _load_model(store)
    matches, teams, aliases = model.records
    store.replace(
        {
            "resolved_matches_exact": lambda: resolution.resolve_matches_exact(
                matches, aliases, teams
            ),
            "resolved_matches": lambda: resolution.resolve_matches(
                model.fact_matches, aliases, model.dim_teams
            ),
        }
    )


def write_collections(store: Store) -> None:
    """Publish the three paginated collections from the stored model, under `collections/`."""
    collections = {
        "matches": lambda: paginate_matches(store.read("resolved_matches")),
        "team-month": lambda: paginate_team_month(store.read("agg_team_month")),
        "team-standings": lambda: paginate_standings(store.read("fact_team_matches")),
    }
    _get_collections_store(store).replace(collections)


def consolidate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four feeds as tables, resolve the matches under both rules, and return the normalized result.

    Only the latest fetch of each URL is read. Writes a `source_` table for each of matches, teams,
    players and aliases, then `resolved_matches_exact` and `resolved_matches`.
    """
    store = Store(spark, output_dir)
    write_sources(store, data_dir)
    write_resolution(store)
    return store.read("resolved_matches")


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three dimensions, both fact tables and the monthly aggregate, and return the aggregate.

    Only the latest fetch of each URL is read, and all six tables come from that one snapshot.
    """
    store = Store(spark, output_dir)
    write_sources(store, data_dir, ModelInputs._fields)
    write_star_schema(store)
    return store.read("agg_team_month")


def refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str, stop_after: str | None = None
) -> list[str]:
    """Run the unfinished `STAGES` of the latest refresh, or start a new refresh. Returns the stages run.

    A stage is marked complete only once all its tables are committed, so an interrupted stage is rerun.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}")
    store = Store(spark, output_dir)
    stage_runners = {
        "sources": lambda: write_sources(store, data_dir),
        "star_schema": lambda: write_star_schema(store),
        "resolution": lambda: write_resolution(store),
        "collections": lambda: write_collections(store),
    }

    # Journal entries are numbered sequentially across all refreshes, so the last entry determines the next stage.
    journal_dir = f"{store.path}/_finished_stages"
    last_sequence_no = int(
        next(files.iter_file_names_desc(spark, f"{journal_dir}/*"), "0").partition("-")[
            0
        ]
    )
    pending_stages = STAGES[
        last_sequence_no % len(STAGES) : STAGES.index(stop_after or STAGES[-1]) + 1
    ]
    for sequence_no, stage in enumerate(pending_stages, start=last_sequence_no + 1):
        stage_runners[stage]()
        files.create(spark, f"{journal_dir}/{sequence_no:08d}-{stage}")
        log.info("finished the stage %s", stage)
    return pending_stages


def refresh_warehouse_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: str | None = "star_schema",
) -> DataFrame:
    """Run a full refresh from documents to collections and return the published standings.

    The refresh stops after the stage `pause_after` and resumes from its journal, so the failure
    recovery path is exercised regularly. Pass `None` to run without pausing.
    """
    store = Store(spark, output_dir)
    if STAGES[-1] not in refresh_warehouse(
        spark, data_dir, store.path, stop_after=pause_after
    ):
        refresh_warehouse(spark, data_dir, store.path)
    return explode_pages(_get_collections_store(store).read("team-standings"))


def _load_model(store: Store) -> Model:
    return Model(
        ModelInputs(*(store.read(f"source_{feed}") for feed in ModelInputs._fields))
    )


def _get_collections_store(store: Store) -> Store:
    return Store(store.spark, f"{store.path}/collections", "json")
