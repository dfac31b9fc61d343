"""Temporary SQL views over the sources and the model. Defining them triggers no jobs and materializes nothing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitchmart import schemas
from pitchmart.model import resolution
from pitchmart.model.warehouse import Model, ModelInputs
from pitchmart.sources.csv_files import scan_alias_files, scan_aliases
from pitchmart.sources.feeds import latest_fetches, read_feed
from pitchmart.sources.landing import (
    as_alias_records,
    as_match_records,
    as_team_records,
    is_landed,
    read_landed,
)


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any existing view with that name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def table_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return views of four landed tables, both as stored and with the field names of the JSON records."""
    tables = {
        name: read_landed(spark, data_dir, name)
        for name in ("match_feed", "teams", "team_aliases", "players")
    }
    return {
        **tables,
        "matches_rest_view": as_match_records(tables["match_feed"]).select(
            *schemas.MATCH_RECORD.names
        ),
        "teams_rest_view": as_team_records(tables["teams"]),
        "team_alias_rest_view": as_alias_records(tables["team_aliases"]),
        "players_rest_view": tables["players"].toDF(*schemas.PLAYER_RECORD.names),
        "teams_view": tables["teams"].select(*schemas.TEAM_FIELDS),
        "players_view": tables["players"],
    }


def document_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return views of the fetched documents and of the records parsed from each URL's latest document."""
    documents = read_landed(spark, data_dir, "feed_documents")
    latest_documents = _get_latest_documents(documents)
    return {
        "feed_documents": documents,
        "matches_rest_view": read_feed(latest_documents, "matches"),
        "teams_rest_view": read_feed(latest_documents, "teams"),
        "team_alias_rest_view": read_feed(latest_documents, "aliases"),
        "players_rest_view": read_feed(latest_documents, "players"),
        "teams_view": read_feed(latest_documents, "teams_snake"),
        "players_view": read_feed(latest_documents, "players_snake"),
    }


SOURCES = {"tables": table_views, "documents": document_views}


def auxiliary_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return views of the match archive and the CSV aliases, if landed. The model does not depend on them."""
    views = {}
    if is_landed(spark, data_dir, "match_archive"):
        views["match_archive"] = read_landed(spark, data_dir, "match_archive")
        views["matches"] = views["match_archive"].withColumnRenamed(
            "result_label", "result"
        )
    if is_landed(spark, data_dir, "alias_files"):
        views["team_aliases_csv"] = scan_aliases(spark, data_dir).accepted
    return views


def multi_format_views(
    spark: SparkSession, data_dir: str, csv_path: str
) -> dict[str, DataFrame]:
    """Return one view per source format. They can coexist with the catalog views in any registration order."""
    latest_documents = _get_latest_documents(
        read_landed(spark, data_dir, "feed_documents")
    )
    return {
        "match_archive": read_landed(spark, data_dir, "match_archive"),
        "alias_folder": scan_alias_files(spark, csv_path).accepted,
        "endpoint_teams": read_feed(latest_documents, "teams_snake", keep=["fetch_id"]),
    }


def model_views(inputs: ModelInputs) -> dict[str, DataFrame]:
    """Return the star schema tables and both resolved match tables, keyed by view name."""
    model = Model(inputs)
    matches, teams, aliases = inputs
    return {
        **{f"fb_{name}": df for name, df in model.star_tables().items()},
        "matches_mapped_view": resolution.resolve_matches_exact(
            matches, aliases, teams, lazy=True
        ),
        "fb_matches_mapped": resolution.resolve_matches(
            model.fact_matches, aliases, model.dim_teams, lazy=True
        ),
    }


def register_catalog(
    spark: SparkSession, data_dir: str, source: str = "tables"
) -> list[str]:
    """Register the views for one of `SOURCES` and the model built on it. Return their names in dependency order."""
    if source not in SOURCES:
        raise ValueError(f"source must be one of {list(SOURCES)}, not {source!r}")
    views = SOURCES[source](spark, data_dir) | auxiliary_views(spark, data_dir)
    views |= model_views(
        ModelInputs(
            views["matches_rest_view"],
            views["teams_rest_view"],
            views["team_alias_rest_view"],
        )
    )
    register_views(views)
    return list(views)


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each URL, evaluated lazily when a view is queried."""
    return documents.join(
        latest_fetches(documents).select("fetch_id"), "fetch_id", "left_semi"
    )
