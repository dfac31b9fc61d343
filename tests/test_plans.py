"""Test job outputs, reruns and recovery from interruptions."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pitchmart.model.queries import agg_team_month
from pitchmart.model.warehouse import STAR_TABLES
from pitchmart.plans import access, publishing, reporting, warehouse
from pitchmart.quality.queries import validate_match_feed
from pitchmart.reports import queries as reports
from pitchmart.sources.landing import read_landed
from pitchmart.storage.tables import Store
from tests.league import make_document_row
from tests.support import failing_commit, write_landed_file, collect_tuples


def read_output_json_lines(spark, output_dir, name):
    [folder] = Store(spark, output_dir, "json").table(name).folders()
    return [
        json.loads(line)
        for path in Path(folder).glob("part-*")
        for line in path.read_bytes().splitlines()
    ]


def make_match_json(winner: str) -> str:
    return json.dumps(
        [
            {
                "date": "2025-08-16",
                "team1": winner,
                "team2": "Elm",
                "score": {"ft": [1, 0]},
            }
        ]
    )


def test_access_layer_stores_rejects_with_source_file_name(spark, data_dir, output_dir):
    write_landed_file(data_dir, "feed_documents")
    write_landed_file(
        data_dir, "alias_files", [("a.csv", f"header\nAsh,{'x' * 101}\nElm,Elm Town")]
    )
    access.load_access_layer(spark, data_dir, output_dir)

    store = Store(spark, output_dir)
    assert collect_tuples(store.read("aliases")) == [("Elm", "Elm Town")]
    assert collect_tuples(store.read("alias_rejects")) == [("a.csv", "Ash", "x" * 101)]


def test_resumed_refresh_reuses_snapshot_and_next_refresh_takes_new_snapshot(
    spark, data_dir, output_dir
):
    def get_top_team():
        return read_output_json_lines(
            spark, f"{output_dir}/collections", "team-standings"
        )[0]["items"][0]["team_name"]

    store = Store(spark, output_dir)
    write_landed_file(
        data_dir,
        "feed_documents",
        [make_document_row(1, "matches", "north", make_match_json("Ash"))],
    )
    with failing_commit("resolved_matches"):
        warehouse.refresh_warehouse(spark, data_dir, output_dir)
    assert not Path(output_dir, "collections").exists()

    write_landed_file(
        data_dir,
        "feed_documents",
        [make_document_row(2, "matches", "north", make_match_json("Oak"))],
    )
    assert warehouse.refresh_warehouse(spark, data_dir, output_dir) == [
        "resolution",
        "collections",
    ]
    assert get_top_team() == "Ash"
    assert all(
        store.table(name).superseded() == []
        for name in ["source_players", *STAR_TABLES]
    )

    assert (
        warehouse.refresh_warehouse(
            spark, data_dir, output_dir, stop_after="resolution"
        )
        == warehouse.STAGES[:3]
    )
    assert get_top_team() == "Ash"
    assert (
        warehouse.refresh_warehouse_resumable(spark, data_dir, output_dir)
        .first()
        .team_name
        == "Oak"
    )
    assert store.read("resolved_matches_exact").first().team1 == "Oak"


def test_team_records_are_deduplicated_only_for_normalized_matching(
    spark, data_dir, output_dir
):
    teams_json = json.dumps([{"teamApiId": 1, "teamLongName": "Ash"}] * 2)
    write_landed_file(
        data_dir,
        "feed_documents",
        [
            make_document_row(1, "matches", "m", make_match_json("Ash")),
            make_document_row(2, "teams", "t", teams_json),
        ],
    )
    assert warehouse.consolidate_sources(spark, data_dir, output_dir).count() == 1
    assert Store(spark, output_dir).read("resolved_matches_exact").count() == 2


def test_report_files_preserve_row_order(spark, awkward_dir, output_dir, as_if_large):
    written_reports = reporting.run_analytical_reports(
        spark, awkward_dir, output_dir
    ).collect()
    reporting.refresh_dashboard_data(spark, awkward_dir, output_dir)
    for name in [
        *(row.report for row in written_reports),
        "points_by_team",
        "goals_by_month",
    ]:
        [folder] = Store(spark, output_dir).table(name).folders()
        stored_rows = [
            row
            for path in sorted(Path(folder).glob("part-*"))
            for row in pq.read_table(path).to_pylist()
        ]
        assert stored_rows == [
            row.asDict() for row in getattr(reports, name)(spark, awkward_dir).collect()
        ], name


def test_pages_preserve_null_fields_and_rerun_leaves_no_stale_pages(
    spark, awkward_dir, league_dir, output_dir
):
    publishing.publish_matches_collection(spark, awkward_dir, output_dir)
    assert len(read_output_json_lines(spark, output_dir, "matches")) > 1

    publishing.publish_matches_collection(spark, league_dir, output_dir)
    [page] = read_output_json_lines(spark, output_dir, "matches")
    assert (page["page"], len(page["items"])) == (1, 6)
    assert (
        page["items"][-1].items()
        >= {"match_date": "2026-05-24", "ft_home": None, "result": None}.items()
    )


def test_json_export_includes_all_columns(spark, league_dir, output_dir):
    publishing.export_model_json(spark, league_dir, output_dir)
    column_counts = {
        "fb_fact_matches": 12,
        "fb_fact_team_matches": 10,
        "fb_matches_mapped": 16,
        "fb_agg_team_month": 7,
    }
    for name, column_count in column_counts.items():
        assert {
            len(record) for record in read_output_json_lines(spark, output_dir, name)
        } == {column_count}


def test_validation_preserves_records_and_quarantines_invalid_ones(
    spark, awkward_dir, output_dir
):
    invalid_ids = {
        row.record_id
        for row in validate_match_feed(spark, awkward_dir, output_dir).collect()
    }
    checked_df = Store(spark, output_dir).read("checked_records")
    feed_df = read_landed(spark, awkward_dir, "match_feed").distinct()

    assert sorted(checked_df.select(*feed_df.columns).collect()) == sorted(
        feed_df.collect()
    )
    assert all(
        (row.status == "quarantined") == (row.record_id in invalid_ids)
        for row in checked_df.collect()
    )
