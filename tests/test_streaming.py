"""Streaming results match the batch results regardless of input batching, ordering and failures."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pitchmart import crosscheck
from pitchmart.model.fixtures import FLAT_FIXTURE_KEY, SEASON_KEY
from pitchmart.storage import files
from pitchmart.storage.scratch import get_shared_folder
from pitchmart.storage.tables import Store
from pitchmart.streaming.aggregates import stream_arrival_windows, stream_team_month
from pitchmart.streaming.facts import (
    stream_documents_to_facts,
    stream_drop_redeliveries,
    stream_resolve_matches,
)
from pitchmart.streaming.fixtures import stream_fixture_state, stream_standings
from pitchmart.streaming.runner import Pace
from tests import awkward
from tests.league import make_document_row, make_feed_row
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    failing_commit,
    write_landed_file,
    collect_tuples,
)

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1, compact_every=2)

# (stream, source table, last table committed in each micro-batch)
STREAMS = [
    (stream_drop_redeliveries, "match_feed", "delivered_matches"),
    (stream_resolve_matches, "match_feed", "resolved_deliveries"),
    (stream_documents_to_facts, "feed_documents", "document_matches"),
    (stream_team_month, "match_feed", "live_team_month"),
    (stream_arrival_windows, "match_feed", "arrival_windows"),
    (stream_fixture_state, "match_feed", "fixture_records"),
    (stream_standings, "match_feed", "live_standings"),
]


@pytest.mark.parametrize(("stream", "source", "last_table"), STREAMS)
def test_stream_recovers_from_failed_batch_without_data_loss_or_duplicates(
    spark, data_dir, output_dir, stream, source, last_table
):
    tables = awkward.generate_tables(seed=2)
    rows = tables[source]
    for name in ("teams", "team_aliases"):
        write_landed_file(data_dir, name, tables[name])
    write_landed_file(data_dir, source, rows[0::3])
    write_landed_file(data_dir, source, rows[2::3])
    with failing_commit(last_table, "batch_1"):
        stream(spark, data_dir, output_dir, ONE_FILE_AT_A_TIME)

    write_landed_file(data_dir, source, rows[1::3])
    result_df = stream(spark, data_dir, output_dir, ONE_FILE_AT_A_TIME)
    assert_matches_sql(result_df, crosscheck.build_statement(stream.__name__), data_dir)


def test_malformed_fetch_clears_document_rows_and_stale_fetch_is_ignored(
    spark, data_dir, output_dir
):
    def ingest_and_get_home_teams(document_row):
        write_landed_file(data_dir, "feed_documents", [document_row])
        return [
            row.home_team
            for row in stream_documents_to_facts(spark, data_dir, output_dir).collect()
        ]

    assert ingest_and_get_home_teams(
        make_document_row(1, "matches", "north", '{"team1": "Ash"}')
    ) == ["Ash"]
    assert (
        ingest_and_get_home_teams(make_document_row(3, "matches", "north", "<html>"))
        == []
    )
    assert (
        ingest_and_get_home_teams(
            make_document_row(2, "matches", "north", '{"team1": "Elm"}')
        )
        == []
    )


def test_corrections_and_annulments_retract_points(spark, data_dir, output_dir):
    def ingest_and_get_standings(row):
        write_landed_file(data_dir, "match_feed", [row])
        return sorted(
            collect_tuples(
                stream_standings(spark, data_dir, output_dir).select(
                    "team_name", "points", "rank_pos"
                )
            )
        )

    assert ingest_and_get_standings(make_feed_row(1, "A", "B", [1, 0])) == [
        ("A", 3, 1),
        ("B", 0, 2),
    ]
    assert ingest_and_get_standings(make_feed_row(2, "A", "B", [1, 1])) == [
        ("A", 1, 1),
        ("B", 1, 1),
    ]
    assert ingest_and_get_standings(make_feed_row(3, "A", "B", None)) == []


@pytest.mark.parametrize("stream", [stream_team_month, stream_fixture_state])
def test_stream_starts_with_empty_source_directory(spark, data_dir, output_dir, stream):
    Path(data_dir, "match_feed.parquet").mkdir(parents=True)
    assert stream(spark, data_dir, output_dir).isEmpty()

    write_landed_file(data_dir, "match_feed", [make_feed_row(1, "A", "B", [1, 0])])
    assert_matches_sql(
        stream(spark, data_dir, output_dir),
        crosscheck.build_statement(stream.__name__),
        data_dir,
    )


def test_interval_trigger_processes_new_files_until_stopped(
    spark, data_dir, output_dir
):
    table = Store(spark, output_dir).table("delivered_matches")

    def wait_for_commit(label):
        deadline = time.monotonic() + 120
        while not table.has(label):
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    write_landed_file(data_dir, "match_feed", [make_feed_row(1, "A", "B", [1, 0])])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_drop_redeliveries,
            spark,
            data_dir,
            output_dir,
            Pace(interval="1 second"),
        )
        try:
            wait_for_commit("batch_0")
            write_landed_file(
                data_dir,
                "match_feed",
                [make_feed_row(1, "A", "B", [1, 0]), make_feed_row(2, "B", "A", None)],
            )
            wait_for_commit("batch_1")
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.record_id for row in stream_future.result().collect()) == [1, 2]


def test_standings_batch_pushes_down_league_filter_and_cleans_up_spill_files(
    spark, data_dir, output_dir
):
    def get_spill_files():
        return set(
            files.iter_file_names_desc(
                spark, f"{get_shared_folder(spark)}/pitchmart/spill-*"
            )
        )

    spill_files_before = get_spill_files()
    write_landed_file(
        data_dir,
        "match_feed",
        [
            make_feed_row(n, "A", "B", [1, 0], competition=f"league {n}")
            for n in range(9)
        ],
    )
    assert stream_standings(spark, data_dir, output_dir).count() == 18
    assert get_spill_files() == spill_files_before

    fixtures_table = Store(spark, output_dir).keyed_table(
        "live_fixtures", FLAT_FIXTURE_KEY, cluster_by="league"
    )
    affected_df = fixtures_table.read().where("competition IN ('league 1', 'league 7')")
    assert re.search(
        r"PushedFilters: .*In\(league, \[\d+,\d+\]\)",
        get_executed_plan(fixtures_table.rows_for(affected_df, SEASON_KEY)),
    )
