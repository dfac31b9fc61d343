"""Test the source readers. All documents, including the malformed ones, are synthetic."""

import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchmart import schemas
from pitchmart.plans.access import load_access_layer
from pitchmart.sources import queries
from pitchmart.sources.endpoints import (
    append_fetches,
    fetch_bodies,
    land_documents,
    read_document_files,
)
from pitchmart.sources.feeds import get_latest_documents, read_feed
from pitchmart.sources.json_documents import (
    PathColumn,
    explode_json_records,
    json_table,
    read_json_lines,
)
from pitchmart.sources.landing import read_landed
from pitchmart.sources.relational import read_relational
from tests.league import make_archive_row, make_document_row
from tests.support import collect_multiset, get_executed_plan, collect_tuples


def make_bodies_df(spark, *bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def test_malformed_documents_produce_no_rows(spark):
    malformed_bodies = [
        None,
        "",
        "[]",
        "<html>",
        '[{"round": "1"}',
        "[{'round': '1'}]",
        '[{"round": "1"},]',
        "7",
        "null",
    ]
    trailing_text_bodies = [
        '[{"round": "1"}] x',
        '[{"round": "1"}]]',
        '[{"round": "1"}],[{}]',
        '{"round": "1"},{}',
        "{}{}",
    ]
    assert (
        explode_json_records(
            make_bodies_df(spark, *malformed_bodies, *trailing_text_bodies),
            "body",
            schemas.MATCH_RECORD,
        ).count()
        == 0
    )


def test_crafted_suffixes_cannot_bypass_trailing_text_check(spark):
    crafted_bodies = [
        f'[{{"round": "bad"}}]{suffix}] garbage'
        for suffix in (",[]", ", [\n] ", ",[],[]", ",[{}]", ",null")
    ]
    valid_body = '[{"round": "good", "score": {"ht": [], "ft": [ ]}, "extra": [[],[]]}]'
    records_df = explode_json_records(
        make_bodies_df(spark, *crafted_bodies, '{"round": "bad"}],[]]', valid_body),
        "body",
        schemas.MATCH_RECORD,
    )
    assert collect_tuples(records_df.select("round")) == [("good",)]


@pytest.mark.parametrize(
    "body", ['[{"teamApiId": "7"}]', '[{"teamApiId": 7}', '[{"teamApiId": 7}]]']
)
def test_strict_mode_raises_on_malformed_input(spark, body):
    with pytest.raises(Exception, match="(?i)malformed"):
        explode_json_records(
            make_bodies_df(spark, body), "body", schemas.TEAM_RECORD, strict=True
        ).collect()


def test_type_mismatch_nulls_only_affected_field(spark):
    body = """[
        {"round": 7, "Team1": "wrong case", "team2": " B\\u00e9 ", "score": [0, 0]},
        {"score": {"ht": ["1", 0], "ft": [2, null]}, "team1": "A"},
        {"score": {"ht": "[1,0]", "ft": []}}
    ]"""
    records_df = explode_json_records(
        make_bodies_df(spark, body), "body", schemas.MATCH_RECORD
    )
    assert collect_tuples(
        records_df.select("round", "team1", "team2", "score.ht", "score.ft")
    ) == [
        ("7", None, " Bé ", None, None),
        (None, "A", None, None, [2, None]),
        (None, None, None, None, []),
    ]


def test_numeric_fields_accept_only_json_numbers(spark):
    body = (
        '[{"playerApiId": "7", "playerFifaApiId": 1.5, "height": "NaN", "weight": 70}, {"playerApiId": %d}]'
        % 2**63
    )
    records_df = explode_json_records(
        make_bodies_df(spark, body), "body", schemas.PLAYER_RECORD
    )
    assert collect_tuples(records_df) == [
        (None, None, None, None, None, 70.0),
        (None,) * 6,
    ]


def test_json_paths_extract_and_cast_nested_values(spark):
    body = """[
        {"id": "7", "club": {"names": ["Ash", "Elm"]}, "height": "180.5"},
        {"id": "n/a", "club": {"names": [0, 1860]}, "height": 181},
        {"id": 7.5, "club": 3, "height": true},
        {"id": 8.0, "ID": 9}
    ]"""
    columns = [
        PathColumn("id", "bigint", "$.id"),
        PathColumn("name", "string", "$.club.names[1]"),
        PathColumn("height", "double", "$.height"),
    ]
    assert collect_multiset(
        json_table(
            make_bodies_df(spark, body, ' {"id": 9007199254740993}'), "body", columns
        )
    ) == Counter(
        [
            (7, "Elm", 180.5),
            (None, "1860", 181.0),
            (None, None, None),
            (8, None, None),
            (2**53 + 1, None, None),
        ]
    )


def test_duplicate_json_key_does_not_affect_other_fields(spark):
    body = """[
        {"id": 1, "name": "A", "x": 1, "x": 2},
        {"x": {"y": 1, "y": 2}, "id": 2, "name": null},
        {"id": 0, "id": 3}
    ]"""
    columns = [
        PathColumn("id", "bigint", "$.id"),
        PathColumn("name", "string", "$['name']"),
    ]
    assert collect_tuples(json_table(make_bodies_df(spark, body), "body", columns)) == [
        (1, "A"),
        (2, None),
        (3, None),
    ]


def test_numeric_casts_accept_only_in_range_decimal_numbers(spark):
    expected_casts = {
        "7.0": (7, 7.0),
        "12345678.0": (12345678, 12345678.0),
        "1e3": (1000, 1000.0),
        "1e30": (None, 1e30),
        **dict.fromkeys(
            ['"75f"', '"NaN"', '"0x1p3"', '"1e999"', '"1e999999999"'], (None, None)
        ),
    }
    columns = [
        PathColumn("whole", "bigint", "$.n"),
        PathColumn("real", "double", "$.n"),
    ]
    result_df = json_table(
        make_bodies_df(spark, *(f'{{"n": {value}}}' for value in expected_casts)),
        "body",
        columns,
    )
    assert collect_tuples(result_df) == list(expected_casts.values())


def test_json_lines_use_declared_schema(spark, tmp_path):
    (tmp_path / "aliases.json").write_text(
        '{"sourceName": "A", "extra": 1}\n{"canonicalName": 2}\n'
    )
    assert collect_tuples(
        read_json_lines(spark, str(tmp_path), schemas.ALIAS_RECORD)
    ) == [("A", None), (None, "2")]


def test_latest_fetch_is_selected_even_if_malformed(spark, either_size):
    rows = [
        make_document_row(1, "aliases", "tied", '{"sourceName": "smaller id"}', hour=5),
        make_document_row(2, "aliases", "tied", '{"sourceName": "larger id"}', hour=5),
        make_document_row(3, "aliases", "tied", '{"sourceName": "older"}', hour=1),
        make_document_row(4, "aliases", "broken", '{"sourceName": "stale"}'),
        make_document_row(5, "aliases", "broken", "<html>"),
    ]
    latest_df = get_latest_documents(
        spark.createDataFrame(rows, schemas.FEED_DOCUMENTS)
    )
    assert collect_tuples(read_feed(latest_df, "aliases")) == [("larger id", None)]


CSV_LINES = [
    *("any,header", "f", '"c,d",e', "", '"j""k",l', "g,h,i", ' p ,""', "#x,y\\"),
    *("x" * 101 + ",z", "😀" * 100 + ",z"),
    *("A,B" + "," * 50_000, '"C,""","D"' + ',"x"' * 50_000),
]
EXPECTED_CSV_ROWS = [
    ("f", None),
    ("c,d", "e"),
    ('j"k', "l"),
    ("g", "h"),
    (" p ", None),
    ("#x", "y\\"),
    ("😀" * 100, "z"),
]
EXPECTED_CSV_ROWS += [("A", "B"), ('C,"', "D")]


@pytest.fixture
def endpoints(tmp_path):
    """Create local files as stub endpoints and return their response bodies keyed by URL."""
    folder = tmp_path / "served"
    folder.mkdir()
    bodies_by_url = {}
    for i, body in enumerate(
        ["", "﻿[1,\r\n2]\r", "<p>Straße 😀</p>\n", *map(str, range(70))]
    ):
        (folder / str(i)).write_bytes(body.encode())
        bodies_by_url[(folder / str(i)).as_uri()] = body
    return bodies_by_url


def test_responses_are_landed_unchanged_and_only_once(
    spark, endpoints, tmp_path, output_dir
):
    urls_df = spark.createDataFrame(
        [(url,) for url in [*endpoints, *endpoints]], "url string"
    )
    landed_df = land_documents(urls_df, output_dir, schemes=("file",), connections=2)
    (tmp_path / "served" / "0").write_text("changed since")
    assert collect_multiset(landed_df) == Counter(endpoints.items())


def test_each_fetch_run_appends_new_documents(spark, endpoints, data_dir):
    urls_df = spark.createDataFrame(
        [("teams", url) for url in endpoints], schemas.ADDRESSES
    )
    append_fetches(urls_df, data_dir, schemes=("file",))
    second_run_df = append_fetches(urls_df, data_dir, schemes=("file",))

    landed_df = read_landed(spark, data_dir, "feed_documents")
    assert sorted(row.fetch_id for row in landed_df.collect()) == list(
        range(1, 2 * len(endpoints) + 1)
    )
    assert collect_multiset(get_latest_documents(landed_df)) == collect_multiset(
        second_run_df
    )
    assert collect_multiset(second_run_df.select("url", "body")) == Counter(
        endpoints.items()
    )


def test_fetch_error_includes_url(spark, tmp_path):
    urls_df = spark.createDataFrame(
        [("https://feeds.invalid/gone", (tmp_path / "gone").as_uri())],
        ["url", "mirror"],
    )
    with pytest.raises(Exception, match="could not fetch https://feeds.invalid/gone"):
        fetch_bodies(urls_df, "mirror", schemes=("file",), pause_seconds=0).collect()


def test_file_urls_are_rejected_by_default(spark, endpoints, tmp_path, data_dir):
    (tmp_path / "addresses.csv").write_text(
        f"feed,url\nteams,{next(iter(endpoints))}\n"
    )
    with pytest.raises(Exception, match="its scheme is not one of"):
        queries.fetch_endpoints(spark, data_dir, str(tmp_path / "addresses.csv"))


def test_saved_responses_are_read_as_whole_files(spark, tmp_path):
    (tmp_path / "teams.json").write_text("[\n{}\n]")
    [(url, body)] = collect_tuples(read_document_files(spark, str(tmp_path)))
    assert url.endswith("/teams.json") and body == "[\n{}\n]"


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database. It starts no server and opens no port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("ids", [[], [5], [-(2**63), -1, 2, 3, 2**53 + 1, 2**63 - 1]])
def test_jdbc_read_returns_all_rows_despite_id_gaps(spark, database, ids):
    names = [None, "", " Straße ", "😀", "ash", "ASH"]
    teams_df = spark.createDataFrame(
        [(key, key, None, name, "X") for key, name in zip(ids, names)], schemas.TEAMS
    )
    teams_df.toDF(*map(str.upper, teams_df.columns)).write.jdbc(database, "clubs")

    result_df = queries.read_teams_table(spark, database, "clubs")
    assert result_df.dtypes == teams_df.dtypes
    assert collect_multiset(result_df) == collect_multiset(teams_df)


def test_jdbc_read_is_partitioned_and_preserves_wall_clock_times(spark, database):
    # This time falls in a daylight saving gap in the session time zone.
    kick_off = datetime(2025, 9, 7, 0, 30)
    rows = [
        (n * n, None, "2025/2026", 1, kick_off, 1, 2, "A", "B", 0, None, None)
        for n in range(40)
    ]
    archive_df = spark.createDataFrame(rows, schemas.MATCH_ARCHIVE)
    archive_df.toDF(*map(str.upper, archive_df.columns)).write.jdbc(
        database, "match_archive"
    )

    assert collect_multiset(queries.read_matches_table(spark, database)) == Counter(
        rows
    )
    partitioned_df = read_relational(
        spark,
        database,
        "match_archive",
        schemas.MATCH_ARCHIVE,
        options={"numPartitions": "5"},
    )
    assert partitioned_df.select(spark_partition_id()).distinct().count() == 5
    assert "*GreaterThan(STAGE,3)" in get_executed_plan(
        partitioned_df.where("stage > 3")
    )


def test_jdbc_read_accepts_column_alias_and_rejects_missing_column(spark, database):
    row = (*make_archive_row(1, 1, 2, 0, 0)[:-1], "Draw")
    archive_df = spark.createDataFrame([row], schemas.MATCH_ARCHIVE).withColumnRenamed(
        "result_label", "result"
    )
    archive_df = archive_df.toDF(*map(str.upper, archive_df.columns))
    archive_df.write.jdbc(database, "renamed")
    archive_df.drop("STAGE").write.jdbc(database, "lacking")

    assert collect_tuples(queries.read_matches_table(spark, database, "renamed")) == [
        row
    ]
    with pytest.raises(ValueError, match="no column stage"):
        queries.read_matches_table(spark, database, "lacking")
