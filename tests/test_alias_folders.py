"""Tests for jobs that read a directory of alias CSV files, using synthetic teams and hand-computed results."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from pitchmart.matching.queries import repair_aliases
from pitchmart.model.views import register_catalog
from pitchmart.plans.access import access_layer_sql
from pitchmart.plans.alias_import import import_alias_folder
from pitchmart.storage.tables import Store
from tests.league import SEASON_START, make_document_row, make_feed_row
from tests.support import collect_multiset, write_landed_file, collect_tuples


@pytest.fixture
def csv_folder(tmp_path_factory):
    def write_csv_files(*contents: str) -> str:
        alias_dir = tmp_path_factory.mktemp("aliases")
        for index, content in enumerate(contents):
            (alias_dir / f"{index}.csv").write_bytes(content.encode())
        return str(alias_dir)

    return write_csv_files


def collect_resolved_links(resolved_df) -> Counter:
    return collect_multiset(
        resolved_df.select("record_id", "home_team_pg", "away_team_pg", "restated")
    )


def test_import_quarantines_conflicting_aliases(
    spark, data_dir, output_dir, csv_folder, either_size
):
    existing_aliases = [
        ("Ashes", "Ash"),
        ("Ashes", "Ash"),
        ("Elms", "Elm"),
        ("Oaks", None),
        (None, None),
    ]
    write_landed_file(data_dir, "team_aliases", existing_aliases)
    alias_dir = csv_folder(
        "h\nashes,ASH\nAshes,Oak\nOaks,Oak\nTrees,Ash\nStraße,Elm\nStraße,Elm\nlone",
        f"h\r\nTrees,Elm\r\nSTRASSE,elm\r\n{'x' * 101},Elm\r\n",
    )
    conflicts = [("ASHES", "OAK"), ("TREES", "ASH"), ("TREES", "ELM")]
    conflicts = [(*pair, 1, 1, "conflict") for pair in conflicts]
    accepted = [
        ("ASHES", "ASH", 1, 1, "known"),
        ("OAKS", "OAK", 1, 1, "added"),
        ("STRASSE", "ELM", 3, 2, "added"),
    ]
    store = Store(spark, output_dir)
    for _ in range(2):
        assert collect_multiset(
            import_alias_folder(spark, data_dir, alias_dir, output_dir)
        ) == Counter(conflicts + accepted)
        assert collect_multiset(store.read("team_aliases")) == Counter(
            [*existing_aliases, ("Oaks", "Oak"), ("STRASSE", "elm")]
        )
    assert collect_multiset(store.read("alias_conflicts")) == Counter(conflicts)
    assert collect_tuples(store.read("alias_rejects")) == [("1.csv", "x" * 101, "Elm")]


def test_repaired_aliases_can_be_imported(spark, league_dir, output_dir):
    repair_aliases(spark, league_dir, output_dir)
    assert sorted(
        collect_tuples(
            import_alias_folder(spark, league_dir, f"{output_dir}/repaired_aliases")
        )
    ) == [
        ("DELTAS", "DELTA", 1, 1, "conflict"),
        ("GAM UTD", "GAMMA UNITED", 1, 1, "known"),
    ]


def test_source_counts_are_not_inflated_by_join_fan_out(spark, data_dir, csv_folder):
    next_day = SEASON_START + timedelta(days=1)
    matches = [
        (1, SEASON_START, 1, 2, "Ash FC", "Elm"),
        (2, next_day, None, 1, "Nobody", "Old Ash"),
    ]
    write_landed_file(
        data_dir,
        "match_archive",
        [(n, n, None, 1, *match, 0, 0, None) for n, *match in matches],
    )
    ash_json = '{"team_api_id": 1, "team_long_name": "ash"}'
    oak_json = '{"team_api_id": "3"}'
    fetches = [
        ("a", f"[{ash_json}, {ash_json}, {oak_json}]"),
        ("b", '[{"team_api_id": 4}]'),
        ("b", "[{"),
    ]
    write_landed_file(
        data_dir,
        "feed_documents",
        [
            make_document_row(n, "teams_snake", *fetch)
            for n, fetch in enumerate(fetches)
        ],
    )
    alias_dir = csv_folder(
        "h\nAshes,Ash\nASHES,Old Ash\nThe Ash,ash\nElms,Elm FC\n,Ash"
    )
    assert sorted(collect_tuples(access_layer_sql(spark, data_dir, alias_dir))) == [
        (1, 2, 2, next_day, 2, 2),
        (2, 0, 1, SEASON_START, 1, 0),
        (3, 1, 0, None, 0, 0),
    ]


def test_access_views_are_replaced_and_coexist_with_catalog_views(
    spark, league_dir, csv_folder
):
    access_layer_sql(spark, league_dir, csv_folder("h\nOld,Alpha"))
    access_layer_sql(spark, league_dir, csv_folder("h\nNew,Alpha"))
    register_catalog(spark, league_dir)
    sql = "SELECT source_name, teamApiId FROM alias_folder JOIN fb_dim_teams ON canonical_name = teamLongName"
    assert collect_tuples(spark.sql(sql)) == [("New", 1)]


@pytest.fixture
def clubs_dir(data_dir):
    write_landed_file(
        data_dir, "teams", [(1, 1, None, "Ash", None), (2, 2, None, "Elm", None)]
    )
    write_landed_file(
        data_dir, "team_loads", [(1, SEASON_START, 3, None, "Oak FC", None)]
    )
    write_landed_file(
        data_dir,
        "team_aliases",
        [("Ashes", "Ash"), ("Ashes", "Ash"), ("Elms", "Elm"), ("Lost", "Nowhere")],
    )
    team_pairs = [
        ("Ash", "Elm"),
        ("Ashes", "Elms"),
        ("Ashes", "Elm"),
        ("Oak", None),
        ("Lost", "Ash"),
    ]
    feed = [
        make_feed_row(record_id, *names, [1, 0])
        for record_id, names in enumerate(team_pairs, start=1)
    ]
    write_landed_file(data_dir, "match_feed", [*feed, feed[3]])
    return data_dir


# For record 2, the home alias join fan-out halves and the away fan-out doubles, so its output rows are unchanged.
NEW_ALIASES_CSV = "h\nAshes,Ash\nElms,Elm\nElms,Elm"
EXPECTED_RESTATED_LINKS = Counter(
    {
        (1, "Ash", "Elm", False): 1,
        (2, "Ash", "Elm", False): 2,
        (3, "Ash", "Elm", True): 1,
        (4, "Oak FC", None, True): 2,
        (5, None, "Ash", False): 1,
    }
)
