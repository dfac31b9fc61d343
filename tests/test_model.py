"""Validate the star schema and name resolution against hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchmart import crosscheck, schemas
from pitchmart.functions.dates import parse_day, round_number, season_start_year
from pitchmart.functions.names import normalize
from pitchmart.functions.scores import PointsRule
from pitchmart.model import queries, star
from pitchmart.model.fixtures import current_results
from pitchmart.model.views import model_views, register_catalog
from pitchmart.model.warehouse import Model, ModelInputs
from pitchmart.session import using_settings
from pitchmart.sources.landing import as_match_records
from tests.league import make_feed_row
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    max_partition_fraction,
    collect_tuples,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_dialect(request, spark):
    with using_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def make_model(spark, *records, teams=(), aliases=()):
    team_rows = [
        (team_id, None, name, None) for team_id, name in enumerate(teams, start=1)
    ]
    return Model(
        ModelInputs(
            as_match_records(spark.createDataFrame(records, schemas.MATCH_FEED)),
            spark.createDataFrame(team_rows, schemas.TEAM_RECORD),
            spark.createDataFrame(aliases, schemas.ALIAS_RECORD),
        )
    )


def assert_maps(spark, column_fn, expected: dict):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(collect_tuples(input_df.select("text", column_fn("text")))) == expected


def test_parse_day_is_lenient_and_returns_null_for_invalid_dates(spark, either_dialect):
    valid_dates = dict.fromkeys(
        ["2025-08-06", " 2025-8-6\n", "2025-08-06T23:00-09:00", "2025-08-06 x"],
        date(2025, 8, 6),
    )
    invalid_dates = dict.fromkeys(
        [None, "", "06.08.2025", "2025-02-30", "2025-08-06x", "25-08-06", "2025-08 x"]
    )
    assert_maps(
        spark,
        parse_day,
        {
            **valid_dates,
            **invalid_dates,
            "2025": date(2025, 1, 1),
            "2025-8": date(2025, 8, 1),
        },
    )


def test_season_starts_on_july_first(spark):
    assert_maps(
        spark,
        lambda column: season_start_year(parse_day(column)),
        {"2025-06-30": 2024, "2025-07-01": 2025},
    )


def test_round_number_extracts_first_digit_sequence(spark, either_dialect):
    valid_rounds = {
        "Week 07, group 1": 7,
        "-3": 3,
        "0" * 20 + "9": 9,
        "2147483647": 2**31 - 1,
    }
    assert_maps(
        spark,
        round_number,
        {**valid_rounds, **dict.fromkeys([None, "", "Final", "2147483648", "٣"])},
    )


def test_normalize_strips_only_trailing_uppercase_suffix(spark):
    unstripped_cases = {
        "X fc": "X FC",
        "FC X": "FC X",
        "X AFC": "X AFC",
        "X FC ": "X FC ",
        None: None,
    }
    assert_maps(
        spark,
        normalize,
        {"X FC": "X", "X FC FC": "X FC", "Straße FC": "STRASSE", **unstripped_cases},
    )


def test_partial_score_counts_as_played_draw_with_zero_points(spark, either_dialect):
    model = make_model(
        spark,
        make_feed_row(1, "A", "B", [2, None]),
        make_feed_row(2, "A", "B", [1]),
        make_feed_row(3, "A", "B", []),
    )
    assert collect_tuples(
        model.fact_matches.select("total_goals", "result", "match_state")
    ) == [(goals, "Draw", "played") for goals in (2, 1, 0)]
    assert set(
        collect_tuples(model.fact_team_matches.select("points", "team_result"))
    ) == {(0, None)}
    assert sorted(collect_tuples(model.agg_team_month)) == [
        ("A", 2025, 8, 3, 3, None, 0),
        ("B", 2025, 8, 3, None, 3, 0),
    ]


def test_match_without_full_time_score_is_scheduled(spark):
    model = make_model(
        spark, make_feed_row(1, "A", "B", None, date="1999-01-01", ht=[1, 0])
    )
    assert collect_tuples(
        model.fact_matches.select("total_goals", "result", "match_state")
    ) == [(0, None, "scheduled")]
    assert collect_tuples(model.fact_team_matches.select("venue", "points")) == [
        ("HOME", 0),
        ("AWAY", 0),
    ]
    assert model.agg_team_month.isEmpty()


def test_model_handles_integer_overflow_in_scores(spark, either_dialect):
    model = make_model(
        spark,
        make_feed_row(1, "A", "B", [2**31 - 1, 2**31 - 1]),
        make_feed_row(2, "A", "B", [2**31 - 1, -(2**31)]),
    )
    assert collect_tuples(model.fact_matches.select("total_goals", "result")) == [
        (None, "Draw"),
        (-1, "Home Win"),
    ]
    assert ("A", 2025, 8, 2, 2**32 - 2, -1, 4) in collect_tuples(model.agg_team_month)


def test_applies_custom_points_rule(spark):
    fact_df = make_model(spark, make_feed_row(1, "A", "B", [1, 0])).fact_matches
    assert collect_tuples(
        star.fact_team_matches(fact_df, rule=PointsRule(win=2)).select("points")
    ) == [(2,), (0,)]


def test_dim_calendar_contains_distinct_dates_and_one_null_row(spark):
    dates = ["2025-08-16", "2025-8-16", None, "TBC"]
    model = make_model(
        spark, *(make_feed_row(1, "A", "B", None, date=text) for text in dates)
    )
    assert collect_multiset(model.dim_calendar) == Counter(
        [(date(2025, 8, 16), 2025, 8, "2025-08"), (None,) * 4]
    )


def test_exact_and_normalized_matching_resolve_different_names(
    spark, league_dir, either_size
):
    def collect_team_ids(resolved_df):
        return collect_multiset(
            resolved_df.select("home_team_api_id", "away_team_api_id")
        )

    expected_exact = [(None, 2), (3, 4), (2, 3), (4, None), (None, 2), (None, 3)]
    expected_normalized = [(1, 2), (3, None), (2, 3), (None, 1), (None, 2), (1, 3)]
    assert collect_team_ids(
        queries.resolve_matches_exact(spark, league_dir)
    ) == Counter(expected_exact)
    assert collect_team_ids(queries.resolve_matches(spark, league_dir)) == Counter(
        expected_normalized
    )


def test_duplicate_team_names_and_aliases_cause_join_fan_out(spark):
    aliases = [("b", "Beta"), ("B", "BETA"), ("b", "Nowhere")]
    model = make_model(
        spark,
        make_feed_row(1, "Alpha", "B", [1, 0]),
        teams=["Alpha", "Alpha FC", "Beta"],
        aliases=aliases,
    )
    assert (model.resolved_matches.count(), model.resolved_matches_exact.count()) == (
        2 * 3,
        1 * 3,
    )


def test_alias_is_not_transitive_and_overrides_raw_name(spark):
    aliases = [("Ash", "Old Ash"), ("Old Ash", "Ash"), ("elm fc", None)]
    records = [
        make_feed_row(1, name, None, None)
        for name in ("Ash", "Old Ash", "Elm FC", "Elm fc")
    ]
    resolved_df = make_model(
        spark, *records, teams=["Ash", "Elm"], aliases=aliases
    ).resolved_matches
    assert dict(collect_tuples(resolved_df.select("home_team", "home_team_pg"))) == {
        "Ash": None,
        "Old Ash": "Ash",
        "Elm FC": "Elm",
        "Elm fc": None,
    }


def test_later_records_update_or_retract_results(spark):
    records = [
        *(make_feed_row(1, "A", "B", [1, 0]), make_feed_row(2, "A", "B", [1, 1])),
        *(make_feed_row(3, "A", "C", [1, 0]), make_feed_row(4, "A", "C", None)),
        *(
            make_feed_row(5, "A", "D", [5, 0], hour=9),
            make_feed_row(6, "A", "D", [6, 0], hour=9),
            make_feed_row(7, "A", "D", None, hour=1),
        ),
    ]
    results_df = current_results(spark.createDataFrame(records, schemas.MATCH_FEED))
    assert sorted(row.record_id for row in results_df.collect()) == [2, 6]


def test_fact_table_totals_reconcile(spark, awkward_dir):
    model = Model.from_landing(spark, awkward_dir)
    totals_df = model.fact_team_matches.agg(
        count("*"), F.sum("goals_for"), F.sum("goals_against")
    )
    row_count, goals_for, goals_against = totals_df.first()
    assert (row_count, goals_for) == (2 * model.fact_matches.count(), goals_against)
    assert (
        model.agg_team_month.agg(F.sum("matches_played")).first()[0]
        == 2 * star.filter_played(model.fact_matches).count()
    )


def test_views_are_lazy_and_replaceable(spark, league_dir, awkward_dir):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    assert len(register_catalog(spark, league_dir)) == 21
    assert max(tracker.getJobIdsForGroup(), default=-1) == last_job_id
    assert spark.table("fb_fact_team_matches").count() == 12

    view_df = queries.sql_view_catalog(
        spark, awkward_dir, "SELECT * FROM fb_matches_mapped"
    )
    assert collect_multiset(view_df) == collect_multiset(
        queries.resolve_matches(spark, awkward_dir)
    )


@pytest.mark.parametrize("view", ["matches_mapped_view", "fb_matches_mapped"])
def test_resolved_views_spread_hot_key_across_partitions(spark, as_if_large, view):
    feed = [
        make_feed_row(n, f"Club {n % 500}", "Hot" if n % 2 else f"Club {n}", None)
        for n in range(4000)
    ]
    inputs = ModelInputs(
        as_match_records(spark.createDataFrame(feed, schemas.MATCH_FEED)),
        spark.createDataFrame([(1, 1, "Hot", "HOT")], schemas.TEAM_RECORD),
        spark.createDataFrame([], schemas.ALIAS_RECORD),
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        resolved_df = model_views(inputs)[view]
        assert collect_multiset(resolved_df.select("away_team_api_id")) == {
            (1,): 2000,
            (None,): 2000,
        }
        assert max_partition_fraction(resolved_df) < 2 / 16


def test_document_views_use_latest_fetch_per_url(spark, awkward_dir):
    register_catalog(spark, awkward_dir, source="documents")
    assert_matches_sql(
        spark.table("fb_matches_mapped"),
        crosscheck.build_statement("consolidate_sources"),
        awkward_dir,
    )
    assert_matches_sql(
        spark.table("fb_agg_team_month"),
        crosscheck.build_statement("build_star_schema"),
        awkward_dir,
    )


def test_view_schemas_match_across_sources(spark, awkward_dir):
    def get_view_schemas(source):
        return {
            name: spark.table(name).dtypes
            for name in register_catalog(spark, awkward_dir, source)
        }

    document_schemas = get_view_schemas("documents")
    del document_schemas["feed_documents"]
    assert document_schemas.items() <= get_view_schemas("tables").items()
    with pytest.raises(ValueError, match="source must be one of"):
        get_view_schemas("elsewhere")
