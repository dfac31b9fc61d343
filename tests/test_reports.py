"""Test reports against hand-computed results, and check sort orders and approximation error bounds."""

import math

import pytest

from pitchmart.reports import olap, players, queries
from tests.support import get_reference_rows, collect_tuples


def test_standings(spark, league_dir, either_size):
    assert collect_tuples(queries.standings(spark, league_dir)) == [
        ("Alpha FC", 4, 2, 1, 1, 1),
        ("gam utd", 4, 2, 1, 1, 2),
        ("Beta FC", 4, -1, 3, 2, 3),
        ("Deltas", 1, -2, 4, 3, 4),
        ("Omega", 0, -1, 5, 4, 5),
    ]


def test_cube_sorts_totals_first_and_labels_lexicographically(spark, league_dir):
    assert collect_tuples(queries.round_result_cube(spark, league_dir)) == [
        (None, "ALL_RESULTS", 5, 17),
        (None, "Away Win", 1, 9),
        (None, "Draw", 2, 2),
        (None, "Home Win", 2, 6),
        ("Matchday 1", "ALL_RESULTS", 2, 6),
        ("Matchday 1", "Home Win", 2, 6),
        ("Matchday 10", "ALL_RESULTS", 1, 9),
        ("Matchday 10", "Away Win", 1, 9),
        ("Matchday 2", "ALL_RESULTS", 2, 2),
        ("Matchday 2", "Draw", 2, 2),
    ]


def test_pivot_distinguishes_zero_points_from_no_matches(spark, league_dir):
    assert collect_tuples(
        queries.points_pivot(spark, league_dir, months=[8, 9, 10])
    ) == [
        ("Alpha FC", 3, 1, None),
        ("Beta FC", 0, 1, None),
        ("Deltas", 0, 1, None),
        ("gam utd", 3, 1, None),
    ]
    february_df = queries.points_pivot(spark, league_dir, year=2026, months=[2])
    assert collect_tuples(february_df) == [("Beta FC", None), ("Omega", None)]


def test_running_totals(spark, league_dir):
    beta_rows = [
        row
        for row in queries.running_totals(spark, league_dir).collect()
        if row.team_name == "Beta FC"
    ]
    assert [(row.running_points, row.running_goals_for) for row in beta_rows] == [
        (0, 0),
        (1, 1),
        (4, 6),
    ]


def test_home_goal_stats(spark, league_dir):
    assert collect_tuples(queries.home_goal_stats(spark, league_dir)) == [
        (2.0, 2, 0, 4, 1, 2, 3, 1.58, 2.5)
    ]


def test_median_is_discrete_and_single_row_has_null_stddev_and_variance(spark):
    def compute_stats(*totals):
        return olap.compute_home_goal_stats(
            spark.createDataFrame([(n,) for n in totals], "total_goals_home long")
        ).first()

    assert compute_stats(1, 2, 3, 10).median_goals == 2
    assert compute_stats(4)[-2:] == (None, None)


def test_goals_by_month(spark, league_dir):
    assert collect_tuples(queries.goals_by_month(spark, league_dir)) == [
        (2025, 8, 6),
        (2025, 9, 2),
        (2026, 1, 9),
    ]


def test_biggest_wins_limit_is_configurable(spark, league_dir):
    assert collect_tuples(
        queries.biggest_wins(spark, league_dir, places=1).select("place", "record_id")
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (queries.round_result_cube, ["round", "result"]),
        (queries.points_grouping_sets, ["team_name", "year_val", "month_val"]),
        (queries.points_pivot, ["team_name"]),
        (queries.home_away_split, ["venue_type", "-total_points", "team_name"]),
        (queries.standings, ["rank_pos", "team_name"]),
        (queries.running_totals, ["team_name", "match_date"]),
        (queries.points_by_team, ["-total_points"]),
        (queries.goals_by_month, ["year_val", "month_val"]),
    ],
)
def test_reports_are_sorted_with_nulls_first(
    spark, awkward_dir, as_if_large, report, order
):
    def get_sort_key(row):
        values = [
            -row[name[1:]] if name.startswith("-") else row[name] for name in order
        ]
        return [(value is not None, value) for value in values]

    sort_keys = [get_sort_key(row) for row in report(spark, awkward_dir).collect()]
    assert len(sort_keys) > 5 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_sample"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:2]: row[2:] for row in get_reference_rows("exact_active_teams", data_dir)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_active_teams(spark, data_dir))
    }

    assert estimated.keys() == exact.keys()
    for period, (match_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == match_count
        assert list(estimated[period][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_sample"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:2]: row[2]
        for row in get_reference_rows("sorted_player_measures", data_dir)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_player_quantiles(spark, data_dir))
    }

    assert estimated.keys() == exact.keys()
    for group, (size, *quantiles) in estimated.items():
        values = exact[group]
        rank_tolerance = math.ceil(size / 1000)
        assert size == len(values) and quantiles == sorted(quantiles)
        for percentile, quantile in zip(players.PERCENTILES, quantiles, strict=True):
            rank = math.ceil(percentile * size / 100)
            assert (
                quantile
                in values[max(rank - 1 - rank_tolerance, 0) : rank + rank_tolerance]
            )


def test_weights_are_imputed_only_when_regression_is_defined(spark):
    def collect_imputed_weights(*measurements):
        schema = "player_api_id long, height double, weight double"
        df = spark.createDataFrame([(1, *pair) for pair in measurements], schema)
        return collect_tuples(
            players.impute_weights(df).select("filled_weight", "imputed")
        )

    invalid_rows = [(180.0, 176.0), (1.8, None), (float("nan"), 70.0)]
    assert collect_imputed_weights((170.0, 60.0), (190.0, 90.0), *invalid_rows)[2:] == [
        (75.0, True),
        (None, False),
        (70.0, False),
    ]
    constant_height_rows = [(175.3, 60.0 + i / 7) for i in range(60)]
    assert collect_imputed_weights(*constant_height_rows, (180.0, None))[-1] == (
        None,
        False,
    )
