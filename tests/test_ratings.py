"""Ratings against brute force, and forecasts against held-out matches."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchmart import crosscheck
from pitchmart.model.fixtures import read_results
from pitchmart.ratings import elo, forecast, queries, styles
from pitchmart.session import using_settings
from pitchmart.storage.tables import Store
from tests.league import make_feed_row
from tests.support import (
    count_spark_jobs,
    write_landed_file,
    run_sql,
    get_reference_rows,
    collect_tuples,
)


def load_ordered_results(data_dir):
    ordered = f"SELECT * FROM ({crosscheck.build_statement('current_results')}) ORDER BY match_date, record_id"
    return run_sql(ordered, data_dir).df()


def compute_expected_elo(data_dir):
    rating = defaultdict(lambda: 1500.0)
    played = Counter()
    for match in load_ordered_results(data_dir).itertuples():
        home = (match.competition, match.home_team)
        away = (match.competition, match.away_team)
        expected = 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400))
        gain = 20 * (
            {"Home Win": 1, "Draw": 0.5, "Away Win": 0}[match.result] - expected
        )
        rating[home] += gain
        rating[away] -= gain
        played.update([home, away])
    return sorted(
        (*team, played[team], pytest.approx(rating[team], abs=1e-9)) for team in rating
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_sample"])
def test_elo_equals_a_replay_in_python(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert sorted(
        collect_tuples(queries.elo_ratings(spark, data_dir))
    ) == compute_expected_elo(data_dir)


def test_elo_is_the_same_when_a_long_competition_is_replayed_in_pieces(
    spark, awkward_dir, as_if_large
):
    longest = int(load_ordered_results(awkward_dir).competition.value_counts().max())
    ratings = elo.compute_elo_ratings(
        read_results(spark, awkward_dir), piece_matches=longest // 3
    )
    assert sorted(collect_tuples(ratings)) == compute_expected_elo(awkward_dir)


def test_more_partitions_do_not_make_elo_take_more_jobs(
    spark, awkward_dir, as_if_large
):
    def jobs_with(partitions):
        with using_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            return count_spark_jobs(
                spark, lambda: queries.elo_ratings(spark, awkward_dir).collect()
            )

    assert jobs_with(2) == jobs_with(32)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_sample"])
def test_schedule_adjusted_ratings_solve_their_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sides = [side[2:] for side in get_reference_rows("archive_sides", data_dir)]
    index = {
        club: place for place, club in enumerate(sorted({side[0] for side in sides}))
    }
    matrix = 2 * np.eye(len(index))
    tallies = np.zeros((len(index), 3))
    for club, opponent, scored, conceded in sides:
        matrix[index[club], [index[club], index[opponent]]] += [1, -1]
        tallies[index[club]] += [1, scored > conceded, scored < conceded]
    ratings = np.linalg.solve(matrix, 2 + (tallies[:, 1] - tallies[:, 2]) / 2)

    assert sorted(
        collect_tuples(queries.schedule_adjusted_ratings(spark, data_dir))
    ) == [
        (club, *tallies[place], pytest.approx(ratings[place], abs=1e-8))
        for club, place in index.items()
    ]


def test_styles_are_compact_clusters(spark, medium_sample):
    clubs = (
        queries.team_style_clusters(spark, medium_sample)
        .toPandas()
        .sort_values("team_api_id")
    )
    profiles = f"""
        SELECT club, count(*) AS played, avg(scored), avg(conceded), avg((scored = conceded)::INT)
        FROM ({crosscheck.build_statement("archive_sides")}) GROUP BY club HAVING played >= 20 ORDER BY club
    """
    assert clubs.to_numpy()[:, :5] == pytest.approx(
        np.array(run_sql(profiles, medium_sample).fetchall()), abs=1e-9
    )

    points = clubs[styles.FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clubs.cluster) == {0, 1, 2, 3}
    centres = np.array(
        [points[clubs.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clubs.cluster).mean() >= 0.95
    assert ((points - centres[clubs.cluster]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    ("scoring", "clusters"),
    [([1.0], 1), ([1.0] * 50 + [1.001, 1.1, 9.0], 4), ([0.1] * 7, 1)],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, scoring, clusters):
    profiles = spark.createDataFrame(
        [(goals, 0.1, 0.3) for goals in scoring], styles.FEATURES
    )
    assert len(set(collect_tuples(styles.cluster_styles(profiles)))) == clusters
    assert (
        styles.cluster_styles(profiles).select("cluster").distinct().count() == clusters
    )


def test_outcome_probabilities_beat_the_training_shares(
    spark, medium_sample, output_dir
):
    results = load_ordered_results(medium_sample)
    training = results[results.match_date < "2025-07-01"]
    held_out = results[results.match_date >= "2025-07-01"]
    baseline = -np.log(
        held_out.result.map(training.result.value_counts(normalize=True))
    ).mean()

    rows = queries.predict_match_outcome(spark, medium_sample, output_dir).collect()
    loss = -np.mean(
        [
            math.log(row[2 + ["Home Win", "Draw", "Away Win"].index(row.result)])
            for row in rows
        ]
    )
    assert sorted(row[:2] for row in rows) == sorted(
        zip(held_out.record_id, held_out.result)
    )
    assert loss < 0.98 * baseline
    reported = Store(spark, output_dir).read("outcome_accuracy").first()
    assert tuple(reported) == pytest.approx((len(rows), loss, baseline))


def test_goal_forecasts_beat_the_training_means(spark, medium_sample, output_dir):
    results = load_ordered_results(medium_sample)
    forecasts = queries.forecast_goals(spark, medium_sample, output_dir).toPandas()
    held_out = results.merge(forecasts[forecasts.scored], on="record_id")
    goals = held_out[["ft_home", "ft_away"]].to_numpy(float)
    means = (
        results[results.match_date < "2025-07-01"][["ft_home", "ft_away"]]
        .to_numpy(float)
        .mean(axis=0)
    )
    error = (
        (goals - held_out[["expected_home", "expected_away"]].to_numpy()) ** 2
    ).mean()
    baseline = ((goals - means) ** 2).mean()

    assert len(held_out) == (results.match_date >= "2025-07-01").sum() < len(forecasts)
    assert error < 0.94 * baseline
    reported = Store(spark, output_dir).read("goal_accuracy").first()
    assert tuple(reported) == pytest.approx((len(held_out), error, baseline))


@pytest.mark.parametrize(
    "past_scores", [[], [[0, 0]], [[2**31 - 1, 0]], [[3, 0], [2, 1]]]
)
def test_forecasts_are_sound_and_blind_to_later_scores(spark, tmp_path, past_scores):
    past = [
        make_feed_row(n, "A", "B", score, date=f"2025-06-{30 - n}")
        for n, score in enumerate(past_scores)
    ]

    def forecast(job, later_score):
        folder = tmp_path / f"{job.__name__}{later_score[0]}"
        later = [
            make_feed_row(10, "A", "B", later_score, "2025-07-01"),
            make_feed_row(11, "B", "Unseen", [1, 1], "2025-08-01"),
        ]
        write_landed_file(folder, "match_feed", past + later)
        return sorted(collect_tuples(job(spark, str(folder))))

    chances = [row[2:] for row in forecast(queries.predict_match_outcome, [9, 0])]
    assert chances == [
        row[2:] for row in forecast(queries.predict_match_outcome, [0, 9])
    ]
    assert len(chances) == 2 and all(
        min(row) > 0 and sum(row) == pytest.approx(1) for row in chances
    )
    assert all(
        0 < goals < math.inf
        for row in forecast(queries.forecast_goals, [9, 0])
        for goals in row[-2:]
    )


def test_strengths_that_have_not_settled_are_refused(spark, medium_sample, monkeypatch):
    monkeypatch.setattr(forecast, "MAX_REFITS", 3)
    with pytest.raises(ArithmeticError, match="not settled"):
        queries.forecast_goals(spark, medium_sample)
