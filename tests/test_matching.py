"""Validate similarity joins against brute force and evaluate the learned matcher on held-out aliases."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import pytest

from pitchmart import schemas
from pitchmart.matching import queries, spelling
from pitchmart.matching.learned import NameMatcher, label_alias_sources
from pitchmart.operators.edit_distance import edit_distance_join
from pitchmart.operators.set_similarity import find_similar_pairs
from pitchmart.session import using_settings
from pitchmart.storage.tables import Store
from tests.support import (
    collect_multiset,
    write_landed_file,
    max_partition_fraction,
    run_sql,
    collect_tuples,
)


def random_texts(seed: int, count: int, max_length: int, alphabet: str) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))
            for _ in range(count)
        }
    )


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in [*texts, texts[-1], None]], "text string"
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_jaccard_pairs(texts, threshold):
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return Counter(pair for pair in scored_pairs if pair[2] >= threshold)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(2, 0), (2, 3), (2, 10**6), (0, None), (1, 3), (3, 5)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, crowd):
    left = random_texts(1, 150, 9, "ab😀")
    right = random_texts(2, 150, 9, "ab😀")
    expected = [
        (a, b, edit_distance(a, b))
        for a, b in product(left, right)
        if edit_distance(a, b) <= max_distance
    ]
    actual_df = edit_distance_join(
        make_texts_df(spark, left),
        make_texts_df(spark, right),
        max_distance,
        crowd=crowd,
    )
    assert collect_multiset(actual_df) == Counter(expected)


@pytest.mark.parametrize("crowd", [0, 3, 10**6])
def test_edit_distance_self_join_returns_each_pair_once(spark, crowd):
    texts = random_texts(3, 200, 12, "aé")
    expected = [
        (a, b, edit_distance(a, b))
        for a, b in combinations_with_replacement(texts, 2)
        if edit_distance(a, b) <= 2
    ]
    actual = collect_tuples(
        edit_distance_join(make_texts_df(spark, texts), None, 2, crowd=crowd)
    )
    assert Counter(
        (min(a, b), max(a, b), distance) for a, b, distance in actual
    ) == Counter(expected)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 1.0])
def test_trigram_join_matches_brute_force(spark, threshold):
    texts = random_texts(4, 250, 22, "ab😀")
    assert collect_multiset(
        find_similar_pairs(make_texts_df(spark, texts), threshold)
    ) == brute_force_jaccard_pairs(texts, threshold)


@pytest.mark.parametrize("long_above", [0, 8])
def test_trigram_join_matches_brute_force_across_short_and_long_texts(
    spark, long_above
):
    texts = random_texts(4, 250, 22, "ab😀")
    assert collect_multiset(
        find_similar_pairs(make_texts_df(spark, texts), 0.6, long_above)
    ) == brute_force_jaccard_pairs(texts, 0.6)


def random_letters(seed: int, count: int) -> str:
    return "".join(
        random.Random(seed).choices(
            [chr(codepoint) for codepoint in range(0x100, 0x200)], k=count
        )
    )


def test_trigram_join_does_not_truncate_long_texts(spark):
    prefix = random_letters(0, 100_000)
    texts = [
        prefix + random_letters(seed, count)
        for seed, count in [(1, 10_000), (2, 10_000), (3, 60_000)]
    ]
    expected = brute_force_jaccard_pairs(texts, 0.7)
    assert (
        len(expected) == 1
        and collect_multiset(find_similar_pairs(make_texts_df(spark, texts), 0.7))
        == expected
    )


def test_edit_distance_join_counts_edits_after_long_common_prefix(spark):
    prefix = random_letters(0, 10_000)
    pairs_df = edit_distance_join(
        make_texts_df(spark, [prefix + "ab"]),
        make_texts_df(spark, [prefix + "a", prefix + "xyz"]),
        2,
    )
    assert collect_tuples(pairs_df.select("distance")) == [(1,)]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_sample"])
def test_similar_team_names_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw_names = run_sql(
        "SELECT DISTINCT unnest([team1, team2]) FROM match_feed", data_dir
    ).fetchall()
    expected = brute_force_jaccard_pairs(
        {name.upper() for (name,) in raw_names if name}, 0.7
    )
    assert (
        expected
        and collect_multiset(queries.similar_team_names(spark, data_dir)) == expected
    )


def test_matcher_meets_accuracy_threshold_on_held_out_aliases(
    spark, medium_sample, output_dir
):
    rows = queries.learned_name_matcher(spark, medium_sample, output_dir).collect()
    accuracy = sum(
        row.predicted_team_api_id == row.true_team_api_id for row in rows
    ) / len(rows)

    assert len(rows) == len({row.source_key for row in rows}) >= 50
    assert all(
        row.true_team_api_id % 7 == 0 and 0 <= row.confidence <= 1 for row in rows
    )
    assert accuracy >= 0.9
    assert collect_tuples(Store(spark, output_dir).read("matcher_accuracy")) == [
        (len(rows), pytest.approx(accuracy))
    ]


@pytest.fixture
def register(spark):
    names = [
        "Ashford Rovers",
        "Ashford Ramblers",
        "Elmwood Rovers FC",
        "Twin",
        "Twin FC",
        None,
    ]
    return spark.createDataFrame(
        [(n, None, name, None) for n, name in enumerate(names, start=1)],
        schemas.TEAM_RECORD,
    )


def test_labels_only_sources_matching_exactly_one_team(spark, register):
    aliases = [
        *(("Elm", "Elmwood Rovers"), ("ELM", "Elmwood Rovers FC"), ("elm", "Nowhere")),
        *(
            ("Ash", "Ashford Rovers"),
            ("Ash", "Ashford Ramblers"),
            ("Tw", "Twin"),
            (None, "Twin"),
            ("None", None),
        ),
    ]
    assert collect_tuples(
        label_alias_sources(
            spark.createDataFrame(aliases, schemas.ALIAS_RECORD), register
        )
    ) == [("ELM", 3)]


def test_matcher_predicts_for_every_source_without_training_data(spark, register):
    matcher = NameMatcher.fit(
        spark.createDataFrame([], "source_key string, true_team_api_id long"), register
    )
    expected = {
        "ASHFORD RAM": 2,
        "ASHFORD RO": 1,
        "FC ELMWOOD": 3,
        "ELMWODO": 3,
        "": 1,
        "???": 1,
    }
    rows = matcher.predict(
        spark.createDataFrame([(key,) for key in expected], "source_key string")
    ).collect()

    assert {row.source_key: row.predicted_team_api_id for row in rows} == expected
    confidence = {row.source_key: row.confidence for row in rows}
    assert confidence["???"] < 0.5 < confidence["FC ELMWOOD"]


def test_master_ids_link_duplicates_transitively(spark, data_dir):
    # The players are fictional. The first and third names have an edit distance of 4.
    names = {
        5: "Jo Ashford",
        3: "Jo Ashfrod",
        8: "Jo Ahsfrod",
        9: " jo ashford",
        1: "Kim Elmwood",
        None: "Jo Ashford",
    }
    players = [
        (player_id, None, name, "1994-05-17", None, None)
        for player_id, name in names.items()
    ]
    write_landed_file(
        data_dir, "players", [*players, (2, None, "Jo Ashford", "unknown", None, None)]
    )
    assert dict(collect_tuples(queries.player_master_ids(spark, data_dir))) == {
        1: 1,
        2: 2,
        3: 3,
        5: 3,
        8: 3,
        9: 3,
    }


def test_duplicate_pairs_for_hot_key_are_spread_across_partitions(spark, as_if_large):
    players_df = spark.createDataFrame(
        [(n, n, "Sam Ash", "1990-01-02", None, None) for n in range(600)],
        schemas.PLAYERS,
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        pairs_df = spelling.find_duplicate_row_pairs(players_df)
        assert pairs_df.count() == 600 * 599
        assert max_partition_fraction(pairs_df) < 2 / 8
