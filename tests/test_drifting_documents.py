"""Fuzz the document readers against a plain Python reference, using records with arbitrary JSON field values."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pitchmart import schemas
from pitchmart.quality.documents import check_document_health
from pitchmart.sources.feeds import FEED_KEYS, read_feed
from tests.league import make_document_row
from tests.support import collect_multiset, collect_tuples

SCALARS = [
    None,
    True,
    0,
    3,
    -1,
    2**31,
    2**63,
    1.5,
    "",
    "7",
    "n/a",
    "[1,0]",
    '{"ft": [9, 9]}',
    "Éze",
]


def random_json_value(rng: random.Random, depth: int = 2):
    value_type = rng.choice(
        ["scalar", "goals", "goals", "array", "object"] if depth else ["scalar"]
    )
    if value_type == "goals":
        return [rng.choice([None, 0, 1, 2]) for _ in range(rng.randrange(4))]
    if value_type == "array":
        return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if value_type == "object":
        return {
            key: random_json_value(rng, depth - 1)
            for key in rng.sample(["ht", "ft", "team1"], rng.randrange(4))
        }
    return rng.choice(SCALARS)


def random_record(rng: random.Random, **fields) -> dict:
    sampled_fields = [
        item
        for item in {**fields, "extra": random_json_value(rng)}.items()
        if rng.random() < 0.9
    ]
    return dict(rng.sample(sampled_fields, len(sampled_fields)))


def make_documents_df(spark, feed: str, bodies: list):
    rows = [
        make_document_row(fetch_id, feed, "url", json.dumps(body))
        for fetch_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.FEED_DOCUMENTS)


def is_integer(value, bits: int) -> bool:
    return type(value) is int and abs(value) < 2 ** (bits - 1)


@pytest.fixture
def rng():
    return random.Random(11)


def test_malformed_score_does_not_affect_other_fields(spark, rng):
    def random_score():
        return (
            random_record(rng, ht=random_json_value(rng), ft=random_json_value(rng))
            if rng.random() < 0.8
            else random_json_value(rng)
        )

    def parse_goals(record, period):
        value = (
            record["score"].get(period)
            if isinstance(record.get("score"), dict)
            else None
        )
        is_valid = isinstance(value, list) and all(
            goal is None or is_integer(goal, 32) for goal in value
        )
        return value if is_valid else None

    bodies = [
        [
            random_record(rng, team1="A", score=random_score(), team2="B")
            for _ in range(3)
        ]
        for _ in range(400)
    ]
    expected = [
        (
            fetch_id,
            record.get("team1"),
            record.get("team2"),
            parse_goals(record, "ht"),
            parse_goals(record, "ft"),
        )
        for fetch_id, body in enumerate(bodies)
        for record in body
    ]
    matches_df = read_feed(
        make_documents_df(spark, "matches", bodies), "matches", ["fetch_id"]
    )
    actual = collect_tuples(
        matches_df.select("fetch_id", "team1", "team2", "score.ht", "score.ft")
    )
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


@pytest.mark.parametrize(
    ("feed", "quoted_seven"), [("teams", None), ("teams_snake", 7)]
)
def test_malformed_id_does_not_affect_other_fields(spark, rng, feed, quoted_seven):
    id_key, _, name_key, _ = FEED_KEYS[feed]

    def parse_team_id(value):
        return (
            quoted_seven if value == "7" else value if is_integer(value, 64) else None
        )

    bodies = [
        [
            random_record(rng, **{id_key: random_json_value(rng), name_key: "A"})
            for _ in range(3)
        ]
        for _ in range(400)
    ]
    expected = [
        (parse_team_id(record.get(id_key)), record.get(name_key))
        for body in bodies
        for record in body
    ]
    assert collect_multiset(
        read_feed(make_documents_df(spark, feed, bodies), feed).select(id_key, name_key)
    ) == Counter(expected)


def test_health_check_counts_missing_and_extra_keys_only_for_objects(spark, rng):
    def random_element():
        return (
            random_record(rng, sourceName=random_json_value(rng), canonicalName="A")
            if rng.random() < 0.5
            else random_json_value(rng)
        )

    def get_expected_counts(body):
        key_sets = [set(item) for item in body if isinstance(item, dict)]
        expected_keys = set(FEED_KEYS["aliases"])
        return (
            len(body),
            sum(bool(expected_keys - keys) for keys in key_sets),
            sum(bool(keys - expected_keys) for keys in key_sets),
        )

    bodies = [[random_element() for _ in range(rng.randrange(5))] for _ in range(400)]
    health_df = check_document_health(
        make_documents_df(spark, "aliases", bodies)
    ).where(col("status") == "array")
    assert collect_tuples(
        health_df.orderBy("fetch_id").drop("fetch_id", "feed", "status")
    ) == list(map(get_expected_counts, bodies))
