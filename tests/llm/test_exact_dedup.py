import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from pitchmart.llm.exact_dedup import (
    FIRST_DIGIT_BYTES,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.samples import documents
from tests.support import collect_multiset, max_partition_fraction, collect_tuples


def brute_force_dedup(ids, texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        ids_by_text[text or ""].append(doc_id)
    for group_ids in ids_by_text.values():
        group_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, group_ids[0], len(group_ids), rank == 0)
            for rank, doc_id in enumerate(group_ids)
        )


@pytest.mark.parametrize("part_bytes", [None, 1, 6000])
def test_duplicate_groups_match_brute_force_for_any_part_size(
    spark, either_size, part_bytes
):
    rng = random.Random(5)
    prefixes = [
        "",
        "x" * (FIRST_DIGIT_BYTES - 1),
        "x" * FIRST_DIGIT_BYTES,
        "x" * 9 * FIRST_DIGIT_BYTES,
        "é" * 1000,
    ]
    texts = [
        rng.choice(prefixes) + rng.choice(["", " ", "\0", "é", "è", "X", "ab"])
        for _ in range(200)
    ]
    texts += [None, None, "twice", "twice", "no id", "no id"]
    ids = [rng.choice([None, *range(-20, 100)]) for _ in range(202)] + [
        7,
        7,
        None,
        None,
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, texts, ids), part_bytes=part_bytes
    )
    assert collect_multiset(marked_df.drop("text")) == Counter(
        brute_force_dedup(ids, texts)
    )


def test_compares_very_long_texts_in_full(spark):
    long_text = "word " * 400_000
    marked_df = mark_exact_duplicates(
        documents(spark, [long_text, long_text + ".", long_text])
    )
    assert sorted(collect_tuples(marked_df.drop("text"))) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


def test_large_duplicate_group_and_shared_prefix_do_not_skew_partitions(
    spark, as_if_large
):
    suffix = when(col("id") % 2 == 0, col("id")).cast("string")
    docs_df = spark.range(0, 8000, 1, 8).select(
        col("id").alias("doc_id"), concat_ws("", lit("x" * 99), suffix)
    )
    marked_df = mark_exact_duplicates(docs_df.toDF("doc_id", "text"))
    assert collect_multiset(marked_df.select("group_size", "kept")) == {
        (1, True): 4000,
        (4000, False): 3999,
        (4000, True): 1,
    }
    assert max_partition_fraction(marked_df) < 0.35


def test_handles_column_collisions_and_empty_input(spark):
    extra_columns = {name: lit(name) for name in ("kept", "doc", "digit", "route")}
    docs_df = documents(spark, ["a", "a"]).withColumns(extra_columns)
    assert collect_tuples(drop_exact_duplicates(docs_df)) == [(1, "a", *extra_columns)]
    assert sorted(
        collect_tuples(mark_exact_duplicates(docs_df).select("doc", "kept"))
    ) == [("doc", False), ("doc", True)]
    assert collect_tuples(mark_exact_duplicates(docs_df.limit(0))) == []
