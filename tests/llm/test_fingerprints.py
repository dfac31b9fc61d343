import random

import pyarrow as pa
from pyspark.sql.functions import lit

from pitchmart.llm.fingerprints import (
    BLOCKS_PER_TEXT,
    add_fingerprints,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.samples import documents, random_text, make_edge_case_texts
from tests.support import collect_tuples


def compute_similarities(spark, pairs):
    fingerprints_df = add_fingerprints(
        spark.createDataFrame(pairs, "a string, b string").coalesce(1), a="a", b="b"
    )
    similarities = collect_tuples(
        fingerprints_df.select(
            fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
        )
    )
    assert all(forward == reverse for forward, reverse in similarities)
    return [forward for forward, _ in similarities]


def test_fingerprints_are_independent_of_batching():
    texts = [text or "" for text in make_edge_case_texts(500)]
    unbatched = [fingerprint_texts(pa.array([text]))[0].as_py() for text in texts]
    assert fingerprint_texts(pa.array(texts)).to_pylist() == unbatched
    assert max(map(len, unbatched)) < 3 * BLOCKS_PER_TEXT


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(2)
    texts = [
        random_text(rng, num_words) for num_words in (60, 200, 1000, 5000, 200_000)
    ]
    edited_pairs = [
        (text, text[:pos] + random_text(rng, len(text) // 80) + text[pos:])
        for text in texts
        for pos in (0, 150, -1)
    ]
    assert all(0.6 < score < 1 for score in compute_similarities(spark, edited_pairs))
    assert all(
        score < 0.25
        for score in compute_similarities(
            spark, [(text, random_text(rng, text.count(" "))) for text in texts]
        )
    )


def test_similarity_handles_repetitive_texts(spark):
    suffix = random_text(random.Random(4), 100)
    assert (
        min(
            compute_similarities(
                spark,
                [(line * 400, line * 400 + suffix) for line in ("Buy now. ", "a" * 9)],
            )
        )
        > 0.4
    )


def test_compares_signatures_at_common_block_size(spark):
    pairs = [
        ("6:abcd:xy", "6:abcX:zz"),
        ("6:abcd:wxyz", "12:wxy:q"),
        ("6:ab:c", "24:ab:c"),
    ]
    pairs += [("3::", "3::"), ("3::", None)]
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    assert collect_tuples(similarity_df) == [(0.75,), (0.75,), (0.0,), (1.0,), (None,)]


def test_handles_null_texts_duplicate_rows_and_column_collisions(spark):
    docs_df = documents(spark, [None, "", ""], [None, 1, 1]).withColumn(
        "fingerprint", lit(0)
    )
    assert collect_tuples(add_fingerprints(docs_df)) == [
        (None, None, "3::"),
        (1, "", "3::"),
        (1, "", "3::"),
    ]
    assert collect_tuples(add_fingerprints(docs_df.limit(0))) == []
