import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pitchmart.llm.jaccard_join import (
    TOKENS_PER_SET,
    build_index,
    drop_near_duplicates,
    near_duplicate_components,
)
from pitchmart.llm.shingles import SimilarityConfig, compute_signatures
from tests.llm.samples import documents, random_text
from tests.support import collect_multiset, collect_tuples


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(texts, similarity):
    """Return the expected connected component rows and all pairs that meet the Jaccard threshold."""
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    components, edges = list(range(len(texts))), set()
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(set_a & set_b)) and Fraction(
            overlap, len(set_a) + len(set_b) - overlap
        ) >= threshold:
            edges.add((a, b))
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ], edges


def make_near_duplicate_texts(seed):
    """Generate clusters of synthetic near-duplicate texts, some with a shared passage or a tiny vocabulary."""
    rng = random.Random(seed)
    passage = random_text(rng, 50)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
    ]
    for cluster_size in (120, 40, 10, 5, 3, 2, 2, 1, 1):
        cluster = [
            f"{rng.choice([passage, ''])} {random_text(rng, rng.randint(8, 90), rng.choice([4, 999]))}"
        ]
        while len(cluster) < cluster_size:
            words = rng.choice(cluster[:6]).split()
            for pos in rng.choices(range(len(words)), k=rng.randrange(4)):
                words[pos : pos + rng.randrange(2)] = random_text(
                    rng, rng.randrange(2), 5
                ).split()
            cluster.append(" ".join(words))
        texts += cluster
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "similarity", "sets_per_slice"),
    [
        (1, SimilarityConfig(4, 0.85), 999),
        (2, SimilarityConfig(5, 0.8), 12),
        (3, SimilarityConfig(2, 0.9), 4),
    ],
)
def test_components_and_pairs_match_brute_force(
    spark, as_if_large, seed, similarity, sets_per_slice
):
    texts = make_near_duplicate_texts(seed)
    index = build_index(
        documents(spark, texts), similarity, sets_per_slice * TOKENS_PER_SET
    )
    components, edges = brute_force_jaccard_join(texts, similarity)
    assert sorted(collect_tuples(index.components())) == components
    duplicate_ids = {doc_id for _, doc_id in collect_tuples(index.copies())}
    assert collect_multiset(index.pairs().select("a", "b")) == Counter(
        edge for edge in edges if duplicate_ids.isdisjoint(edge)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    similarity = SimilarityConfig(1, threshold)
    rng = np.random.default_rng(1)
    for union_size in rng.integers(1, 300, 1500).tolist():
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        levels = np.sort(
            rng.choice([4, 30, 60], union_size, p=rng.dirichlet([0.3, 1, 1]))
        ).astype(np.uint8)
        # Worst case for prefix filtering: the sets differ in the maximum allowed number of tokens, all among the rarest.
        differing_indices = rng.permutation(
            min(union_size, 2 * similarity.spare(union_size))
        )[: similarity.spare(union_size)]
        missing_per_set = np.split(
            differing_indices, [rng.integers(len(differing_indices) + 1)]
        )
        signatures_a, signatures_b = (
            compute_signatures(
                union_size - len(missing),
                np.delete(tokens, missing),
                np.delete(levels, missing),
                similarity,
            )
            for missing in missing_per_set
        )
        assert len(np.intersect1d(signatures_a, signatures_b))


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    rng = random.Random(4)
    words = random_text(rng, 100).split()
    long_text = random_text(rng, 100_000)
    texts = [
        " ".join(words),
        " ".join(words[:85]),
        " ".join(words[16:]),
        long_text,
        f"{long_text} end",
    ]
    texts.append(f"{long_text} {random_text(rng, 30_000, 10**9)}")
    components_df = near_duplicate_components(
        documents(spark, texts), SimilarityConfig(1, 0.85)
    )
    assert [row.component_id for row in sorted(components_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = documents(
        spark, ["a b", "a b", "a b", "a b", "c", "c", None], [5, 5, 9, None, 9, 12, 1]
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("component_id", "dropped", "block")}
    )
    expected = [
        (5, 1, 5),
        (5, 1, 5),
        (9, 1, 5),
        (None, 1, None),
        (9, 1, 5),
        (12, 1, 5),
        (1, 0, 1),
    ]
    assert collect_multiset(near_duplicate_components(docs_df)) == Counter(expected)
    assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
        docs_df.where("doc_id IS NULL OR doc_id < 9")
    )
    assert collect_tuples(near_duplicate_components(docs_df.limit(0))) == []
