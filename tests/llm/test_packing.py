import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pitchmart.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from tests.support import collect_multiset, collect_tuples


def make_tokenized_df(spark, lengths, ids=None):
    token_bytes = [
        None if length is None else np.arange(1, length + 1, dtype="<u4").tobytes()
        for length in lengths
    ]
    return spark.createDataFrame(
        list(zip(ids or range(len(lengths)), token_bytes)),
        "doc_id long, token_ids binary",
    )


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    remaining_capacity = {}
    for length in (rng.randint(1, window) for _ in range(500)):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        sequence_id, offset = packer.place(length)
        assert (
            remaining_capacity.get(sequence_id, window) == best_fit == window - offset
        )
        remaining_capacity[sequence_id] = best_fit - length


def test_packing_matches_hand_computed_example(spark):
    packed_df = pack_chunks(
        split_into_chunks(make_tokenized_df(spark, [5, 12, 6, 3, 0]), 10, 0),
        10,
        pools=1,
    )
    assert sorted(
        collect_tuples(
            packed_df.select("sequence_id", "offset", "doc_id", "start", "length")
        )
    ) == [
        (0, 0, 1, 0, 10),
        (1, 0, 2, 0, 7),
        (1, 7, 1, 10, 3),
        (2, 0, 0, 0, 6),
        (2, 6, 3, 0, 4),
        (3, 0, 4, 0, 1),
    ]


@pytest.mark.parametrize("pools", [1, 3])
def test_sequences_contain_every_token_once_with_low_padding(spark, pools):
    rng = random.Random(1)
    lengths = [
        None,
        0,
        63,
        64,
        127,
        50_000,
        *(int(rng.expovariate(1 / 40)) for _ in range(900)),
    ]
    packed_df = pack_chunks(
        split_into_chunks(make_tokenized_df(spark, lengths), 64, end_id=0), 64, pools
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=9).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[chunk.sequence_id].token_ids, "<u4")
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*range(1, (length or 0) + 1), 0] for length in lengths
    ]
    for _, n_tokens, ids in sequences.values():
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == (
            [] if n_tokens.bit_count() == 1 else [9] * (64 - n_tokens)
        )
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(row.n_tokens for row in sequences.values())
        > 63 * len(sequences)
    )


def test_packing_is_independent_of_partitioning(spark):
    docs_df = make_tokenized_df(spark, [length % 5 for length in range(200)])
    first_df, second_df = (
        pack_chunks(split_into_chunks(docs_df.repartition(n), 8, 0), 8, pools=3)
        for n in (1, 5)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = make_tokenized_df(spark, [3, 3, 3, 3], [1, 1, None, None]).withColumn(
        "start", lit("old")
    )
    chunks_df = split_into_chunks(docs_df, 8, 0).withColumns(
        {"offset": lit("old"), "pool": lit("mine")}
    )
    expected = Counter(
        [(1, 0, "mine"), (1, 4, "mine"), (None, 0, "mine"), (None, 4, "mine")]
    )
    assert (
        collect_multiset(
            pack_chunks(chunks_df, 8, 1).select("doc_id", "offset", "pool")
        )
        == expected
    )
    assert collect_tuples(pack_chunks(chunks_df.limit(0), 8, 1)) == []
