import random

import numpy as np
import pyarrow as pa
import pytest

from pitchmart.llm.count_exchange import (
    COUNT_TYPE,
    FAN_OUT,
    MESSAGE_SCHEMA,
    exchange_counts,
    plan_hops,
    compute_token_slots,
)
from pitchmart.llm.shingle_counts import SHARD_BYTES, build_ranked_shingle_sets
from pitchmart.llm.shingles import SimilarityConfig, frequency_level
from tests.llm.samples import documents, random_text
from tests.support import collect_tuples

SHARDS_OF_100_TB = 100 * 10**12 // SHARD_BYTES


@pytest.mark.parametrize(
    ("shards", "spans"),
    [(1, [1]), (4, [1]), (5, [3, 1]), (16, [4, 1]), (17, [9, 3, 1])],
)
def test_plan_hops_minimizes_hop_count(shards, spans):
    assert [hop.span for hop in plan_hops(shards, fan_out=4)] == spans


def test_plan_hops_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two receivers"):
        plan_hops(5, fan_out=1)


def test_requests_stay_batched_at_100_tb_scale():
    tokens = np.random.default_rng(1).integers(0, 2**64, 600_000, np.uint64)
    first_hop, _ = plan_hops(SHARDS_OF_100_TB)
    requests = first_hop.ask(
        123_456,
        *np.unique(compute_token_slots(tokens, SHARDS_OF_100_TB), return_counts=True),
    )
    assert len(requests) <= FAN_OUT
    assert (
        np.median([len(counts) for counts in requests["values"].to_pylist()])
        > 140 * COUNT_TYPE().itemsize
    )


def test_relays_pre_aggregate_hot_token_counts():
    first_hop, last_hop = plan_hops(100, fan_out=10)
    slot = compute_token_slots(np.array([2**63 + 5], np.uint64), 100)
    requests = pa.concat_tables(
        first_hop.ask(block, slot, np.array([3])) for block in range(200)
    )
    relays = requests["receiver"].to_numpy()
    forwarded = pa.concat_tables(
        first_hop.pass_on(requests.filter(relays == relay), last_hop)
        for relay in set(relays)
    )
    assert forwarded["receiver"].to_pylist() == [50] * 10
    assert forwarded["values"].to_pylist() == [COUNT_TYPE(60).tobytes()] * 10


@pytest.mark.parametrize(
    ("shards", "fan_out"), [(23, 23), (23, 5), (23, 3), (SHARDS_OF_100_TB, FAN_OUT)]
)
def test_blocks_receive_global_frequency_levels_for_any_fan_out(spark, shards, fan_out):
    rng = np.random.default_rng(2)
    hops = plan_hops(shards, fan_out)
    slots = np.unique(
        compute_token_slots(rng.integers(0, 2**64, 60, np.uint64), shards)
    )
    counts = rng.choice([0, 1, 40], (7, len(slots)), p=[0.7, 0.25, 0.05])
    requests = pa.concat_tables(
        hops[0].ask(block, slots[row > 0], row[row > 0])
        for block, row in enumerate(counts)
    )

    def decode_levels(responses):
        return pa.table(
            {
                "block": responses["receiver"][:1],
                "levels": [hops[0].levels(responses, slots).tolist()],
            }
        )

    grouped_responses = exchange_counts(
        spark.createDataFrame(requests, MESSAGE_SCHEMA), hops, tasks=3
    )
    expected = frequency_level(np.maximum(counts.sum(axis=0), 1)) * (counts > 0)
    levels_df = grouped_responses.applyInArrow(
        decode_levels, "block int, levels array<long>"
    )
    assert dict(collect_tuples(levels_df)) == dict(enumerate(expected.tolist()))


@pytest.mark.parametrize("copies", [0, 30])
def test_ranked_shingle_sets_are_independent_of_fan_out(spark, as_if_large, copies):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    docs_df = documents(
        spark,
        [
            None,
            "",
            passage,
            *(f"{passage} {random_text(rng, 4, 3)}" for _ in range(copies)),
        ],
    )
    direct, relayed = (
        sorted(
            collect_tuples(
                build_ranked_shingle_sets(docs_df, SimilarityConfig(), fan_out)
            )
        )
        for fan_out in (FAN_OUT, 2)
    )
    assert len(direct) == 3 + copies and relayed == direct
