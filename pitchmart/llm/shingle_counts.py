"""Rank each document's shingles by their document frequency across the corpus.

One row per shingle would shuffle many times the corpus size. Instead, each block of documents pre-aggregates its
shingle counts and requests the global totals from `count_exchange` as packed arrays. Nothing is broadcast.

Shingles are counted by slot, a truncated hash. A slot collision only overestimates their frequency, and does so
consistently for every document, which is all that prefix filtering requires.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from pitchmart.llm.count_exchange import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Hop,
    exchange_counts,
    plan_hops,
    compute_token_slots,
)
from pitchmart.llm.ragged import Ragged
from pitchmart.llm.shingles import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from pitchmart.llm.tasks import prepare_session, sanitize_text
from pitchmart.operators.sizing import estimate_num_partitions

# Maximum bytes of input text per document block and per shard of shingle counts.
BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 8 * 2**20
# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 64

SETS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, tokens binary, signatures array<long>"
)


def build_ranked_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return one row per document, with its `doc_id` and `n_shingles`.

    A document with more corpus-unique shingles than the threshold allows cannot have a near-duplicate. The others also
    get their shingle set's `digest`, the `tokens` they share with any other document, and their prefix `signatures`.
    `fan_out` caps the number of arrays a block partitions its counts into, and does not affect which pairs match.
    """
    prepare_session(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text")
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES)).first()[
            0
        ]
        or 1
    )
    num_partitions = estimate_num_partitions(docs.sparkSession, total_bytes)
    num_blocks, num_shards = (
        num_partitions * math.ceil(total_bytes / max_bytes / num_partitions)
        for max_bytes in (BLOCK_BYTES, SHARD_BYTES)
    )
    hops = plan_hops(num_shards, fan_out)

    block_id = (
        pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    )
    docs_by_block = docs.select(
        block_id, "doc_id", sanitize_text("text").alias("text")
    ).repartitionById(num_partitions, "block")
    docs_by_block = docs_by_block.groupBy("block")
    counts_df = docs_by_block.applyInArrow(
        lambda block: _count_block(block, config, num_shards, hops[0]), MESSAGE_SCHEMA
    )
    return docs_by_block.cogroup(
        exchange_counts(counts_df, hops, num_partitions)
    ).applyInArrow(
        lambda block, responses: _rank_block(
            block, responses, config, num_shards, hops[0]
        ),
        SETS_SCHEMA,
    )


def _count_block(
    block: pa.Table, config: SimilarityConfig, num_shards: int, hop: Hop
) -> pa.Table:
    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), config.words)
    return hop.ask(
        block["block"][0].as_py(),
        *np.unique(
            compute_token_slots(shingle_sets.values, num_shards), return_counts=True
        )
    )


def _rank_block(
    block: pa.Table,
    responses: pa.Table,
    config: SimilarityConfig,
    num_shards: int,
    hop: Hop,
) -> pa.Table:
    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), config.words)
    levels = hop.levels(responses, compute_token_slots(shingle_sets.values, num_shards))

    singleton_counts = shingle_sets.sums(levels == 0)
    is_candidate = (singleton_counts <= config.spare(shingle_sets.lengths)) & (
        shingle_sets.lengths > 0
    )
    digests, tokens, signatures = np.full((3, len(shingle_sets)), None)
    levels = Ragged(levels, shingle_sets.offsets)
    for row in np.flatnonzero(is_candidate):
        frequency_order = np.argsort(levels[row], kind="stable")[
            singleton_counts[row] :
        ]
        shared_tokens = shingle_sets[row][frequency_order]
        digests[row], tokens[row] = (
            hashlib.blake2b(shingle_sets[row], digest_size=16).digest(),
            shared_tokens.tobytes(),
        )
        signatures[row] = compute_signatures(
            len(shingle_sets[row]), shared_tokens, levels[row][frequency_order], config
        ).view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )
