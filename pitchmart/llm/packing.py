"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the context window, yielding full-window chunks and one remainder. Chunks
are hash-partitioned into pools, Spark sorts each pool by descending length, and a single pass assigns each chunk
to the fullest open sequence with enough capacity. Pools have a fixed expected size, which bounds task size, and
the result depends only on the documents, not on the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pitchmart.llm.bpe import TOKEN_ID_BYTES, encode, count_token_ids, token_id_literal
from pitchmart.llm.tasks import prepare_session

DOCUMENTS_PER_POOL = 16_384
# Low bits of a sequence ID that hold its index within the pool. The high bits hold the pool ID.
SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize documents with `doc_id` and `text` columns, then apply `split_into_chunks` and `pack_chunks`."""
    chunks_df = split_into_chunks(
        encode(docs.select("doc_id", "text"), tokenizer_path), window, end_id
    )
    return pack_chunks(chunks_df, window, estimate_pool_count(docs))


def estimate_pool_count(docs: DataFrame) -> int:
    """Return the number of pools for these documents. Larger pools would save well under 1% of the sequences."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_POOL))


def split_into_chunks(tokenized_df: DataFrame, window: int, end_id: int) -> DataFrame:
    """Append `end_id` to each document's `token_ids` and split them into full-window chunks and a remainder.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `token_ids`.
    Null or empty `token_ids` yield a single chunk containing `end_id`. Duplicate rows and rows with a null
    `doc_id` get no special handling. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    terminated_ids = concat(coalesce("token_ids", lit(b"")), token_id_literal(end_id))
    docs = tokenized_df.select("doc_id", terminated_ids.alias("ids"))
    starts = explode(
        sequence(
            lit(0).cast("long"), count_token_ids("ids") - 1, lit(window).cast("long")
        )
    )
    return docs.withColumn("start", starts).select(
        "doc_id",
        "start",
        least(count_token_ids("ids") - col("start"), lit(window)).alias("length"),
        count_token_ids("ids").alias("doc_tokens"),
        substring(
            "ids", col("start") * TOKEN_ID_BYTES + 1, window * TOKEN_ID_BYTES
        ).alias("token_ids"),
    )


def pack_chunks(chunks_df: DataFrame, window: int, pools: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, replacing existing columns of those names.

    Packing uses only `doc_id`, `start` and `length`; the first two break ties on length. Sequence IDs are unique
    but not consecutive, and each sequence is filled contiguously from offset 0. Empty input yields no rows.
    """
    prepare_session(chunks_df.sparkSession)
    pool = pmod(xxhash64("doc_id", "start", "length"), lit(pools)).alias("pool")
    pooled_df = chunks_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), pool
    )
    sort_keys = [
        "pool",
        desc("piece.length"),
        "piece.doc_id",
        "piece.start",
        xxhash64("piece"),
    ]
    sorted_df = pooled_df.repartitionById(
        pools, col("pool").cast("int")
    ).sortWithinPartitions(*sort_keys)
    schema = (
        StructType([pooled_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sorted_df.mapInArrow(
        lambda batches: _pack_pools(batches, window), schema
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `n_tokens` and the padded `token_ids`.

    A sequence is padded to `window` unless its length is a power of two, in which case it can be batched as is.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)).alias(
            "token_ids"
        ),
    )
    padded = rpad("token_ids", window * TOKEN_ID_BYTES, token_id_literal(pad_id))
    return sequences_df.withColumn(
        "token_ids", when(bit_count("n_tokens") > 1, padded).otherwise(col("token_ids"))
    )


class BestFitPacker:
    """Best-fit bin packer for one pool, backed by a segment tree with a leaf per remaining capacity.

    Each node stores the largest remaining capacity of any sequence in its range, so one descent finds the best fit.
    """

    def __init__(self, window: int):
        self.window = window
        self.leaves = 2 ** window.bit_length()
        self.largest_room = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(window)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one if none fits. Return its index and the offset."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self.window}"
            )
        if self.largest_room[1] >= length:
            capacity = self._tightest_room(length)
            sequence_idx = self.with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, sequence_idx = self.window, self.opened
            self.opened += 1
        if capacity > length:
            self.with_room[capacity - length].append(sequence_idx)
            self._refresh(capacity - length)
        return sequence_idx, self.window - capacity

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest_room[2 * node] < length)
        return node - self.leaves

    def _refresh(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.largest_room[node] = capacity if self.with_room[capacity] else 0
        while node := node // 2:
            self.largest_room[node] = max(
                self.largest_room[2 * node], self.largest_room[2 * node + 1]
            )


def _pack_pools(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    current_pool, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for pool, length in zip(
            batch["pool"].to_pylist(), batch["piece"].field("length").to_pylist()
        ):
            if pool != current_pool:
                current_pool, packer = pool, BestFitPacker(window)
            sequence_idx, offset = packer.place(length)
            sequence_ids.append(pool << SEQUENCE_BITS | sequence_idx)
            offsets.append(offset)
        assignments = {
            "sequence_id": pa.array(sequence_ids, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        yield pa.record_batch({"piece": batch["piece"], **assignments})
