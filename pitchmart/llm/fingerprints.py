"""Fuzzy document fingerprints using context-triggered piecewise hashing (CTPH).

A rolling hash over a seven-byte window triggers a chunk boundary about once per block size. Each chunk is hashed
to one signature character, so an edit only changes the characters of the affected chunks. The block size scales
with the text length. Fingerprints have the format `block_size:signature:signature at twice the block size`,
so texts with adjacent block sizes can still be compared.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split_part, when

from pitchmart.llm.ragged import (
    GOLDEN_RATIO,
    Ragged,
    byte_windows,
    hash_spans,
    concat_ranges,
)
from pitchmart.llm.tasks import make_batched_udf, sanitize_text

ROLLING_WINDOW_BYTES = 7
BLOCK_SIZES = 3 * 2 ** np.arange(28)
# Each text uses the smallest block size that covers it in at most this many blocks.
BLOCKS_PER_TEXT = 96
# Chunk length bounds, in blocks. Repetitive text triggers constantly or never; these keep its signature length typical.
SHORTEST_CHUNK, LONGEST_CHUNK = 0.25, 3
# Signatures are encoded with the Base64 alphabet.
BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def add_fingerprints(docs: DataFrame, **texts: Column | str) -> DataFrame:
    """Add one fingerprint column per keyword argument, defaulting to `fingerprint` computed from `text`.

    A fingerprint is a pure function of the full text. Null or empty text yields `3::`. All rows are preserved,
    including duplicates, and existing columns with the same names are overwritten. Does not shuffle.
    """
    fingerprint_udf = make_batched_udf(
        docs.sparkSession, fingerprint_texts, "string", batch_bytes=2**20
    )
    texts = texts or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint_udf(sanitize_text(text)) for name, text in texts.items()}
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints in [0, 1], or null if either is null.

    Similarity is one minus the normalized edit distance between their signatures at a shared block size, taking
    the maximum if both sizes match. Identical fingerprints score 1; those with no shared block size score 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        when(
            left_size == right_size,
            greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size == 2 * right_size, _edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size != right_size, 0.0)
    )


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    text_bytes = Ragged.from_bytes(texts)
    block_sizes = BLOCK_SIZES[
        np.searchsorted(BLOCK_SIZES * BLOCKS_PER_TEXT, text_bytes.lengths)
    ]
    thresholds = np.iinfo(np.uint64).max // block_sizes.astype(np.uint64)

    # The shift drops the eighth byte of each window; the multiplication mixes the other seven into the high bits.
    rolling_hashes = (
        byte_windows(text_bytes.values) << 8 * (8 - ROLLING_WINDOW_BYTES)
    ) * GOLDEN_RATIO
    triggers = np.flatnonzero(
        rolling_hashes <= np.repeat(thresholds, text_bytes.lengths)
    )
    text_indices = np.searchsorted(text_bytes.offsets, triggers, "right") - 1
    is_coarse = rolling_hashes[triggers] <= thresholds[text_indices] // 2

    fine = _build_signatures(
        text_bytes, triggers + ROLLING_WINDOW_BYTES, text_indices, block_sizes
    )
    coarse = _build_signatures(
        text_bytes,
        triggers[is_coarse] + ROLLING_WINDOW_BYTES,
        text_indices[is_coarse],
        2 * block_sizes,
    )
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), fine, coarse, ":"
    )


def _build_signatures(
    text_bytes: Ragged,
    boundaries: np.ndarray,
    text_indices: np.ndarray,
    block_sizes: np.ndarray,
) -> pa.Array:
    """Build each text's signature, one character per chunk, from candidate `boundaries` and their `text_indices`."""
    is_valid = boundaries < text_bytes.offsets[text_indices + 1]
    is_valid[1:] &= (text_indices[1:] != text_indices[:-1]) | (
        np.diff(boundaries) >= SHORTEST_CHUNK * block_sizes[text_indices[1:]]
    )
    starts = np.sort(
        np.concatenate(
            [text_bytes.starts[text_bytes.lengths > 0], boundaries[is_valid]]
        )
    )

    max_lengths = (
        LONGEST_CHUNK
        * block_sizes[np.searchsorted(text_bytes.offsets, starts, "right") - 1]
    )
    num_parts = -(-np.diff(starts, append=len(text_bytes.values)) // max_lengths)
    starts = np.repeat(starts, num_parts) + concat_ranges(0, num_parts) * np.repeat(
        max_lengths, num_parts
    )

    hashes = hash_spans(
        text_bytes.values, starts, np.diff(starts, append=len(text_bytes.values))
    )
    characters = BASE64_ALPHABET[hashes % len(BASE64_ALPHABET)]
    return (
        Ragged(characters, np.searchsorted(starts, text_bytes.offsets))
        .to_bytes()
        .cast(pa.string())
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part_num)) for part_num in (1, 2, 3)
    )
    return block_size.try_cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
