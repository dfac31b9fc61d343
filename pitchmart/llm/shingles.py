"""Build word shingle sets for batches of text and compute their token-combination signatures.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
"""

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from pitchmart.llm.ragged import GOLDEN_RATIO, Ragged, hash_spans, mix64, concat_ranges

# Lowercases A-Z and maps tab, line feed, vertical tab, form feed and carriage return to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

# A level is a shingle's document frequency, quantized on a log scale to fit in one byte.
LEVELS_PER_DOUBLING = 4
# Minimum document frequencies at which shingles are indexed in pairs and in triples, respectively.
PAIRS_FROM, TRIPLES_FROM = 32, 4096
# Prefix tokens that may yield no signature: up to one per group of pairs and two per group of triples.
_SLACK_PER_GROUP = 1 + 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `words`-word shingle sets is at least `threshold`."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, which avoids rounding errors for pairs right at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def spare(self, size):
        """Return the maximum number of tokens in a set of this size that can be missing from a matching set."""
        return (
            size
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.denominator
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets with `overlap` tokens in common meet the Jaccard threshold."""
        return overlap * self.ratio.denominator >= self.ratio.numerator * (
            size + other_size - overlap
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under `shingle_size` words is one shingle."""
    word_hashes = _hash_words(Ragged.from_bytes(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = word_hashes.starts + shingle_size * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + shingle_size * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    shingle_hashes = padded[:-shingle_size].copy()
    for offset in range(1, shingle_size):
        shingle_hashes *= GOLDEN_RATIO
        shingle_hashes += padded[offset : offset - shingle_size]

    counts = np.maximum(word_hashes.lengths - shingle_size + 1, word_hashes.lengths > 0)
    shingles = Ragged.from_lengths(
        shingle_hashes[concat_ranges(starts, counts)], counts
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.where(is_first_occurrence)


def frequency_level(doc_frequencies: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to log-scale levels. Only a frequency of 1 maps to level 0."""
    return (LEVELS_PER_DOUBLING * np.log2(doc_frequencies)).astype(np.uint8)


def compute_signatures(
    set_size: int, tokens: np.ndarray, levels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return a set's signature hashes. Any two matching sets share at least one signature.

    `tokens` are those of its `set_size` tokens that also occur in other sets, by ascending frequency. Frequent tokens
    are grouped according to power-of-two size bands, and a matching pair collides in the band of its smaller set.
    """
    required_coverage = config.spare(set_size) + 1 - (set_size - len(tokens))
    arities = 1 + np.searchsorted(
        frequency_level(np.array([PAIRS_FROM, TRIPLES_FROM])), levels, "right"
    )
    if arities[required_coverage - 1] == 1:
        return tokens[:required_coverage]
    size_bands = range(
        (set_size - config.spare(set_size)).bit_length() - 1, set_size.bit_length()
    )
    group_counts = {_groups_per_class(2**band, config) for band in size_bands}
    return np.unique(
        np.concatenate(
            [
                _prefix_combinations(tokens, arities, required_coverage, num_groups)
                for num_groups in group_counts
            ]
        )
    )


def _groups_per_class(set_size: int, config: SimilarityConfig) -> int:
    """Choose enough groups to limit combinations, capped so that every set of at least `set_size` has a prefix."""
    min_overlap = set_size - config.spare(set_size)
    return min(
        math.ceil((config.spare(set_size) + 1) / 2),
        (min_overlap - 1) // _SLACK_PER_GROUP,
    )


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, required_coverage: int, num_groups: int
) -> np.ndarray:
    """Hash the k-token combinations within each group of the shortest sufficient prefix, where k is the group's arity.

    A set that shares fewer than k of a group's n tokens is missing at least n - k + 1 of them, the group's coverage.
    The prefix is extended until the total coverage exceeds the number of tokens a matching set can be missing.
    """
    if not num_groups:
        return tokens[:required_coverage]
    group_ids = arities * num_groups + (tokens % num_groups).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = 1 + concat_ranges(0, np.bincount(group_ids))
    prefix_end = np.sort(group_order[rank_in_group >= arities[group_order]])[
        required_coverage - 1
    ]
    prefix_indices = group_order[group_order <= prefix_end]

    tokens = tokens[prefix_indices]
    arities = arities[prefix_indices]
    group_ends = np.searchsorted(
        group_ids[prefix_indices], group_ids[prefix_indices], "right"
    )
    signatures = []
    hashes = tokens
    last_indices = np.arange(len(prefix_indices))
    while len(last_indices):
        is_complete = arities[last_indices] == len(signatures) + 1
        signatures.append(hashes[is_complete])
        extension_counts = np.where(
            is_complete, 0, group_ends[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, extension_counts)
        hashes = mix64(np.repeat(hashes, extension_counts)) + tokens[last_indices]
    return np.concatenate(signatures)


def _hash_words(texts: Ragged) -> Ragged:
    normalized = np.frombuffer(
        texts.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != ord(" ")
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Ragged(
        hash_spans(normalized, starts, inclusive_ends - starts + 1),
        np.searchsorted(starts, texts.offsets),
    )
