"""Vectorized token counting for SentencePiece BPE models.

The distinct pre-tokens of a batch are concatenated into one array. Each pass finds the lowest-ranked pair
in every pre-token and applies all those merges at once; pre-tokens with no merges left are counted and dropped.
The merge table depends only on the model and is broadcast. No shuffle is required.
"""

import heapq
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pitchmart.llm.ragged import (
    NUM_CODE_POINTS,
    UTF8_LENGTH_THRESHOLDS,
    Ragged,
    to_code_points,
    lengths_to_offsets,
)
from pitchmart.llm.tasks import make_batched_udf, sanitize_text

# SentencePiece's whitespace marker. A literal occurrence in the input is also treated as a space.
SPACE_MARK = "▁"
# Sentinel ranks for symbol pairs that form no piece, and for character pairs that are never adjacent in any piece.
NO_MERGE, NEVER_JOINED = 2**30, 2**30 + 1
# The vectorized path needs one pass per merge, so longer pre-tokens use a heap to avoid quadratic time.
MAX_VECTORIZED_LENGTH = 256


def count_tokens(
    docs: DataFrame,
    model_file: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    Null or empty text counts as 0, and control token strings are treated as plain text. All rows are
    preserved, including duplicates. An existing `output_col` is overwritten.
    """
    merge_table = docs.sparkSession.sparkContext.broadcast(load_merge_table(model_file))
    count_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: pa.array(merge_table.value.count(texts)),
        "long",
    )
    return docs.withColumn(output_col, count_udf(sanitize_text(text_col)))


@dataclass(frozen=True)
class MergeTable:
    """A BPE model stored as arrays. Symbols are the piece ids plus four ids for unknown characters of 1-4 bytes.

    `ranks` and `results` are aligned with `pairs`, with one trailing entry as the default for unlisted pairs.
    """

    symbol_of: np.ndarray
    tokens_per_symbol: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, word_ids = _split_at_spaces(Ragged.from_bytes(texts))
        code_points = to_code_points(words)
        symbols = self.symbol_of[code_points.values]
        pair_indices = self._find_pairs(symbols, np.roll(symbols, -1))
        pair_indices[code_points.offsets[1:] - 1] = -1
        pre_tokens = Ragged(symbols, np.append(0, np.flatnonzero(pair_indices < 0) + 1))
        counts = self._merge_in_step(pre_tokens, self.ranks[pair_indices])
        for index in np.flatnonzero(pre_tokens.lengths > MAX_VECTORIZED_LENGTH):
            counts[index] -= self._merges_by_queue(pre_tokens[index].tolist())
        tokens_per_word = np.diff(
            lengths_to_offsets(counts)[
                np.searchsorted(pre_tokens.offsets, code_points.offsets)
            ]
        )
        return word_ids.sums(tokens_per_word[word_ids.values])

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(_pair_key(left.astype(np.int64), right))

    def _merge_in_step(self, pre_tokens: Ragged, ranks: np.ndarray) -> np.ndarray:
        """Return each pre-token's token count after vectorized merging. `ranks[i]` ranks the pair (i, i + 1)."""
        symbols = pre_tokens.values.copy()
        lengths = pre_tokens.lengths
        token_counts = pre_tokens.sums(self.tokens_per_symbol[symbols])
        active_ids = np.arange(len(lengths))
        positions = np.arange(len(symbols))
        while len(active_ids):
            # Pack the position into the low bits so the minimum is the leftmost pair with the lowest rank.
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                _pair_key(ranks.astype(np.int64), positions[: len(ranks)]), offsets[:-1]
            )
            can_merge = (best >> 32 < NO_MERGE) & (lengths <= MAX_VECTORIZED_LENGTH)
            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.results[
                self._find_pairs(symbols[pos], symbols[pos + 1])
            ]

            ranks[pos] = NO_MERGE
            prev_pos = pos[pos > offsets[:-1][can_merge]] - 1
            inner_pos = pos[pos + 2 < offsets[1:][can_merge]]
            ranks[prev_pos] = self.ranks[
                self._find_pairs(symbols[prev_pos], symbols[prev_pos + 1])
            ]
            ranks[inner_pos] = self.ranks[
                self._find_pairs(symbols[inner_pos], symbols[inner_pos + 2])
            ]

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[pos + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active_ids = active_ids[can_merge]
            lengths = lengths[can_merge] - 1
            token_counts[active_ids] -= 1
        return token_counts

    @cached_property
    def _merges_by_parts(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each mergeable pair to its rank and merged symbol, for scalar lookups."""
        entries = zip(self.pairs.tolist(), self.ranks.tolist(), self.results.tolist())
        return {
            divmod(key, 2**32): (rank, result)
            for key, rank, result in entries
            if rank < NO_MERGE
        }

    def _merges_by_queue(self, symbols: list[int | None]) -> int:
        """Count the merges in one long pre-token using a heap. The merge order matches `_merge_in_step`."""
        symbols.append(None)
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap: list[tuple] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if merge := self._merges_by_parts.get(pair):
                rank, result = merge
                heapq.heappush(heap, (rank, left, right, pair, result))

        for neighbours in pairwise(range(len(symbols))):
            push_candidate(*neighbours)
        num_merges = 0
        while heap:
            _, left, right, pair, result = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                num_merges += 1
                symbols[left], symbols[right] = result, None
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return num_merges


@cache
def load_merge_table(model_file: str) -> MergeTable:
    """Load a BPE model. Raises unless it uses byte fallback and its only normalization is adding a leading space."""
    model = SentencePieceProcessor(model_file=model_file)
    vocab_size = model.get_piece_size()
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(i): i
        for i in range(vocab_size)
        if not any(check(i) for check in reserved_checks)
    }
    _validate_model(model, vocab)
    piece_ranks = np.unique(
        [-model.get_score(i) for i in range(vocab_size)], return_inverse=True
    )[1]

    symbol_of = (
        vocab_size
        + np.searchsorted(UTF8_LENGTH_THRESHOLDS, np.arange(NUM_CODE_POINTS), "right")
    ).astype(np.int32)
    entries = {}
    for piece, piece_id in vocab.items():
        if len(piece) == 1:
            symbol_of[ord(piece)] = piece_id
        for split in range(1, len(piece)):
            entries.setdefault(
                _pair_key(vocab[piece[split - 1]], vocab[piece[split]]), (NO_MERGE, 0)
            )
            if piece[:split] in vocab and piece[split:] in vocab:
                entries[_pair_key(vocab[piece[:split]], vocab[piece[split:]])] = (
                    piece_ranks[piece_id],
                    piece_id,
                )
    symbol_of[ord(" ")] = vocab[SPACE_MARK]
    ranks, results = (
        np.array(column, np.int32)
        for column in zip(*entries.values(), (NEVER_JOINED, 0))
    )
    tokens_per_symbol = np.append(np.ones(vocab_size, np.int64), [1, 2, 3, 4])
    return MergeTable(
        symbol_of, tokens_per_symbol, pd.Index(list(entries), np.int64), ranks, results
    )


def _validate_model(model: SentencePieceProcessor, vocab: dict[str, int]) -> None:
    probe = " Ａ  ﬁ\t"
    requirements = {
        "byte fallback": model.is_byte(model.piece_to_id("<0x00>")),
        "texts left as they are": model.normalize(probe)
        == f" {probe}".replace(" ", SPACE_MARK),
        "pieces that end before a space": not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        ),
        "a piece for each character of a piece": set("".join(vocab)) <= vocab.keys(),
        "merge ranks as scores": all(
            model.get_score(piece_id).is_integer() for piece_id in vocab.values()
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"token counts need a model with {' and '.join(unmet)}")


def _pair_key(left, right):
    return left << 32 | right


def _split_at_spaces(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Prepend a space to each non-empty text and split before each run of spaces."""
    non_empty = texts.lengths > 0
    content = np.insert(texts.values, texts.starts[non_empty], ord(" "))
    is_word_start = content == ord(" ")
    is_word_start[1:] &= (content[:-1] != ord(" ")) & (
        content[:-1] != SPACE_MARK.encode()[-1]
    )
    return Ragged.from_lengths(content, texts.lengths + non_empty).cut(is_word_start)
