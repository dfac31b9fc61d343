"""Compile BPE merges into a deterministic finite automaton (DFA) whose arcs are labelled with tokens.

The automaton accepts exactly the token sequences that BPE can produce, so every word corresponds to a unique
path. Encoding finds that path, and decoding emits its labels. The construction follows Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from pitchmart.llm.paged_table import PagedTable, PagedTableBuilder
from pitchmart.llm.ragged import Ragged, order_by_length_desc

# Sentinel that precedes the first token of a word. As an index, it selects the last entry of `Automaton.target`.
WORD_START = -1
# Vectorizing across words is only worthwhile while at least this many remain.
MIN_VECTORIZED_WORDS = 8
# LRU cache size per lookup table when a word is encoded without vectorization.
MAX_CACHE_ENTRIES = 2**16


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class Automaton:
    """Lookup tables for encoding words, built by `compile_merges`.

    `arcs[state, column[token]]` indicates whether a state has an arc for a token, and all arcs for a token lead
    to `target[token]`. `reader` is the Aho-Corasick transition table over bytes. `longest` maps each of its nodes
    to the longest token ending there, and `shorter` maps a token to the longest token that is its proper suffix.
    """

    arcs: PagedTable
    column: np.ndarray
    target: np.ndarray
    reader: PagedTable
    longest: np.ndarray
    shorter: np.ndarray
    label_length: np.ndarray

    def encode(self, words: Ragged) -> Ragged:
        """Tokenize each word in time linear in its length.

        Each prefix of a word has a unique path. Its last arc is the only token that ends at that position and has
        an arc from the state reached just before the token. The word's path is then recovered by backtracking.
        """
        offsets = words.offsets + np.arange(len(words) + 1)
        last_arc = np.full(offsets[-1], WORD_START, np.int32)
        order, active_counts = order_by_length_desc(words.lengths)
        active_counts = active_counts[active_counts >= MIN_VECTORIZED_WORDS]
        byte_starts = words.starts[order]
        first_positions = offsets[order] + 1
        nodes = np.zeros(len(words), np.int32)
        for step, count in enumerate(active_counts.tolist()):
            nodes[:count] = self.reader.get(
                nodes[:count], words.values[byte_starts[:count] + step]
            )
            self._extend_paths(
                last_arc,
                first_positions[:count] + step,
                self.longest.take(nodes[:count]),
            )
        for i, node in zip(order[words.lengths[order] > len(active_counts)], nodes):
            self._finish_path(
                last_arc,
                int(offsets[i]) + 1 + len(active_counts),
                int(node),
                words[i][len(active_counts) :],
            )
        return Ragged(last_arc, offsets).where(
            self._trace_back(last_arc, offsets[1:] - 1)
        )

    def _trace_back(self, last_arc: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Backtrack from `ends` and return a mask of the positions on those paths."""
        on_path = np.zeros(len(last_arc), bool)
        while len(ends := ends[last_arc[ends] != WORD_START]) >= MIN_VECTORIZED_WORDS:
            on_path[ends] = True
            ends -= self.label_length[last_arc[ends]]
        on_path_view, tokens, label_length = map(
            memoryview, (on_path, last_arc, self.label_length)
        )
        for end in ends.tolist():
            while tokens[end] != WORD_START:
                on_path_view[end] = True
                end -= label_length[tokens[end]]
        return on_path

    def _may_end_with(
        self, last_arc: np.ndarray, positions: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        states = self.target.take(last_arc[positions - self.label_length.take(tokens)])
        return self.arcs.get(states, self.column.take(tokens))

    def _extend_paths(
        self, last_arc: np.ndarray, positions: np.ndarray, tokens: np.ndarray
    ) -> None:
        while len(positions):
            last_arc[positions] = tokens
            rejected = np.flatnonzero(~self._may_end_with(last_arc, positions, tokens))
            positions = positions[rejected]
            tokens = self.shorter.take(tokens[rejected])

    def _finish_path(
        self,
        last_arc: np.ndarray,
        first_position: int,
        node: int,
        remaining_bytes: np.ndarray,
    ) -> None:
        """Encode the remainder of one long word using Python integers, since NumPy is slow on scalars."""
        tables = (
            last_arc,
            self.longest,
            self.shorter,
            self.label_length,
            self.target,
            self.column,
        )
        tokens, longest, shorter, label_length, target, column = map(memoryview, tables)
        next_node = lru_cache(MAX_CACHE_ENTRIES)(
            lambda *key: int(self.reader.get(*key))
        )
        has_arc = lru_cache(MAX_CACHE_ENTRIES)(self.arcs.get)
        for position, byte in enumerate(remaining_bytes.tobytes(), first_position):
            node = next_node(node, byte)
            token = longest[node]
            while not has_arc(
                target[tokens[position - label_length[token]]], column[token]
            ):
                token = shorter[token]
            tokens[position] = token


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> Automaton:
    """Build the automaton from merges in priority order. `labels` holds the bytes of each token.

    Construction starts from a single state with a self-loop for every byte. Each merge adds an arc for the merged
    token wherever its left and right tokens can be read consecutively, and redirects the left token to a copy of
    its target state that has no arc for the right token.
    """
    token_by_label = {
        label: token for token, label in enumerate(labels) if len(label) == 1
    }
    _validate_merges(set(token_by_label.values()), merges)
    column, blocked_counts = _assign_columns(len(labels), merges)
    arcs = PagedTableBuilder(len(merges) + 1, len(labels), np.True_, page_bits=9)
    target = [0] * (len(labels) + 1)
    for new_state, ((left, right, merged), num_blocked) in enumerate(
        zip(merges, blocked_counts), 1
    ):
        if (
            labels[left] in token_by_label
            and labels[right] in token_by_label
            and arcs.get(target[left], column[right])
        ):
            token_by_label[labels[merged]] = merged
            target[merged] = target[right]
            arcs.copy_row(target[left], new_state)
            arcs.fill(new_state, column[right], column[right] + num_blocked, False)
            target[left] = new_state

    reachable_states, renumbered_targets = np.unique(target, return_inverse=True)
    return Automaton(
        arcs.build(reachable_states),
        np.array(column, np.int32),
        renumbered_targets.astype(np.int32),
        *_compile_aho_corasick(token_by_label, len(labels)),
        np.array([len(label) for label in labels], np.int32),
    )


def _validate_merges(known_tokens: set[int], merges: Sequence[Merge]) -> None:
    if len(known_tokens) != 256:
        raise ValueError("the vocabulary needs a token for each of the 256 bytes")
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"token {merged} is not made by exactly one merge of earlier tokens"
            )
        known_tokens.add(merged)


def _assign_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns each merge blocks, starting at its right token.

    A state with no arc for a token never gains one for its descendants, which later merges form by appending to it.
    Descendants are placed directly after the token, latest first, so a merge can block them as one contiguous range.
    """
    subtree_size = [1] * vocab_size
    column = [0] * vocab_size
    blocked_counts = []
    for left, right, merged in reversed(merges):
        column[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        blocked_counts.append(subtree_size[right])
    next_column = 0
    for root in sorted(set(range(vocab_size)) - {merge.merged for merge in merges}):
        column[root], next_column = next_column, next_column + subtree_size[root]
    for left, _, merged in merges:
        column[merged] += column[left]
    return column, blocked_counts[::-1]


def _compile_aho_corasick(
    token_by_label: Mapping[bytes, int], vocab_size: int
) -> tuple[PagedTable, np.ndarray, np.ndarray]:
    """Build the Aho-Corasick tables that enumerate the tokens ending at each byte, longest first."""
    prefixes = {
        label[:end] for label in token_by_label for end in range(len(label) + 1)
    }
    node_ids = {
        prefix: node
        for node, prefix in enumerate(
            sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        )
    }
    children = defaultdict(list)
    for prefix, node in node_ids.items():
        if prefix:
            children[prefix[:-1]].append((prefix[-1], node))

    transitions = PagedTableBuilder(len(node_ids), 256, np.int32(0), page_bits=4)
    failure_links = [0] * len(node_ids)
    longest = np.zeros(len(node_ids), np.int32)
    shorter = np.zeros(vocab_size, np.int32)
    for prefix, node in node_ids.items():
        transitions.copy_row(failure_links[node], node)
        longest[node] = token_by_label.get(prefix, longest[failure_links[node]])
        if prefix in token_by_label:
            shorter[token_by_label[prefix]] = longest[failure_links[node]]
        for byte, child in children[prefix]:
            failure_links[child] = transitions.get(node, byte)
            transitions.fill(node, byte, byte + 1, child)
    return transitions.build(), longest, shorter
