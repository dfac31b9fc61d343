r"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes independently.

Word boundaries are derived from the character classes of adjacent bytes and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pitchmart.llm.ragged import NUM_CODE_POINTS, Ragged, classify_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Start and size of the UTF-16 surrogate range.
FIRST_SURROGATE, SURROGATES = 0xD800, 0x800


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using the tokenizers library's Unicode version."""
    classes = np.full(NUM_CODE_POINTS, OTHER, np.uint8)
    matchers = {
        class_id: Split(Regex(pattern), "removed", invert=True)
        for class_id, pattern in CLASS_PATTERNS.items()
    }
    for block_start in set(range(0, NUM_CODE_POINTS, SURROGATES)) - {FIRST_SURROGATE}:
        characters = "".join(map(chr, range(block_start, block_start + SURROGATES)))
        for class_id, matcher in matchers.items():
            for _, (start, stop) in matcher.pre_tokenize_str(characters):
                classes[block_start + start : block_start + stop] = class_id
    return classes


def find_word_starts(
    texts: Ragged, class_table: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return a mask of the bytes that start a word. A special token is a single word and acts as a text boundary."""
    content = texts.values
    special_spans = _find_special_tokens(texts, special_tokens)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[[offset for span in special_spans for offset in span]] = True

    classes = classify_bytes(content, class_table)
    is_space = classes == SPACE
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (content[:-1] != ord(" "))

    # Split the last whitespace character before a word from the rest of the whitespace run.
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    while (is_continuation_byte := (content[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero((content == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[content[matches + distance] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    for start, stop in special_spans:
        is_word_start[start + 1 : stop] = False
    return is_word_start[:-1]


def _find_special_tokens(
    texts: Ragged, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    content = texts.values.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for bounds in pairwise(texts.offsets.tolist())
        for match in pattern.finditer(content, *bounds)
    ]
