"""Split batches of text into words and extract script and character n-gram features for language identification."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchmart.llm.ragged import (
    NUM_CODE_POINTS,
    GOLDEN_RATIO,
    Ragged,
    classify_bytes,
    to_code_points,
)

# Inclusive code point ranges of each script's Unicode blocks. All other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
NOT_IN_WORDS = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1

MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 17


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch. `spelling` holds each text's word IDs, and `starts` and `ends` the
    byte offsets of each occurrence. The other fields are per distinct word; `ngrams` has one entry per n-gram length.
    """

    spelling: Ragged
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    ngrams: list[Ragged]


class Alphabet(NamedTuple):
    """Lookup tables by code point: the script of each word character, and whether it is a letter (not a mark)."""

    script_of: np.ndarray
    is_letter: np.ndarray

    def split(self, texts: Ragged) -> Words:
        """Split texts into lowercase words, where a word is a run of letters and marks in a single script."""
        scripts = classify_bytes(texts.values, self.script_of)
        is_boundary = np.append(scripts != np.roll(scripts, 1), True)
        is_boundary[texts.offsets] = True
        runs = Ragged(texts.values, np.flatnonzero(is_boundary))
        word_run_indices = np.flatnonzero(scripts[runs.starts] != NOT_IN_WORDS)
        starts = runs.offsets[word_run_indices]
        ends = runs.offsets[word_run_indices + 1]
        vocabulary, word_ids = Ragged.from_bytes(
            runs.to_bytes().take(word_run_indices)
        ).distinct()

        words = to_code_points(
            Ragged.from_bytes(pc.utf8_lower(vocabulary.to_bytes(pa.large_string())))
        )
        encoded_texts = Ragged(word_ids, np.searchsorted(starts, texts.offsets))
        letter_counts = words.sums(self.is_letter[words.values])
        return Words(
            encoded_texts,
            starts,
            ends,
            self.script_of[words.values[words.starts]],
            letter_counts,
            _hash_ngrams(words),
        )


@cache
def alphabet() -> Alphabet:
    """Build the lookup tables from the running interpreter's Unicode database."""
    category_codes = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(NUM_CODE_POINTS)
    )
    categories = np.frombuffer(category_codes.encode(), "S1")
    script_ids = np.full(NUM_CODE_POINTS, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    script_ids[~np.isin(categories, [b"L", b"M"])] = NOT_IN_WORDS
    return Alphabet(script_ids, categories == b"L")


def _hash_ngrams(words: Ragged) -> list[Ragged]:
    """Hash the n-gram at every position of each word, for each n-gram length. Words are zero-padded on both sides."""
    padded_words = Ragged.from_lengths(
        np.insert(words.values, words.starts, 0), words.lengths + 1
    )
    code_points = np.append(
        padded_words.values, np.zeros(MAX_NGRAM_LENGTH, np.int32)
    ).astype(np.uint64)
    hashes = np.zeros(len(padded_words.values), np.uint64)
    in_word = np.ones(len(hashes), bool)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_code_points = code_points[offset : offset + len(hashes)]
        hashes = (hashes + next_code_points * in_word + 1) * GOLDEN_RATIO
        ngrams.append(
            Ragged((hashes >> (64 - NGRAM_BITS)).view(np.int64), padded_words.offsets)
        )
        if offset:
            in_word &= next_code_points > 0
    return ngrams
