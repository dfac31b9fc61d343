"""Byte-level BPE encoding and decoding using a tokenization automaton.

Token ids are stored as one binary value per document, as 4-byte little-endian integers. Training data
loaders memory-map this format, and Spark can measure, slice, concatenate and hash it without unpacking.
The automaton's size depends only on the vocabulary, so it is broadcast; no step requires a shuffle.
"""

import json
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from pitchmart.llm.bpe_automaton import Automaton, Merge, compile_merges
from pitchmart.llm.bpe_words import character_classes, find_word_starts
from pitchmart.llm.ragged import Ragged
from pitchmart.llm.tasks import make_batched_udf, sanitize_text

TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4
# Bytes that vocabulary files store unchanged. All other bytes are mapped, in order, to U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for each full text, matching the tokenizers library without added special tokens.

    Null or empty text produces no ids. A special token string in the text is encoded as that token.
    All rows are preserved, including duplicates, and an existing `output` column is overwritten.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession.sparkContext, tokenizer_file)
    encode_udf = make_batched_udf(
        docs.sparkSession, lambda texts: tokenizer.value.encode(texts), "binary"
    )
    return docs.withColumn(output, encode_udf(sanitize_text(text)))


def decode(
    df: DataFrame, tokenizer_file: str, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, including special tokens.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. All rows are preserved, including duplicates, and an existing `output` column is overwritten.
    """
    labels = load_tokenizer(tokenizer_file).labels
    decode_udf = make_batched_udf(
        df.sparkSession, lambda token_ids: decode_token_ids(labels, token_ids), "string"
    )
    return df.withColumn(output, decode_udf(coalesce(ids, lit(b""))))


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(ids) / TOKEN_ID_BYTES).cast("long")


def token_id_literal(token_id: int) -> Column:
    """Return a single token id as a binary literal."""
    return lit(token_id.to_bytes(TOKEN_ID_BYTES, "little"))


@dataclass(frozen=True)
class Tokenizer:
    """The state a task needs to encode text. `labels` maps each token id to its bytes."""

    automaton: Automaton
    labels: Ragged
    special_ids: dict[bytes, int]
    class_table: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Each distinct word in the batch is encoded only once."""
        text_bytes = Ragged.from_bytes(texts)
        words, word_indices = text_bytes.cut(
            find_word_starts(text_bytes, self.class_table, self.special_ids)
        )
        word_tokens = self._with_special_ids(words, self.automaton.encode(words))
        ids = word_tokens.take(word_indices.values)
        return (
            Ragged(ids.values.astype(TOKEN_ID_DTYPE), ids.offsets[word_indices.offsets])
            .to_bytes()
            .cast(pa.binary())
        )

    def _with_special_ids(self, words: Ragged, word_tokens: Ragged) -> Ragged:
        special_indices = pc.index_in(
            words.to_bytes(), pa.array(list(self.special_ids), pa.large_binary())
        )
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        if not is_special.any():
            return word_tokens
        starts = word_tokens.starts[is_special]
        word_tokens.values[starts] = np.array(list(self.special_ids.values()))[
            special_indices.drop_null().to_numpy()
        ]
        keep_mask = np.repeat(~is_special, word_tokens.lengths)
        keep_mask[starts] = True
        return word_tokens.where(keep_mask)


def decode_token_ids(labels: Ragged, token_ids: pa.Array) -> pa.Array:
    """Decode each packed sequence of token ids by concatenating the tokens' bytes."""
    sequences = Ragged.from_bytes(token_ids, TOKEN_ID_DTYPE)
    sequences = sequences.where(sequences.values < len(labels))
    token_bytes = labels.take(sequences.values)
    texts = Ragged(token_bytes.values, token_bytes.offsets[sequences.offsets])
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in texts], pa.string()
    )


@cache
def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Compile a byte-level BPE tokenizer from a tokenizers JSON file. Raise `ValueError` for other tokenizer types."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable_bytes)}
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    label_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    label_by_id |= {token_id: label for label, token_id in special_ids.items()}
    labels = [
        label_by_id.get(token_id, b"") for token_id in range(max(label_by_id) + 1)
    ]

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        Merge(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
    ]
    label_bytes = Ragged.from_bytes(pa.array(labels))
    return Tokenizer(
        compile_merges(labels, merges), label_bytes, special_ids, character_classes()
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


@cache
def _broadcast_tokenizer(context: SparkContext, tokenizer_file: str) -> Broadcast:
    return context.broadcast(load_tokenizer(tokenizer_file))
