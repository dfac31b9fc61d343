import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pitchmart.llm import bpe
from pitchmart.llm.bpe_automaton import Merge, compile_merges
from pitchmart.llm.corpus import BYTE_BPE_FILE, get_tokenizer_path
from pitchmart.llm.ragged import Ragged
from tests.llm.samples import documents, collect_by_doc_id, make_edge_case_texts
from tests.support import get_executed_plan, collect_tuples

TOKENIZER_PATH = get_tokenizer_path(BYTE_BPE_FILE)


def test_encode_matches_reference_tokenizer_and_round_trips(spark):
    texts = make_edge_case_texts(3000)
    encoded_df = bpe.encode(documents(spark, texts), TOKENIZER_PATH)
    expected = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in collect_by_doc_id(encoded_df, "token_ids")
    ] == [e.ids for e in expected]
    assert collect_by_doc_id(bpe.decode(encoded_df, TOKENIZER_PATH), "text") == [
        text or "" for text in texts
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_splitting_matches_reference_tokenizer_across_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [
        f"a{character}1{character}!{character} x" for character in map(chr, code_points)
    ]
    expected = Tokenizer.from_file(TOKENIZER_PATH).encode_batch_fast(
        texts, add_special_tokens=False
    )
    actual = Ragged.from_bytes(
        bpe.load_tokenizer(TOKENIZER_PATH).encode(pa.array(texts)), "<u4"
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = list(b"ab")
    while len(merges) < 15:
        left, right = rng.choices(mergeable_ids, k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            mergeable_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges_sequentially(word):
        text = word.decode()
        for left, right, merged in merges:
            text = text.replace(chr(left) + chr(right), chr(merged))
        return [ord(token) for token in text]

    words = [
        bytes(word)
        for length in range(10)
        for word in itertools.product(b"ab", repeat=length)
    ]
    actual = compile_merges(vocab, merges).encode(Ragged.from_bytes(pa.array(words)))
    assert [tokens.tolist() for tokens in actual] == [
        apply_merges_sequentially(word) for word in words
    ]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark):
    rng = random.Random(3)
    id_lists = [
        [],
        [50256],
        [10**6, 64],
        *(rng.choices(range(400), k=8) for _ in range(200)),
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(id_lists)
    ] + [(len(id_lists), None)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"), TOKENIZER_PATH
    )
    assert collect_by_doc_id(decoded_df, "text") == [
        *Tokenizer.from_file(TOKENIZER_PATH).decode_batch(
            id_lists, skip_special_tokens=False
        ),
        "",
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = documents(spark, ["a", "a"], [None, None]).withColumn(
        "token_ids", lit("old")
    )
    assert (
        collect_tuples(bpe.encode(docs_df, TOKENIZER_PATH))
        == [(None, "a", bytes([64, 0, 0, 0]))] * 2
    )
    assert (
        collect_tuples(
            bpe.decode(bpe.encode(docs_df.limit(0), TOKENIZER_PATH), TOKENIZER_PATH)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
