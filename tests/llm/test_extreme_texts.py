"""Test the queries across the Unicode range and on very long unbroken texts. Texts and credentials are synthetic."""

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchmart.llm import queries
from pitchmart.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, get_tokenizer_path
from tests.llm.test_jaccard_join import get_shingles
from tests.llm.test_secret_scan import whole_matches

CHARACTERS_PER_TEXT = 64


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point < 0x32400 or code_point % 101 == 0
    ]
    fragments = [
        f"{character}'s"
        for character in characters
        if unicodedata.category(character) != "Cs"
    ]
    starts = range(0, len(fragments), CHARACTERS_PER_TEXT)
    return [
        *("".join(fragments[start : start + CHARACTERS_PER_TEXT]) for start in starts),
        *(
            "".join(fragments[start : start + CHARACTERS_PER_TEXT])[::3]
            for start in starts
        ),
        "a" * 500_000,
        " " * 500_000,
        "\n" * 500_000 + "token=made-up",
        "é token=made-up\n" * 30_000,
        "".join(rng.choices("漢字仮名😀", k=200_000)),
        "x://" * 100_000 + " secret=made-up",
    ]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory, texts):
    input_dir = tmp_path_factory.mktemp("extreme")
    ids = [-(2**63), *range(-5, len(texts) - 7), 2**63 - 1]
    languages = [("en", "fr", None)[i % 3] for i in range(len(texts))]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": languages}),
        input_dir / "documents.parquet",
    )
    return lambda query: sorted(query(spark, str(input_dir)).collect())


def test_token_counts(rows_of, texts):
    expected = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_BPE_FILE)
    ).encode(texts)
    assert [row.n_tokens for row in rows_of(queries.token_counts)] == list(
        map(len, expected)
    )


def test_bpe_round_trip(rows_of, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    for row, encoding in zip(rows_of(queries.bpe_round_trip), encodings, strict=True):
        payloads = (
            np.array(encoding.ids, "<u4"),
            tokenizer.decode(encoding.ids, skip_special_tokens=False).encode(),
        )
        assert row[2:] == tuple(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )


def test_near_duplicates(rows_of, texts):
    assert [row.n_shingles for row in rows_of(queries.near_duplicates)] == [
        len(get_shingles(text, 4)) for text in texts
    ]


def test_language_is_undetermined_only_for_texts_without_letters(rows_of, texts):
    undetermined = [
        row.lang_pred == "und" for row in rows_of(queries.document_languages)
    ]
    assert undetermined == [not any(map(str.isalpha, text)) for text in texts]


def test_secret_findings(rows_of, texts):
    serialized_spans = (
        ",".join(":".join(map(str, span)) for span in whole_matches(text))
        for text in texts
    )
    expected = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in serialized_spans
    ]
    assert [row.base_sha256 for row in rows_of(queries.secret_findings)] == expected
