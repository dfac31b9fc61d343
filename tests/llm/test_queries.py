"""Validate each query on the sample tables against tokenizer libraries, plain Python, SQL or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchmart.llm import queries
from pitchmart.llm.corpus import BYTE_BPE_FILE, PIECE_BPE_FILE, get_tokenizer_path
from pitchmart.llm.shingles import SimilarityConfig
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_secret_scan import whole_matches
from tests.llm.test_warc import digest
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def docs(medium_sample):
    return pq.read_table(f"{medium_sample}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(docs):
    return docs["text"].fill_null("").to_pylist()


@pytest.fixture(scope="module")
def token_ids(texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array(encoding.ids, "<u4") for encoding in encodings]


@pytest.fixture(scope="module")
def pages(medium_sample):
    return (
        pq.read_table(f"{medium_sample}/pages.parquet")
        .sort_by("page_id")["html"]
        .fill_null("")
        .to_pylist()
    )


@pytest.fixture
def rows_of(spark, medium_sample):
    return lambda query: sorted(query(spark, medium_sample).collect())


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_packed_pieces(rows_of, docs, token_ids):
    chunks = rows_of(queries.packed_pieces)
    docs_with_eos = zip(
        docs["doc_id"].to_pylist(), (np.append(ids, np.uint32(0)) for ids in token_ids)
    )
    assert [chunk[:5] for chunk in chunks] == [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 1024)
    ]
    sequence_lengths = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_page_main_texts(rows_of, pages):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    assert [row[2:] for row in rows_of(queries.page_main_texts)] == [
        (text, len(text)) for text in map(extract_article, pages)
    ]


def test_token_counts(rows_of, texts):
    counts = map(
        len,
        SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE)).encode(
            texts
        ),
    )
    expected = [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
    assert [row[1:] for row in rows_of(queries.token_counts)] == expected


def test_near_duplicates(rows_of, docs, texts):
    ids = docs["doc_id"].to_pylist()
    components, _ = brute_force_jaccard_join(texts, SimilarityConfig(4, 0.85))
    assert rows_of(queries.near_duplicates) == [
        (ids[index], size, ids[root]) for index, size, root in components
    ]


def test_warc_round_trip(rows_of, pages):
    expected = [(len(page.encode()), digest(page)) for page in pages]
    assert [row[1:3] for row in rows_of(queries.warc_round_trip)] == expected


def test_secret_findings(rows_of, texts):
    for row, spans in zip(
        rows_of(queries.secret_findings), map(whole_matches, texts), strict=True
    ):
        serialized = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized).encode()) and set(
            serialized
        ) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )


def test_document_languages(rows_of, docs):
    rows = rows_of(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, docs["lang"].to_pylist())
                if row.held_out
            ]
        )
        > 0.97
    )


def test_exact_duplicates(spark, medium_sample, docs):
    expected = (
        duckdb.connect().register("documents", docs).sql(queries.EXACT_DUPLICATES_SQL)
    )
    actual_df = queries.exact_duplicates(spark, medium_sample)
    assert (actual_df.columns, sorted(collect_tuples(actual_df))) == (
        expected.columns,
        sorted(expected.fetchall()),
    )


def test_bpe_round_trip(rows_of, texts, token_ids):
    expected = [
        (len(ids), sha256(ids), sha256(text.encode()))
        for text, ids in zip(texts, token_ids)
    ]
    assert [row[1:] for row in rows_of(queries.bpe_round_trip)] == expected
