"""Tests for the corpus pipeline. All documents, including the credential in one of them, are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pitchmart.llm import bpe
from pitchmart.llm.corpus import BYTE_BPE_FILE, get_tokenizer_path
from pitchmart.storage.scratch import spill
from tests.llm.test_language_id import generate_text
from tests.support import collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FIRST = generate_text("aa", 120, seed=1)
SECOND = generate_text("bb", 120, seed=2)
THIRD = generate_text("aa", 50, seed=3)
ROWS = [
    (1, FIRST, "aa", "s", len(FIRST)),
    (2, FIRST, "aa", None, None),
    (2, FIRST, "aa", None, None),
    (3, SECOND, "bb", "s", len(SECOND)),
    (4, f"{SECOND} ung", None, "s", 0),
    (5, f"{THIRD} password=not-real", "aa", "s", 0),
    (6, None, "aa", "s", None),
    (7, "", None, "s", 0),
    (8, "12 34", "bb", "s", 5),
    (9, "漢字", None, "s", 2),
    (None, generate_text("bb", 30_000, seed=4), None, None, None),
]


def test_stages_produce_expected_rows_and_preserve_colliding_columns(spark):
    extra_columns = (
        "score",
        "lang_pred",
        "kept",
        "component_id",
        "secrets",
        "doc",
        "token_ids",
        "start",
    )
    docs_df = spark.createDataFrame(ROWS, SCHEMA).withColumns(
        {name: lit(name) for name in extra_columns}
    )
    expected_ids_by_stage = [
        [0, 1, 2, 2, 3, 4, 5],
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3, 5],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        input_df, docs_df = docs_df, spill(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes and set(
            collect_tuples(docs_df.select(*extra_columns))
        ) == {extra_columns}
        assert sorted(row.doc_id or 0 for row in docs_df.collect()) == expected_ids

    redacted_text = f"{THIRD} password=[REDACTED]"
    assert collect_tuples(docs_df.where("doc_id = 5").select("text", "n_chars")) == [
        (redacted_text, len(redacted_text))
    ]
    chunks = bpe.decode(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, ""),
        get_tokenizer_path(BYTE_BPE_FILE),
    ).collect()
    # Each document ends with token ID 0, which decodes to an exclamation mark in this vocabulary.
    decoded_by_doc_id = {chunk.doc_id: chunk.text for chunk in chunks if chunk.doc_id}
    assert decoded_by_doc_id == {
        2: f"{FIRST}!",
        3: f"{SECOND}!",
        5: f"{redacted_text}!",
    }
    long_doc_chunks = [chunk for chunk in chunks if chunk.doc_id is None]
    assert (
        sum(chunk.length for chunk in long_doc_chunks)
        == long_doc_chunks[0].doc_tokens
        > 30_000
    )


@pytest.mark.parametrize(("rows", "packed"), [([], []), (ROWS[:-1], [2, 3, 5])])
def test_pipeline_end_to_end(spark, data_dir, rows, packed):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        sorted(chunk.doc_id for chunk in corpus_pipeline.run(spark, data_dir).collect())
        == packed
    )
