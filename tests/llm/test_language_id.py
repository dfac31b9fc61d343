import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pitchmart.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from pitchmart.llm.ragged import lengths_to_offsets
from tests.llm.samples import documents, collect_by_doc_id
from tests.support import collect_multiset, collect_tuples

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": "ka ri mo tu ne la".split(),
    "bb": "sch ung ßt öl en ä".split(),
    "cc": "да не по ст ов".split(),
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 40, seed), language)
        for seed, language in enumerate(["aa", "aa", "bb", "cc"] * 30)
    ]
    rows += [(None, "dd"), ("unlabelled", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"),
        documents_per_language=25,
    )


def test_viterbi_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(0, 7, 80))
    scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    starts, languages = viterbi_decode(scores, offsets, 3.0)
    labels = np.repeat(languages, np.diff(starts, append=offsets[-1]))

    def score_path(path, start):
        num_switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(
                scores[language, word_index]
                for word_index, language in enumerate(path, start)
            )
            - 3 * num_switches
        )

    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(path, start)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_segments_multilingual_text_into_language_spans(spark, model):
    segments = [
        ("bb", generate_text("bb", 12).upper()),
        ("cc", "да"),
        ("aa", generate_text("aa", 30) + " ung " + generate_text("aa", 9)),
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments) + "!"
    row = sorted(
        identify_languages(
            documents(spark, ["ä first", text]).coalesce(1), model
        ).collect()
    )[1]
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "aa" and 0.6 < row.score < 0.9


def test_long_texts_are_not_truncated(spark, model):
    docs_df = documents(
        spark, [f"{generate_text('aa', 30_000)} {generate_text('bb', 60_000)}"]
    )
    assert collect_by_doc_id(identify_languages(docs_df, model), "lang_pred") == ["bb"]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    docs_df = documents(spark, [None, "", "12 + 3 ́", "漢字", "по"])
    expected = [("und", 0.0), ("und", 0.0), ("und", 0.0), ("aa", 0.0), ("cc", 1.0)]
    assert [
        (row.lang_pred, row.score)
        for row in sorted(identify_languages(docs_df, model).collect())
    ] == expected
    assert collect_tuples(filter_by_language_score(docs_df, model)) == [(4, "по")]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, ["word", "123"])
    empty_model = fit_language_model(docs_df.withColumn("lang", lit(None)))
    assert collect_by_doc_id(identify_languages(docs_df, empty_model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_tuples(filter_by_language_score(docs_df, empty_model)) == [
        (0, "word")
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, model):
    docs_df = documents(spark, ["по", "по"], [None, None]).withColumns(
        {"score": lit("old"), "found": lit("mine")}
    )
    assert collect_multiset(
        identify_languages(docs_df, model).select("found", "score")
    ) == {("mine", 1.0): 2}
    assert collect_multiset(
        filter_by_language_score(docs_df, model)
    ) == collect_multiset(docs_df)
    assert collect_tuples(identify_languages(docs_df.limit(0), model)) == []
