"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored by character n-grams. Viterbi decoding
then assigns a language to each word, with a penalty for every language switch. The model is built from a
fixed-size count vector per language, aggregated in Spark, and is broadcast for inference.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pitchmart.llm.ragged import (
    Ragged,
    order_by_length_desc,
    lengths_to_offsets,
    concat_ranges,
)
from pitchmart.llm.script_words import (
    MAX_NGRAM_LENGTH,
    NGRAM_BITS,
    NUM_SCRIPTS,
    Alphabet,
    Words,
    alphabet,
)
from pitchmart.llm.tasks import (
    BATCH_BYTES,
    make_batched_udf,
    prepare_session,
    slice_by_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"

# Caps the model size at 256 MB. Training with more distinct labels raises an error.
MAX_LANGUAGES = 512
# Feature layout per language: n-gram bucket counts, followed by letter counts per script.
NUM_NGRAM_BUCKETS = 2**NGRAM_BITS
NUM_FEATURES = NUM_NGRAM_BUCKETS + NUM_SCRIPTS
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.01
# Interpolation weight for the mean n-gram probability across all languages, and the probability floor.
SMOOTHING, LEAST_PROBABILITY = 0.001, 1e-9
# Scores are log-likelihoods relative to a word's best language. A single outlier word cannot outweigh the
# switch penalty, but a word in a script the language does not use always does.
LOWEST_WORD_SCORE = -6.0
WRONG_SCRIPT_SCORE = -1000.0
SWITCH_PENALTY = 12.0


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `weights` and a `scripts` mask, with one row per entry in `languages` (most frequent first)."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a score matrix with one row per language and one column per distinct word."""
        candidate_mask = self.scripts[:, words.scripts]
        scores = np.zeros(candidate_mask.shape, np.float32)
        for language in np.flatnonzero(candidate_mask.any(axis=1)):
            position_scores = sum(
                self.weights[language].take(ngrams.values) for ngrams in words.ngrams
            )
            scores[language] = (
                np.add.reduceat(position_scores, words.ngrams[0].starts)
                / MAX_NGRAM_LENGTH
            )
        best_scores = scores.max(axis=0, where=candidate_mask, initial=-np.inf)
        return np.where(
            candidate_mask,
            np.maximum(scores - best_scores, LOWEST_WORD_SCORE),
            np.float32(WRONG_SCRIPT_SCORE),
        )


def fit_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    documents_per_language: int = 20_000,
) -> LanguageModel:
    """Fit a language model on the rows with a non-null label and text.

    Languages with more than `documents_per_language` rows are downsampled to about that many by text hash.
    If there are no usable rows, the model predicts `und` for every text.
    """
    prepare_session(labelled_df.sparkSession)
    train_df = labelled_df.select(
        col(label).cast("string").alias("lang"), col(text).alias("text")
    ).dropna()
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    model_alphabet = alphabet()
    if not doc_counts:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((1, NUM_NGRAM_BUCKETS), np.float32),
            np.zeros((1, NUM_SCRIPTS), bool),
            model_alphabet,
        )

    language_index = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    in_sample = (
        pmod(xxhash64("text"), get(lit(list(doc_counts.values())), language_index))
        < documents_per_language
    )
    sample_df = train_df.where(in_sample).select(
        language_index.alias("language"), sanitize_text("text").alias("text")
    )
    partial_counts = sample_df.mapInArrow(
        lambda batches: _count_features(batches, model_alphabet),
        "feature long, count double",
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(doc_counts), NUM_FEATURES), np.float32)
    counts.flat[totals["feature"].to_numpy()] = totals["count"].to_numpy()

    ngram_probs, script_shares = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [NUM_NGRAM_BUCKETS])
    )
    weights = np.log(
        (1 - SMOOTHING) * ngram_probs
        + SMOOTHING * ngram_probs.mean(axis=0)
        + LEAST_PROBABILITY
    )
    return LanguageModel(
        list(doc_counts), weights, script_shares >= MIN_SCRIPT_SHARE, model_alphabet
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` columns, computed from each row's full text only. Does not shuffle.

    A span covers its first through last word, in code-point offsets with an exclusive end. A language's score is
    the fraction of letters attributed to it, weighted by each span's confidence, and `lang_pred` is the
    highest-scoring language. Null texts and texts without letters yield `und` with score 0. Words in a script
    unknown to the model count toward no language, and ties go to the more frequent language. All rows are
    preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    predictions_df = _add_predictions(
        docs.drop("lang_pred", "score", "lang_spans"), model, text, switch_penalty
    )
    return predictions_df.select("doc.*", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.2
) -> DataFrame:
    """Keep the rows whose top language scores at least `min_score`. Preserves the input columns.

    The default threshold accepts any mix of up to five languages. Texts without letters are always dropped.
    A model with no trained languages cannot score the remaining rows, so it keeps them all.
    """
    if not model.scripts.any():
        return docs.where(col(text).rlike(r"\p{L}"))
    predictions_df = _add_predictions(docs, model, text, SWITCH_PENALTY)
    is_accepted = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return predictions_df.where(is_accepted).select("doc.*")


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the texts delimited by word `offsets`, returning each span's first word index and language.

    The forward pass is vectorized across texts. A path only switches language when its score trails the best
    by more than `penalty`, so backtracking proceeds span by span rather than word by word.
    """
    lengths, num_words = np.diff(offsets), offsets[-1]
    order, active_counts = order_by_length_desc(lengths)
    step_starts = lengths_to_offsets(active_counts)
    positions = step_starts[concat_ranges(0, lengths)] + np.repeat(
        np.argsort(order), lengths
    )
    path_scores = np.empty_like(scores, order="C")
    path_scores[:, positions] = scores
    for prev_start, start, count in zip(
        step_starts.tolist(), step_starts[1:].tolist(), active_counts[1:].tolist()
    ):
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    path_scores = path_scores.take(positions, axis=1)

    switch_points = np.append(
        -1, np.flatnonzero(path_scores - path_scores.max(axis=0) < -penalty)
    )
    language_at_start = np.full(num_words, -1)
    text_starts, ends = offsets[:-1], offsets[1:]
    while (is_active := ends > text_starts).any():
        text_starts = text_starts[is_active]
        ends = ends[is_active]
        languages = path_scores[:, ends - 1].argmax(axis=0)
        last_switch = switch_points[
            np.searchsorted(switch_points, languages * num_words + ends - 1) - 1
        ]
        ends = np.maximum(last_switch + 1 - languages * num_words, text_starts)
        language_at_start[ends] = languages
    span_starts = np.flatnonzero(language_at_start >= 0)
    return span_starts, language_at_start[span_starts]


def _add_predictions(
    docs: DataFrame, model: LanguageModel, text: str, penalty: float
) -> DataFrame:
    """Return each input row as a `doc` struct, with its prediction in a `found` struct."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Each batch holds a score per word and language, so use smaller batches for models with many languages.
    batch_bytes = min(BATCH_BYTES, 8 * BATCH_BYTES // len(model.languages))
    predict_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: _predict_batch(texts, broadcast_model.value, penalty),
        RESULT_SCHEMA,
        batch_bytes,
    )
    return docs.select(
        struct("*").alias("doc"), predict_udf(sanitize_text(text)).alias("found")
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], model_alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_FEATURES))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = model_alphabet.split(Ragged.from_bytes(texts))
                word_counts = np.bincount(words.spelling.values)
                for ngrams in words.ngrams:
                    counts[language][:NUM_NGRAM_BUCKETS] += np.bincount(
                        ngrams.values,
                        np.repeat(word_counts, ngrams.lengths),
                        NUM_NGRAM_BUCKETS,
                    )
                counts[language][NUM_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, word_counts * words.letters, NUM_SCRIPTS
                )
    for language, feature_counts in counts.items():
        nonzero_indices = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "feature": language * NUM_FEATURES + nonzero_indices,
                "count": feature_counts[nonzero_indices],
            }
        )


def _predict_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    text_bytes = Ragged.from_bytes(texts)
    words = model.alphabet.split(text_bytes)
    word_ids = words.spelling.values
    scores = model.word_scores(words).take(word_ids, axis=1)
    span_starts, span_languages = viterbi_decode(
        scores, words.spelling.offsets, penalty
    )
    spans = Ragged(word_ids, np.append(span_starts, len(word_ids)))
    spans_by_text = Ragged(
        span_languages, np.searchsorted(span_starts, words.spelling.offsets)
    )

    log_likelihoods = np.add.reduceat(scores, span_starts, axis=1, dtype=np.float64)
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    known_letter_counts = spans.sums(
        (words.letters * model.scripts.any(axis=0)[words.scripts])[word_ids]
    )
    weighted_counts = likelihoods / likelihoods.sum(axis=0) * known_letter_counts
    weighted_counts = np.array(
        [
            np.bincount(spans_by_text.owners(), span_counts, len(text_bytes))
            for span_counts in weighted_counts
        ]
    )
    letter_counts = words.spelling.sums(words.letters[word_ids])

    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = labels.take(
        np.where(
            letter_counts > 0, weighted_counts.argmax(axis=0), len(model.languages)
        )
    )
    span_bounds = _to_code_point_offsets(
        text_bytes,
        spans_by_text.owners(),
        words.starts[span_starts],
        words.ends[spans.offsets[1:] - 1],
    )
    span_structs = pa.StructArray.from_arrays(
        [labels.take(span_languages), *span_bounds], ["lang", "start", "end"]
    )
    score = np.minimum(weighted_counts.max(axis=0) / np.maximum(letter_counts, 1), 1)
    fields = [
        predictions,
        score,
        pa.ListArray.from_arrays(spans_by_text.offsets, span_structs),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_spans"])


def _to_code_point_offsets(
    text_bytes: Ragged, text_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert batch-level byte offsets to code-point offsets relative to the start of each text."""
    continuation_positions = np.flatnonzero((text_bytes.values & 0xC0) == 0x80)
    text_starts = text_bytes.starts[text_indices] - np.searchsorted(
        continuation_positions, text_bytes.starts[text_indices]
    )
    return [
        offsets - np.searchsorted(continuation_positions, offsets) - text_starts
        for offsets in byte_offsets
    ]
