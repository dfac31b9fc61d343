"""Main text extraction from web pages using maximum subsequence segmentation.

Words get positive scores and tags negative scores, and a single pass finds the contiguous region with the highest
sum (Pasternack and Roth, WWW 2009). Weights are estimated from how often a token occurs inside the article on
labelled pages: first by token kind, then refined by its element path in templates shared by the labelled pages.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from pitchmart.llm.html_tokens import BLOCK_TAGS, Token, extract_block_texts, tokenize
from pitchmart.llm.tasks import make_batched_udf, prepare_session, sanitize_text

# Penalty for a tag that never occurs inside an article, relative to a score of 1 for a word that always does.
MAX_TAG_PENALTY = 3.25
MIN_WEIGHT = 1e-6
# Block tags that structure body text. The prior gives them a low penalty.
TEXT_BLOCK_TAGS = frozenset(
    "blockquote br dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre td th tr ul".split()
)
# Pseudo-count given to the coarser estimate when smoothing a finer one.
PRIOR_STRENGTH = 2
# Keep only this many of the most frequent features to bound the broadcast size.
MAX_FEATURES = 200_000


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total token counts keyed by (kind, path). A `None` path aggregates over all paths."""

    counts: dict[tuple[str, int | None], tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: str, path: int) -> float:
        """Return the score for a feature: between 0 and 1 per word, or negative for a tag."""
        probability = _prior_probability(kind)
        for feature in ((kind, None), (kind, path)):
            inside_count, total_count = self.counts.get(feature, (0, 0))
            probability = (inside_count + PRIOR_STRENGTH * probability) / (
                total_count + PRIOR_STRENGTH
            )
        return (
            -max(MAX_TAG_PENALTY * (1 - probability), MIN_WEIGHT)
            if kind.startswith("<")
            else max(probability, MIN_WEIGHT)
        )

    def main_text(self, page: str) -> str:
        """Return the text blocks in the page's highest-scoring region, excluding any boilerplate within it."""
        tokens = tokenize(page)
        features = [(token.kind, token.element.path) for token in tokens]
        weights = {feature: self.weight(*feature) for feature in set(features)}
        sizes = (
            1 if token.text is None else len(token.text.split()) for token in tokens
        )
        start, stop = find_max_subarray(
            weights[feature] * size for feature, size in zip(features, sizes)
        )
        blocks = range(tokens[start].block, tokens[stop - 1].block + 1) if stop else ()
        return "\n".join(
            extract_block_texts(
                token for token in tokens if token.block in blocks
            ).values()
        )


def fit_token_weights(
    pages: DataFrame, label: str | None = None, sample_pages: int = 10_000
) -> TokenWeights:
    """Fit token weights on about `sample_pages` pages, sampled by id hash. Requires `page_id` and `html` columns.

    `label` names a column holding the ground-truth main text, one block per line. Unlabelled pages use their
    `<article>` or `<main>` element as a weak label and are skipped if they have neither. If no page can be
    labelled, the weights fall back to their priors.
    """
    prepare_session(pages.sparkSession)
    sample_df = pages.where(
        pmod(xxhash64("page_id"), lit(max(1, pages.count()))) < sample_pages
    )
    label_col = col(label) if label else lit(None).cast("string")
    partial_counts = sample_df.select(
        sanitize_text("html").alias("html"), label_col.alias("known")
    ).mapInArrow(_count_features, "kind string, path long, inside long, seen long")
    totals = partial_counts.groupBy("kind", "path").agg(
        F.sum("inside"), F.sum("seen").alias("seen")
    )
    top_features = totals.orderBy(desc("seen"), "kind", "path").take(MAX_FEATURES)
    return TokenWeights(
        {
            (kind, path): (inside_count, total_count)
            for kind, path, inside_count, total_count in top_features
        }
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add the main text of each full page, one block per line, with HTML entities decoded. Does not shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Ties between regions go to the first one.
    All rows are preserved, including duplicates, and an existing `output` column is overwritten.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_weights.value.main_text, batch.to_pylist()), pa.string()
        )

    return pages.withColumn(
        output,
        make_batched_udf(pages.sparkSession, extract_batch, "string")(
            sanitize_text(html)
        ),
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, or (0, 0) if no score is positive."""
    best_sum, best_region = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > best_sum:
            best_sum, best_region = running_sum, (start, stop)
    return best_region


def _prior_probability(kind: str) -> float:
    """Return the prior probability that a token of this kind is inside the article."""
    if not kind.startswith("<"):
        return 0.0 if kind == "furniture" else 0.1 if kind.endswith(" link") else 0.9
    tag_name = kind.strip("</>")
    return (
        0.1
        if tag_name == "furniture" or tag_name in BLOCK_TAGS - TEXT_BLOCK_TAGS
        else 0.9
    )


def _find_article_positions(
    tokens: Sequence[Token], label_text: str | None
) -> list[int]:
    if label_text is None:
        in_article = [token.element.in_landmark for token in tokens]
    else:
        label_lines = set(label_text.split("\n"))
        article_blocks = {
            block
            for block, text in extract_block_texts(tokens).items()
            if text in label_lines
        }
        in_article = [token.block in article_blocks for token in tokens]
    has_words = (
        token.text and not token.text.isspace() and not token.element.furniture
        for token in tokens
    )
    return [
        position
        for position, flags in enumerate(zip(in_article, has_words))
        if all(flags)
    ]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count in-article and total occurrences per feature. A tag is in-article if it lies between article text tokens."""
    for batch in batches:
        counts = defaultdict(Counter)
        for page, label_text in zip(
            batch["html"].to_pylist(), batch["known"].to_pylist()
        ):
            tokens = tokenize(page)
            if not (positions := _find_article_positions(tokens, label_text)):
                continue
            text_positions = set(positions)
            article_range = range(positions[0], positions[-1])
            for position, token in enumerate(tokens):
                if token.text is None or token.text.strip():
                    for path in (None, token.element.path):
                        counts[token.kind, path][
                            position
                            in (article_range if token.text is None else text_positions)
                        ] += 1
        if counts:
            rows = [
                (*feature, outcomes[True], outcomes.total())
                for feature, outcomes in counts.items()
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)],
                ["kind", "path", "inside", "seen"],
            )
