"""Synthetic sample texts and helpers for the tests in this package."""

import random

from pyspark.sql import DataFrame, SparkSession

# Synthetic fragments that exercise edge cases in the tokenizers' splitting rules.
FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x85", "\x1c", "\0", "▁"),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "s",
        "t",
        "l",
        "e",
        "the",
        "a",
        "aa",
        "1",
        "23",
        "!",
        "...",
        "-",
        "=",
    ),
    *(
        "é",
        "́",
        "ﬁ",
        "Ё",
        "ก",
        "漢",
        "字",
        "😀",
        "<|endoftext|>",
        "<|",
        "<s>",
        "<0x41>",
    ),
]


def make_edge_case_texts(count: int) -> list[str | None]:
    """Return `count` random concatenations of the fragments, plus null, empty, duplicate and very long texts."""
    rng = random.Random(7)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]
    long_texts = [
        "a" * 5000,
        " " * 3000 + "x",
        "".join(rng.choices("abcdefgh", k=5000)),
        random_text(rng, 200_000),
    ]
    return [None, "", "same", "same", *mixed_texts, *long_texts]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    ).coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]
