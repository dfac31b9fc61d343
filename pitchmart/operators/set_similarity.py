"""Exact self-join of texts on the Jaccard similarity of their trigram sets.

Uses prefix filtering, with every set sorted in one global order, rarest trigram first. Two sets that must
share n trigrams then share two before their last n - 2 (Wang, Li and Feng, "Can We Beat the Prefix Filtering?",
2012). Candidates are joined on these pairs of rare trigrams, which are highly selective, and then verified
in full. Long texts would generate too many pairs, so they are joined on single rare trigrams instead.

The trigram vocabulary is small, so at scale even rare pairs are common and false positives grow quadratically with
the number of texts. Each join key therefore comes with a bitmap of its set, which prunes false positives in the join,
before they are shuffled (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import measure, repartition_for_growth
from pitchmart.storage.scratch import checkpoint

NGRAM_SIZE = 3
TYPICAL_GRAMS_PER_TEXT = 20
LONG_TEXT_GRAMS = 100
ROUNDING_TOLERANCE = 1e-9
WORD_BITS = 64
BITMAP_WORDS = 16
# Sets with up to this many trigrams store only a bitmap XOR-folded into two words. Larger sets would saturate it.
FOLDED_BITMAP_MAX_GRAMS = 40
FOLDED_BITMAP_COLUMNS = ["even_bits", "odd_bits"]


def find_similar_pairs(
    texts: DataFrame, threshold: float, long_text_grams: int = LONG_TEXT_GRAMS
) -> DataFrame:
    """Return all pairs of `text` values, `text_a` < `text_b`, with a `similarity` of at least `threshold`.

    Texts with more than `long_text_grams` trigrams are treated as long. This only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    trigram_sets = measure(_build_trigram_sets(texts))

    # The smaller set of a pair determines which type of join key is used. A larger fraction of it
    # must overlap, so it needs fewer keys.
    small_keys_df = _build_join_keys(
        trigram_sets.rows,
        "small",
        2 * threshold / (1 + threshold),
        long_text_grams,
        pairs_up_to=long_text_grams,
    )
    large_keys_df = _build_join_keys(
        trigram_sets.rows,
        "large",
        threshold,
        long_text_grams,
        pairs_up_to=math.ceil(long_text_grams / threshold),
    )
    total_size = col("small_size") + col("large_size")
    min_overlap = threshold / (1 + threshold) * total_size - ROUNDING_TOLERANCE
    candidates = checkpoint(
        small_keys_df.join(large_keys_df.hint("merge"), "key")
        .where(total_size - _bitmap_hamming_distance() >= 2 * min_overlap)
        .where(array("small_size", "small_id") < array("large_size", "large_id"))
        .where(least("small_room", "large_room") >= min_overlap)
        .select("small_id", "large_id")
        .distinct()
    )

    roles = {f"{role}_": [col(f"{role}_id")] for role in ("small", "large")}
    pairs = lookup_join(candidates, trigram_sets, ["id"], roles)
    overlap = array_size(array_intersect("small_grams", "large_grams"))
    return pairs.select(
        least("small_text", "large_text").alias("text_a"),
        greatest("small_text", "large_text").alias("text_b"),
        (
            overlap / (array_size("small_grams") + array_size("large_grams") - overlap)
        ).alias("similarity"),
    ).where(col("similarity") >= threshold)


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each distinct `text` with an `id`, its `grams` as 64-bit hashes (rarest first) and its bitmaps."""
    distinct_texts = texts.select("text").where(length("text") >= NGRAM_SIZE).distinct()
    texts_with_ids = repartition_for_growth(
        distinct_texts.withColumn("id", monotonically_increasing_id()),
        TYPICAL_GRAMS_PER_TEXT,
        ["id"],
    )

    # The explode stops the optimizer from inlining the split and re-evaluating it for each trigram.
    chars_df = texts_with_ids.select(
        "id", explode(array(split("text", ""))).alias("letters")
    )
    start_positions = sequence(lit(0), array_size("letters") - NGRAM_SIZE)
    gram_hashes = transform(
        start_positions,
        lambda start: xxhash64(
            *(get("letters", start + offset) for offset in range(NGRAM_SIZE))
        ),
    )
    grams = chars_df.select("id", explode(array_distinct(gram_hashes)).alias("gram"))

    grams_with_counts = lookup_join(grams, grams.groupBy("gram").count(), ["gram"])
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
    return (
        grams_with_counts.groupBy("id")
        .agg(sorted_grams.alias("grams"), *_bitmap_aggregates())
        .join(texts_with_ids, "id")
    )


def _bitmap_aggregates() -> list[Column]:
    """Return aggregates for `FOLDED_BITMAP_COLUMNS` and, for large sets, the full `bitmap`. Each `gram` flips one bit."""
    word_index = floor(pmod("gram", lit(WORD_BITS * BITMAP_WORDS)) / WORD_BITS)
    bit_mask = expr(f"shiftleft(1L, int(pmod(gram, {WORD_BITS})))")
    words = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(BITMAP_WORDS)
    ]
    folded_words = (
        reduce(lambda a, b: a.bitwiseXOR(b), words[parity::2]).alias(name)
        for parity, name in enumerate(FOLDED_BITMAP_COLUMNS)
    )
    return [
        *folded_words,
        when(count("*") > FOLDED_BITMAP_MAX_GRAMS, array(words)).alias("bitmap"),
    ]


def _bitmap_hamming_distance() -> Column:
    """Return a lower bound on the size of a pair's symmetric difference, since bits of shared trigrams cancel out."""
    full_word_pairs = (
        (get("small_bitmap", i), get("large_bitmap", i)) for i in range(BITMAP_WORDS)
    )
    folded_word_pairs = (
        (col(f"small_{name}"), col(f"large_{name}")) for name in FOLDED_BITMAP_COLUMNS
    )
    full_distance, folded_distance = (
        sum(bit_count(a.bitwiseXOR(b)) for a, b in word_pairs)
        for word_pairs in (full_word_pairs, folded_word_pairs)
    )
    return when(
        isnotnull("small_bitmap") & isnotnull("large_bitmap"), full_distance
    ).otherwise(folded_distance)


def _build_join_keys(
    trigram_sets: DataFrame,
    role: str,
    min_overlap_ratio: float,
    singles_above: int,
    pairs_up_to: int,
) -> DataFrame:
    """Return each set's join keys with its ID, size and `{role}_room`, the maximum overlap if that key matches first.

    A key hashes the trigrams at two positions in the set. Equal positions represent a single trigram,
    which is used for long sets and for sets so small that one shared trigram may meet the threshold.
    """
    size = array_size("grams")
    second_pos = col("second")
    min_overlap = ceil(size * min_overlap_ratio - ROUNDING_TOLERANCE).cast("int")
    prefix_end = least(size - min_overlap + 1, size - 1)
    min_first_pos = when(size <= pairs_up_to, 0).otherwise(second_pos)
    return (
        trigram_sets.withColumn("second", explode(sequence(lit(0), prefix_end)))
        .withColumn("first", explode(sequence(min_first_pos, second_pos)))
        .where(
            (col("first") < second_pos) | (min_overlap <= 1) | (size > singles_above)
        )
        .select(
            xxhash64(get("grams", "first"), get("grams", second_pos)).alias("key"),
            col("id").alias(f"{role}_id"),
            size.alias(f"{role}_size"),
            (size - second_pos + 1).alias(f"{role}_room"),
            *(
                col(name).alias(f"{role}_{name}")
                for name in (*FOLDED_BITMAP_COLUMNS, "bitmap")
            ),
        )
    )
