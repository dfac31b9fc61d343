"""An exact string similarity join for small Levenshtein distances that avoids a cross join.

Two blocking strategies generate candidate pairs, and neither has false negatives:

* If a string is split into k + 1 segments, any k edits leave at least one segment intact, with a
  bounded shift (Li, Deng, Wang and Feng, "Pass-Join", 2011). This needs few keys per string,
  but a common word produces a hot key.
* Two strings within k edits become equal after deleting at most k characters from each (Bocek,
  Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). This needs many keys
  per string, but only very similar strings share one.

Strings are joined on segment keys by default. Hot segment keys fall back to deletion keys.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import SizedTable, measure, repartition_for_growth

# Lower bound on the default hot-key threshold, in strings per segment key.
MIN_HOT_KEY_SIZE = 32
TYPICAL_KEYS_PER_TEXT = 50


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    max_distance: int,
    within: Sequence[str] = (),
    crowd: int | None = None,
) -> DataFrame:
    """Return the distinct `left_text`, `right_text` and `distance` of all `text` pairs within `max_distance`.

    Only rows with equal `within` columns are compared. If `right` is None, `left` is self-joined: each
    pair appears once, and each string also pairs with itself. A segment key is hot if it has more than
    `crowd` strings or, by default, if comparing against all of them costs more than generating deletion keys.
    """
    is_self_join = right is None
    left = _distinct_texts(left, within)
    right = left if is_self_join else _distinct_texts(right, within)
    index = _segment_keys(
        right,
        within,
        max_distance,
        [(0, segment, 0) for segment in range(max_distance + 1)],
    )
    probes = _segment_keys(
        left,
        within,
        max_distance,
        _alignments(max_distance, never_shorter=is_self_join),
    )

    deletion_cost = F.max(F.length("text")) ** max_distance / math.factorial(
        max_distance
    )
    threshold = (
        greatest(deletion_cost, lit(MIN_HOT_KEY_SIZE)) if crowd is None else lit(crowd)
    )
    hot_keys = measure(
        index.groupBy("key")
        .agg((count("*") > threshold).alias("crowded"))
        .where("crowded")
    )
    if hot_keys.size_bytes:
        index, probes = (
            _replace_hot_keys(keys, hot_keys, within, max_distance)
            for keys in (index, probes)
        )

    # Force a sort-merge join: the optimizer ignores rows added by generators and could wrongly choose a broadcast.
    right_index = index.withColumnsRenamed(
        {name: f"right_{name}" for name in (*within, "text")}
    ).hint("merge")
    candidates = probes.withColumnRenamed("text", "left_text").join(right_index, "key")
    if is_self_join:
        candidates = candidates.where(
            _length_sort_key("left_text") > _length_sort_key("right_text")
        )

    # The key hash already includes `within`. Checking equality only here lets the join sort on one numeric key.
    same_block = reduce(
        operator.and_, (col(name) == col(f"right_{name}") for name in within), lit(True)
    )
    distance = when(same_block, levenshtein("left_text", "right_text", max_distance))
    # The explode blocks predicate pushdown, which would compute each distance twice.
    scored = candidates.select(
        *within, "left_text", "right_text", explode(array(distance)).alias("distance")
    )
    pairs = scored.where(col("distance") >= 0).distinct()
    return (
        pairs.union(left.select(*within, "text", "text", lit(0)))
        if is_self_join
        else pairs
    )


def _replace_hot_keys(
    keys: DataFrame, hot_keys: SizedTable, within: Sequence[str], max_distance: int
) -> DataFrame:
    """Replace the segment keys in `hot_keys` with the deletion keys of their strings."""
    flagged = lookup_join(keys, hot_keys, ["key"])
    deletion_keys = _deletion_keys(
        _distinct_texts(flagged.where("crowded"), within), within, max_distance
    )
    return (
        flagged.where(col("crowded").isNull())
        .drop("crowded")
        .unionByName(deletion_keys)
    )


def _distinct_texts(df: DataFrame, within: Sequence[str]) -> DataFrame:
    return repartition_for_growth(
        df.select(*within, "text").dropna().distinct(), TYPICAL_KEYS_PER_TEXT
    )


def _alignments(max_distance: int, never_shorter: bool) -> list[tuple[int, int, int]]:
    """List each (length_diff, segment, shift) at which a candidate's first intact segment can occur in a string.

    At most i edits precede segment i and account for its shift; later edits account for the rest of `length_diff`.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(
            0 if never_shorter else -max_distance, max_distance + 1
        )
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _segment_keys(
    texts: DataFrame,
    within: Sequence[str],
    max_distance: int,
    alignments: list[tuple[int, int, int]],
) -> DataFrame:
    """Generate one `key` per alignment by hashing the substring for that segment of a candidate `length_diff` shorter."""
    length_diff, segment, shift = (col("alignment")[index] for index in range(3))
    length = F.length("text") - length_diff
    start, stop = (
        floor(length * boundary / (max_distance + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    segment_text = substring("text", start + shift + 1, stop - start)
    aligned = texts.withColumn(
        "alignment", explode(lit([list(alignment) for alignment in alignments]))
    )
    return aligned.select(
        *texts.columns, xxhash64(*within, length, segment, segment_text).alias("key")
    )


def _deletion_keys(
    texts: DataFrame, within: Sequence[str], max_distance: int
) -> DataFrame:
    """Generate one `key` per variant of a string with up to `max_distance` characters deleted.

    Deletions run left to right, so each set of positions occurs once. Deleting past the end is a no-op.
    """
    variants = texts.withColumns({"rest": col("text"), "at": lit(0)})
    for _ in range(max_distance):
        variants = variants.withColumn("at", explode(sequence("at", F.length("rest"))))
        variants = variants.withColumn(
            "rest", overlay("rest", lit(""), col("at") + 1, 1)
        )
    return variants.select(*texts.columns, xxhash64(*within, "rest").alias("key"))


def _length_sort_key(text_col: str) -> Column:
    return struct(F.length(text_col).alias("length"), col(text_col).alias("text"))
