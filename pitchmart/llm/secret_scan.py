"""Detect and redact credentials using only built-in Spark functions.

A credential often has several components: an access identifier, a secret and an endpoint. Strong patterns are
always reported. Weak patterns, such as a random-looking string or a username, are reported only if an interval
join finds a complementary component nearby in the same scope (a paragraph or a config file section).

Only candidate documents that pass a prefilter are materialized and joined; the rest pass through without a shuffle.
"""

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from pitchmart.storage.scratch import spill

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum distance, in code points, between two components of the same credential.
MAX_LINK_DISTANCE = 200
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, strong: boolean, match_start: long>>"


class Detector(NamedTuple):
    """Regex rule for one credential component. The span is `pattern`'s only capture group, which must end the match.

    Matches are leftmost and non-overlapping. Those whose captured value does not match `check` are then dropped.
    Any matching text must contain one of the `hints`, a substring check that is much cheaper than the regex.
    """

    kind: str
    role: str | None
    strong: bool
    pattern: str
    check: str = ""
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_USER_NAMES = "user(?:_?name)?|login|account|(?:client|app|key)_?id"
_ADDRESS_PATTERNS = (
    r"[a-z][a-z0-9+]{1,20}://[^\s\"'<>]*[\w/]",
    r"(?:\d{1,3}\.){3}\d{1,3}(?::\d{2,5})?\b",
    r"(?:[a-z0-9-]{1,63}\.){1,8}[a-z]{2,24}:\d{2,5}\b",
)
_MIXED_CHARACTERS = r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"

# This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        ".{6}",
        (":", "="),
    ),
    Detector("access", IDENTIFIER, True, "(AKIA[A-Z0-9]{16,})", hints=("AKIA",)),
    Detector("hex", SECRET, True, "([0-9a-f]{24,})"),
    Detector("key", SECRET, False, "([A-Za-z0-9+/_-]{20,}={0,2})", _MIXED_CHARACTERS),
    Detector("url_password", SECRET, False, r"://[^\s:/@]+:([^\s/@]+)(?=@)"),
    Detector(
        "url_user", IDENTIFIER, False, r"://([^\s:/@]+)(?=:[^\s/@]+@)", hints=("://",)
    ),
    Detector(
        "user",
        IDENTIFIER,
        False,
        rf"(?i:{_USER_NAMES}){_ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
        hints=(":", "="),
    ),
    Detector(
        "endpoint", ENDPOINT, False, rf"(?<![\w.-])({'|'.join(_ADDRESS_PATTERNS)})"
    ),
)
# A blank line or a `[section]` header starts a new scope.
SCOPE_BREAK = Detector(
    "break", None, False, r"(\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,200}\]\r?\n))"
)


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "secrets",
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add an array of the spans detected in each full text, sorted by start: `kind`, `start`, `end` and `strong`.

    A span covers only the value. The full match begins at `match_start`, which for an assignment is the key name.
    Offsets are zero-based code point positions, and `end` is exclusive. Null or empty text has no spans. Every row is
    preserved and scanned independently, so IDs may be null or duplicated. An existing `output_col` is replaced.
    """

    def collect_spans(spans_df: DataFrame) -> DataFrame:
        span = struct("kind", "start", "end", "strong", "match_start").alias("span")
        sorted_spans = sort_array(collect_list(struct("start", "rank", span)))["span"]
        return spans_df.groupBy("serial").agg(sorted_spans.alias("found"))

    def add_spans_column(df: DataFrame, spans: Column) -> DataFrame:
        passthrough_cols = (
            col("doc")[name].alias(name) for name in docs.drop(output_col).columns
        )
        return df.select(
            *passthrough_cols,
            coalesce(spans, array().cast(SPANS_TYPE)).alias(output_col),
        )

    clean_df, candidates_df = _scan(docs, text_col, max_distance, collect_spans)
    return add_spans_column(clean_df, lit(None)).union(
        add_spans_column(candidates_df, col("found"))
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    length: str | None = None,
    mask: str = "[REDACTED]",
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each span that `scan_secrets` reports with `mask`, preserving all rows and columns.

    Overlapping or adjacent spans are merged into one mask. If `length` names a column, it is updated to the
    redacted text's length in code points. Rows without spans, including those with null text, are unchanged.
    """

    def collect_gaps(spans_df: DataFrame) -> DataFrame:
        preceding_window = (
            Window.partitionBy("serial")
            .orderBy("start", "rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans_df = spans_df.withColumn("covered", F.max("end").over(preceding_window))
        starts_new_mask = col("start") > coalesce("covered", lit(-1))
        gap = struct(zeroifnull("covered").alias("start"), col("start").alias("end"))
        gaps = sort_array(collect_list(when(starts_new_mask, gap)))
        return spans_df.groupBy("serial").agg(
            gaps.alias("gaps"), F.max("end").alias("last_end")
        )

    def apply_mask(characters: Column) -> Column:
        trailing_gap = struct(
            col("last_end").alias("start"),
            array_size(characters).cast("long").alias("end"),
        )
        gaps = concat("gaps", array(trailing_gap))
        unmasked_segments = transform(
            gaps,
            lambda gap: concat_ws(
                "", F.slice(characters, gap.start + 1, gap.end - gap.start)
            ),
        )
        return concat_ws(mask, unmasked_segments)

    clean_df, candidates_df = _scan(docs, text_col, max_distance, collect_gaps)
    # Each substring call scans from the start of the string, so split into characters once and slice instead.
    redacted = transform(
        array(split(make_valid_utf8(col("doc")[text_col]), "")), apply_mask
    )[0]
    candidates_df = candidates_df.withColumn(
        "redacted", when(isnotnull("gaps"), redacted)
    )
    updates = {text_col: col("redacted"), length: F.length("redacted")}
    columns = (
        coalesce(updates.get(name, lit(None)), col("doc")[name])
        for name in docs.columns
    )
    return clean_df.select("doc.*").union(candidates_df.select(*columns))


def _scan(
    docs: DataFrame,
    text_col: str,
    max_distance: int,
    aggregate_spans: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the clean rows and the candidate rows with their aggregated spans. Each row is nested in a `doc` struct."""
    nested_df = docs.select(struct("*").alias("doc"))
    text = coalesce(col("doc")[text_col], lit(""))
    # Every reported span is either strong or linked to a strong span or an identifier.
    prefilter_detectors = (
        detector
        for detector in DETECTORS
        if detector.strong or detector.role == IDENTIFIER
    )
    is_candidate = reduce(
        operator.or_, (_has_match(detector, text) for detector in prefilter_detectors)
    )
    candidates_df = spill(
        nested_df.where(is_candidate).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    spans_df = _link_spans(
        spill(_find_candidate_spans(candidates_df, text)), max_distance
    )
    return nested_df.where(~is_candidate), candidates_df.join(
        aggregate_spans(spans_df), "serial", "left"
    )


def _has_match(detector: Detector, text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, detector.hints)) & text.rlike(
        detector.pattern
    )


def _find_candidate_spans(candidates_df: DataFrame, text: Column) -> DataFrame:
    """Return one row per matched credential component, with its offsets and scope.

    Spark does not expose the positions of all matches, so they are derived from a running sum of match and gap lengths.
    """
    matches_by_detector = [
        struct(
            lit(rank).alias("rank"),
            *(
                lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "strong")
            ),
            _extract_matches(detector, text).alias("matches"),
        )
        for rank, detector in enumerate((*DETECTORS, SCOPE_BREAK))
    ]
    matches_df = candidates_df.select(
        "serial", inline(array(matches_by_detector))
    ).select("*", posexplode("matches"))
    matches_df = matches_df.select(
        "serial", "rank", "kind", "role", "strong", "pos", "col.*"
    ).where(isnotnull("length"))
    end = F.sum("advance").over(Window.partitionBy("serial", "rank").orderBy("pos"))
    spans_df = (
        matches_df.repartition("serial")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
    )
    scope = count_if(isnull("role")).over(Window.partitionBy("serial").orderBy("start"))
    scoped_df = (
        spans_df.where("passes").withColumn("scope", scope).where(isnotnull("role"))
    )
    match_start = (col("end") - col("match_length")).alias("match_start")
    return scoped_df.select(
        "serial", "scope", "rank", "kind", "role", "strong", "start", "end", match_start
    )


def _extract_matches(detector: Detector, text: Column) -> Column:
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )
    return transform(
        matches,
        lambda match: struct(
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.value).alias("length"),
            F.length(match.whole).alias("match_length"),
            match.value.rlike(detector.check).alias("passes"),
        ),
    )


def _link_spans(spans_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep strong spans, weak secrets near an identifier, and other weak spans near any retained secret."""
    is_strong = col("strong")
    is_secret = col("role") == SECRET
    identifiers_df = spans_df.where(col("role") == IDENTIFIER)
    secrets_df = spans_df.where(is_secret & is_strong).union(
        _filter_by_proximity(
            spans_df.where(is_secret & ~is_strong), identifiers_df, max_distance
        )
    )
    non_secrets_df = spans_df.where(~is_secret & is_strong).union(
        _filter_by_proximity(
            spans_df.where(~is_secret & ~is_strong), secrets_df, max_distance
        )
    )
    return secrets_df.union(non_secrets_df)


def _filter_by_proximity(
    spans_df: DataFrame, anchors_df: DataFrame, max_distance: int
) -> DataFrame:
    """Keep spans within `max_distance` of an anchor in the same scope, ignoring anchors with identical offsets.

    The range join uses fixed-width bins as a join key. Each bin can hold only a few spans, so the join stays
    linear even for a document that is full of credentials.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(bound / MAX_LINK_DISTANCE)
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin)).alias("stretch")

    left_df = spans_df.select("*", explode_bins(0)).alias("own")
    right_df = anchors_df.select("*", explode_bins(max_distance)).alias("other")
    join_conditions = [
        *(
            col(f"own.{key}") == col(f"other.{key}")
            for key in ("serial", "scope", "stretch")
        ),
        col("own.start") <= col("other.end") + max_distance,
        col("other.start") <= col("own.end") + max_distance,
        (col("own.start") != col("other.start")) | (col("own.end") != col("other.end")),
    ]
    return (
        left_df.join(right_df, join_conditions, "left_semi").drop("stretch").distinct()
    )
