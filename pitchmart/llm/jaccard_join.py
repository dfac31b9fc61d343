"""Exact Jaccard similarity self-join on word shingles, using prefix filtering over token combinations.

1. Sort shingles by corpus frequency and deduplicate documents with identical shingle sets.
2. Index each set by its prefix signatures: single rare shingles, and pairs or triples of frequent ones.
3. Group sets into buckets by signature, and buckets with the same minimum id into a cell, so each set is
   shuffled once per cell instead of once per signature. Every matching pair shares at least one cell.
4. Split cells into tiles of bounded size. Within each tile, verify the sets that share a signature.

Candidate pairs are never materialized as rows. Text is split on ASCII whitespace with A-Z lowercased, and
shingles are compared by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchmart.llm.ragged import Ragged
from pitchmart.llm.shingle_counts import build_ranked_shingle_sets
from pitchmart.llm.shingles import SimilarityConfig
from pitchmart.llm.tasks import rebatch_by_key
from pitchmart.operators.graph import connected_components
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import SizedTable, estimate_table_bytes
from pitchmart.storage.scratch import shuffle_cleanup, spill, spill_and_measure

# Target number of tokens per slice of a cell. Each set counts as its own tokens plus a fixed overhead.
SLICE_TOKENS = 2**19
TOKENS_PER_SET = 2**11
# Approximate number of anchor sets per cell. Anchors are replicated to every slice to connect the slices.
NUM_ANCHORS = 8

PAIR_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) per document.

    Null texts and texts without words have no shingles and no edges. Rows with the same id are treated as one
    node and share a component; rows with a null id have no edges and a null component. Columns other than
    `doc_id` and `text` are ignored. Empty input yields an empty result.
    """
    return build_index(docs, similarity).components()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each component, plus rows with a null id. Preserves the input columns."""
    duplicates = near_duplicate_components(docs, similarity).where(
        "doc_id != component_id"
    )
    duplicate_ids = duplicates.select("doc_id", lit(True).alias("dropped")).distinct()
    flagged_df = lookup_join(
        docs.select(struct("*").alias("doc"), col("doc_id").cast("long")),
        duplicate_ids,
        ["doc_id"],
    )
    return flagged_df.where(isnull("dropped")).select("doc.*")


@dataclass(frozen=True)
class PrefixIndex:
    """Materialized tables for one similarity join, created by `build_index`.

    `documents` holds the size and digest of each document's shingle set. `sets` holds each distinct set that may
    have a match, keyed by its minimum id. `members` has one row per set and cell, with the signatures that
    assigned the set to the cell, its `slice`, and the cell's `slices` and `members` counts.
    """

    similarity: SimilarityConfig
    slice_tokens: int
    documents: DataFrame
    sets: DataFrame
    members: DataFrame

    def copies(self) -> DataFrame:
        """Return pairs with identical shingle sets, where `a` is the set's minimum id and `b` is any other id."""
        digests = self.documents.where(isnotnull("digest")).select(
            col("doc_id").alias("b"), "digest"
        )
        canonical_ids = self.sets.select(col("doc_id").alias("a"), "digest")
        return (
            lookup_join(digests, canonical_ids, ["digest"])
            .where("a != b")
            .select("a", "b")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as `a` < `b` and `jaccard`. See `copies` for identical sets.

        Unlike `components`, this is quadratic in the size of a near-duplicate cluster.
        """
        all_members = self.members.withColumns(
            {"stray_slice": col("slice"), "stray_slices": col("slices")}
        )
        tiled_df = self._with_tokens(all_members).withColumn("tile", _explode_tiles())
        tiled_df = tiled_df.where("tile.slice <= tile.stray_slice").withColumn(
            "label", col("doc_id")
        )
        return self._verify(tiled_df, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Compute connected components. See `near_duplicate_components` for the output schema.

        Sets that are already connected are not compared. Each slice is first joined with itself and its cell's
        anchors, which connects a dense cluster of any size in linear time. Only the sets left outside their
        cell's largest component (the strays) are then compared against the other slices.
        """
        is_anchor = pmod(xxhash64("doc_id", "cell"), "members") < NUM_ANCHORS
        tiles = when(is_anchor, _index_sequence("slices")).otherwise(array("slice"))
        tiled_df = self._with_tokens(self.members).withColumn("tile", explode(tiles))
        edges = self._verify(tiled_df.withColumn("label", col("doc_id")), spanning=True)
        initial_components = connected_components(
            edges.select("a", "b").union(self.copies())
        )

        labelled_df = _relabel(
            self.documents.select("doc_id", "n_shingles", col("doc_id").alias("label")),
            initial_components,
        )
        sliced_members = self.members.where("slices > 1")
        if not sliced_members.isEmpty():
            remaining_edges = self._link_strays(
                spill(
                    _relabel(
                        sliced_members.withColumn("label", col("doc_id")),
                        initial_components,
                    )
                )
            )
            labelled_df = _relabel(
                labelled_df, connected_components(remaining_edges.select("a", "b"))
            )
        return labelled_df.withColumnRenamed("label", "component_id")

    def _link_strays(self, members: DataFrame) -> DataFrame:
        label_weights = members.groupBy("cell", "label").agg(
            F.sum("weight").alias("weight")
        )
        cell_stats = label_weights.groupBy("cell").agg(
            F.max(struct("weight", "label"))["label"].alias("main_label"),
            ceil((F.sum("weight") - F.max("weight")) / self.slice_tokens).alias(
                "stray_slices"
            ),
        )
        members = lookup_join(
            members, _materialize_parquet(cell_stats), ["cell"]
        ).where("stray_slices > 0")
        members = members.withColumn(
            "stray_slice",
            when(expr("label != main_label"), _salt_column("stray_slices")),
        )
        return self._verify(
            self._with_tokens(members).withColumn("tile", _explode_tiles()),
            spanning=True,
        )

    def _with_tokens(self, members: DataFrame) -> DataFrame:
        return members.join(
            self.sets.select("digest", "n_shingles", "tokens").hint("merge"), "digest"
        )

    def _verify(self, tiled_df: DataFrame, spanning: bool) -> DataFrame:
        similarity = self.similarity
        keyed_df = tiled_df.select(
            xxhash64("cell", "tile").alias("tile"),
            "label",
            "n_shingles",
            "tokens",
            "signatures",
        )
        partitioned_df = keyed_df.repartition("tile").sortWithinPartitions(
            "tile", "label"
        )
        return partitioned_df.mapInArrow(
            lambda batches: _verify_tiles(batches, similarity, spanning),
            "a long, b long, jaccard double",
        )


def build_index(
    docs: DataFrame, similarity: SimilarityConfig, slice_tokens: int = SLICE_TOKENS
) -> PrefixIndex:
    """Index documents with `doc_id` and `text` columns. `slice_tokens` bounds task memory without affecting results."""
    with shuffle_cleanup(docs.sparkSession):
        documents = spill(build_ranked_shingle_sets(docs, similarity))

    set_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "tokens", "signatures")
    )
    candidates = documents.where(isnotnull("digest") & isnotnull("doc_id"))
    sets = spill(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
    )

    weight = (col("n_shingles") + TOKENS_PER_SET).alias("weight")
    postings = sets.select(
        "doc_id", "digest", weight, explode("signatures").alias("signature")
    )
    buckets = postings.groupBy("signature").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("sets")
    )
    shared_postings = lookup_join(
        postings,
        _materialize_parquet(buckets.where("sets > 1").drop("sets")),
        ["signature"],
    ).dropna(subset="cell")
    signatures_agg = collect_list("signature").alias("signatures")
    members = spill(
        shared_postings.groupBy("cell", "doc_id", "digest", "weight").agg(
            signatures_agg
        )
    )

    num_slices = least(ceil(F.sum("weight") / slice_tokens), F.count("*")).alias(
        "slices"
    )
    large_cells = (
        members.groupBy("cell")
        .agg(num_slices, F.count("*").alias("members"))
        .where("slices > 1")
    )
    members = lookup_join(members, _materialize_parquet(large_cells), ["cell"]).fillna(
        1, ["slices"]
    )
    return PrefixIndex(
        similarity,
        slice_tokens,
        documents,
        sets,
        members.withColumn("slice", _salt_column("slices")),
    )


def _materialize_parquet(df: DataFrame) -> SizedTable:
    """Like `measure`, but write to Parquet so that reads avoid one task per empty or tiny partition."""
    spilled_df, metrics = spill_and_measure(df, size=estimate_table_bytes(df))
    return SizedTable(spilled_df, metrics["size"])


def _salt_column(count_col: str) -> Column:
    return pmod(xxhash64("cell", "digest"), count_col)


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _explode_tiles() -> Column:
    """Explode each set into one row per tile it belongs to. Tiles are a cell's (`slice`, `stray_slice`) cross product."""

    def make_tile(member_slice: Column, stray_slice: Column) -> Column:
        return struct(member_slice.alias("slice"), stray_slice.alias("stray_slice"))

    member_tiles = transform(
        _index_sequence("stray_slices"), lambda i: make_tile(col("slice"), i)
    )
    stray_tiles = transform(
        _index_sequence("slices"), lambda i: make_tile(i, col("stray_slice"))
    )
    return explode(
        when(isnull("stray_slice"), member_tiles).otherwise(
            array_union(member_tiles, stray_tiles)
        )
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, components, ["node"], {"": [col("label")]})
    return joined_df.withColumn("label", coalesce("component", "label")).drop(
        "component"
    )


class _OverlapCounter:
    """Computes intersection sizes between one row of a batch and a selection of other rows."""

    def __init__(self, rows: Ragged):
        codes, uniques = pd.factorize(rows.values)
        self.rows = Ragged(codes, rows.offsets)
        self.marked = np.zeros(len(uniques), bool)

    def count(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self.marked[self.rows[row]] = True
        candidate_rows = self.rows.take(candidates)
        counts = candidate_rows.sums(self.marked[candidate_rows.values])
        self.marked[self.rows[row]] = False
        return counts


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between labels in each tile. If `spanning`, yield only edges that merge two components."""
    for batch in rebatch_by_key(batches, "tile"):
        labels = batch["label"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        signatures = batch["signatures"]
        token_counter = _OverlapCounter(Ragged.from_bytes(batch["tokens"], np.uint64))
        signature_counter = _OverlapCounter(
            Ragged.from_lengths(
                signatures.flatten().to_numpy(), signatures.value_lengths().to_numpy()
            )
        )
        component_ids, edges = labels.copy(), []
        for start, stop in pairwise(
            [*np.unique(batch["tile"].to_numpy(), return_index=True)[1], len(batch)]
        ):
            for row in range(start, stop - 1):
                candidates = row + np.flatnonzero(
                    component_ids[row:stop] != component_ids[row]
                )
                if not len(candidates):
                    break
                candidates = candidates[
                    similarity.reached(
                        np.minimum(sizes[row], sizes[candidates]),
                        sizes[row],
                        sizes[candidates],
                    )
                ]
                candidates = candidates[signature_counter.count(row, candidates) > 0]
                overlaps = token_counter.count(row, candidates)
                matches = np.flatnonzero(
                    similarity.reached(overlaps, sizes[row], sizes[candidates])
                )
                if spanning and len(matches):
                    merged_ids, first_indices = np.unique(
                        component_ids[candidates[matches]], return_index=True
                    )
                    component_ids[row:stop][
                        np.isin(component_ids[row:stop], merged_ids)
                    ] = component_ids[row]
                    matches = matches[first_indices]
                candidates = candidates[matches]
                overlaps = overlaps[matches]
                jaccard = overlaps / (sizes[row] + sizes[candidates] - overlaps)
                edges.append(
                    (np.full(len(candidates), labels[row]), labels[candidates], jaccard)
                )
        if edges:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*edges)], schema=PAIR_SCHEMA
            )
