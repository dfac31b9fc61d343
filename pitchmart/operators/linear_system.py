"""Preconditioned conjugate gradient solver for large sparse linear systems stored as DataFrames.

Each iteration scans the matrix, so the iteration count must stay low. Densely connected nodes, such
as the clubs of one league system, are grouped into small blocks that are inverted exactly and in
parallel (a block Jacobi preconditioner). The iteration then only has to resolve the coupling between
blocks. The Chronopoulos and Gear (1989) variant computes an iteration's inner products in one pass.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from pitchmart.operators.joins import lookup_join, repeated_lookup
from pitchmart.operators.sizing import SizedTable, measure
from pitchmart.storage.scratch import checkpoint, checkpoint_and_measure

NODES_PER_BLOCK = 64
LABEL_PROPAGATION_ROUNDS = 3

# Joins a vector to the entries of a matrix on their column index, `other`.
MatrixJoin = Callable[[DataFrame], DataFrame]


class _SplitMatrix(NamedTuple):
    """The inverse of a matrix's block diagonal, and the remaining entries `between` blocks."""

    block_inverse: DataFrame
    between: DataFrame


def solve(
    matrix: DataFrame,
    targets: DataFrame,
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve a symmetric positive definite system for each `node`'s `value`, with all residuals within `tolerance`.

    `matrix` has one (`node`, `other`, `weight`) row per non-zero entry. `targets` is the right-hand
    side, with one (`node`, `target`) row per equation.
    """
    block_inverse, off_block_entries = _split_matrix(checkpoint(matrix))
    targets, vector_bytes = measure(targets)
    with (
        repeated_lookup(block_inverse, "other", vector_bytes) as join_inverse,
        repeated_lookup(off_block_entries, "other", vector_bytes) as join_off_block,
    ):
        return _run_conjugate_gradient(
            targets, join_inverse, join_off_block, tolerance, max_steps
        )


def _run_conjugate_gradient(
    targets: DataFrame,
    join_inverse: MatrixJoin,
    join_off_block: MatrixJoin,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    # The state holds the current solution, its residual, the search direction and the product of the
    # matrix and that direction (`image`). The `guess` column is the preconditioned residual, z.
    zeros = (lit(0.0).alias(name) for name in ("value", "direction", "image"))
    state = targets.select("node", col("target").alias("residual"), *zeros)
    residual, z = col("residual"), col("guess")
    matrix_times_z = residual + col("spillover")
    residual_dot_z = alpha = None

    for _ in range(max_steps + 1):
        state = _with_matvec_product(state, join_inverse, "residual", "guess")
        state, residual_metrics = checkpoint_and_measure(
            state, worst=F.max(F.abs(residual))
        )
        if (residual_metrics["worst"] or 0) <= tolerance:
            return state.select("node", "value")

        state = _with_matvec_product(state, join_off_block, "guess", "spillover")
        state, inner_products = checkpoint_and_measure(
            state, energy=F.sum(residual * z), curvature=F.sum(matrix_times_z * z)
        )
        beta = inner_products["energy"] / residual_dot_z if residual_dot_z else 0.0
        residual_dot_z = inner_products["energy"]
        alpha = residual_dot_z / (
            inner_products["curvature"]
            - (beta * residual_dot_z / alpha if alpha else 0.0)
        )

        direction = z + beta * col("direction")
        matrix_times_direction = matrix_times_z + beta * col("image")
        state = state.select(
            "node",
            (residual - alpha * matrix_times_direction).alias("residual"),
            (col("value") + alpha * direction).alias("value"),
            direction.alias("direction"),
            matrix_times_direction.alias("image"),
        )
    raise ArithmeticError(f"no solution within {tolerance} after {max_steps} steps")


def _with_matvec_product(
    state: DataFrame, join_matrix: MatrixJoin, vector_col: str, output_col: str
) -> DataFrame:
    """Add the matrix times `vector_col` as `output_col`. A single aggregation both sums and attaches the terms."""
    entries = join_matrix(state.select(col("node").alias("other"), vector_col))
    terms = entries.select("node", (col("weight") * col(vector_col)).alias(output_col))
    combined_df = state.withColumn(output_col, lit(0.0)).unionByName(
        terms, allowMissingColumns=True
    )
    return (
        combined_df.groupBy("node")
        .sum(*combined_df.columns[1:])
        .toDF(*combined_df.columns)
    )


def _split_matrix(matrix: DataFrame) -> _SplitMatrix:
    entries = lookup_join(
        matrix,
        _assign_blocks(matrix),
        ["node"],
        {"": [col("node")], "other_": [col("other")]},
    )
    # A node with no assigned block forms a singleton block.
    is_in_block = (col("node") == col("other")) | (
        col("block") == col("other_block")
    ).eqNullSafe(True)
    block_entries = entries.where(is_in_block).withColumn(
        "block", coalesce("block", xxhash64("node"))
    )
    return _SplitMatrix(
        checkpoint(_invert_blocks(block_entries)),
        checkpoint(entries.where(~is_in_block).select(*matrix.columns)),
    )


def _assign_blocks(matrix: DataFrame) -> DataFrame:
    """Assign each non-hub `node` to a `block` of at most about `NODES_PER_BLOCK` nodes.

    Runs a few rounds of minimum-label propagation, excluding hubs because they would connect
    everything. Any assignment is valid; a good one reduces the number of solver iterations.
    """
    is_hub = col("links") > NODES_PER_BLOCK
    candidate_labels = matrix.withColumn("label", col("node"))
    for _ in range(1 + LABEL_PROPAGATION_ROUNDS):
        min_labels = candidate_labels.groupBy("node").agg(
            F.min("label").alias("label"), count("*").alias("links")
        )
        labels = measure(min_labels.where(~is_hub).drop("links"))
        candidate_labels = lookup_join(matrix, labels, ["node"], {"": [col("other")]})
    labels_with_counts = lookup_join(
        labels.rows,
        SizedTable(labels.rows.groupBy("label").count(), labels.size_bytes),
        ["label"],
    )
    sub_block = pmod(xxhash64("node"), ceil(col("count") / NODES_PER_BLOCK))
    return labels_with_counts.select(
        "node", xxhash64("label", sub_block).alias("block")
    )


def _invert_blocks(entries: DataFrame) -> DataFrame:
    def invert_block(block: pd.DataFrame) -> pd.DataFrame:
        nodes = np.unique(block["node"])
        dense = np.zeros((len(nodes), len(nodes)))
        dense[nodes.searchsorted(block["node"]), nodes.searchsorted(block["other"])] = (
            block["weight"]
        )
        weights = np.linalg.inv(dense).ravel()
        return pd.DataFrame(
            {
                "node": nodes.repeat(len(nodes)),
                "other": np.tile(nodes, len(nodes)),
                "weight": weights,
            }
        )

    return entries.groupBy("block").applyInPandas(
        invert_block, entries.select("node", "other", "weight").schema
    )
