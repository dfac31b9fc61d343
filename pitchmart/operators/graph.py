"""Paths and connected components, in a number of passes that grows with the logarithm of the longest path."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import SizedTable, estimate_table_bytes
from pitchmart.storage.scratch import spill, spill_and_measure

# As large a graph as one task contracts in about a second.
EDGES_PER_TASK, BYTES_PER_TASK = 2**20, 2**26


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Where each `node` ends up if its one `target` is followed for as long as there is one.

    Returns `node`, `end` and `hops`; the last two are null if the path runs into a cycle. Every pass
    joins each open path to the path of its end, doubling its length. Once a pass closes no
    path, all that are still open are endless.
    """
    paths = pointers.select(
        "node",
        col("target").alias("end"),
        lit(1).cast("long").alias("hops"),
        lit(True).alias("open"),
    )
    next_step = {"next_": [col("end")]}
    open_before = None
    while True:
        paths, measured = spill_and_measure(
            paths, open=count_if("open"), size=estimate_table_bytes(paths)
        )
        if measured["open"] in (0, open_before):
            return paths.select(
                "node",
                *(
                    when(~col("open"), col(name)).alias(name)
                    for name in ("end", "hops")
                ),
            )
        open_before = measured["open"]
        joined = lookup_join(
            paths.where("open"),
            SizedTable(paths, measured["size"]),
            ["node"],
            next_step,
        )
        extended = joined.select(
            "node",
            coalesce("next_end", "end").alias("end"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_open", lit(False)).alias("open"),
        )
        paths = paths.where(~col("open")).unionByName(extended)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """The smallest node (`component`) connected to each `node` by undirected edges between `a` and `b`.

    Nodes that are the smallest of their component have no row. Every pass merges each node into its
    smallest neighbour and keeps only the edges between merged groups, so the graph shrinks fast. Once
    no more than `edges_per_task` are left, the remaining passes run inside a task instead of as jobs.
    """
    merges = []
    while True:
        edges = edges.where(col("a") != col("b"))
        edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
        edges, measured = spill_and_measure(
            edges, left=count("*"), size=estimate_table_bytes(edges)
        )
        if measured["left"] <= edges_per_task and measured["size"] <= BYTES_PER_TASK:
            break
        smallest = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        merges.append(
            resolve_pointer_chains(smallest).select(
                "node", col("end").alias("component")
            )
        )
        edges = _relabel(edges, merges[-1], "a", "b")

    components = (
        spill(_contract_in_single_task(edges))
        if measured["left"]
        else edges.toDF("node", "component")
    )
    for earlier in reversed(merges):
        components = spill(
            _relabel(earlier, components, "component").unionByName(components)
        )
    return components


def _contract_in_single_task(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = pa.concat_batches(list(batches)).columns
        nodes = pa.concat_arrays(ends).unique().sort()
        a, b = (pc.index_in(end, nodes).to_numpy() for end in ends)
        target = np.arange(len(nodes))
        while (between := a != b).any():
            np.minimum.at(target, np.maximum(a, b), np.minimum(a, b))
            while (target != (further := target[target])).any():
                target = further
            a, b = target[a[between]], target[b[between]]
        yield pa.record_batch({"node": nodes, "component": nodes.take(target)}).filter(
            target != np.arange(len(nodes))
        )

    return edges.coalesce(1).mapInArrow(
        contract, edges.toDF("node", "component").schema
    )


def _relabel(rows: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    joined = lookup_join(
        rows, components, ["node"], {f"{column}_": [col(column)] for column in columns}
    )
    return joined.withColumns(
        {name: coalesce(f"{name}_component", name) for name in columns}
    ).select(*rows.columns)
