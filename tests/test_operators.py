"""Test the generic operators against native windows, native joins and Python reference implementations."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    desc_nulls_last,
    lag,
    lead,
    lit,
    nullif,
    rank,
    repeat,
    spark_partition_id,
    struct,
    timestamp_micros,
    when,
)

from pitchmart.operators import paging, sizing
from pitchmart.operators.graph import connected_components, resolve_pointer_chains
from pitchmart.operators.joins import semi_join_values, lookup_join, repeated_lookup
from pitchmart.operators.linear_system import solve
from pitchmart.operators.numbering import assign_ids
from pitchmart.operators.ranking import with_ranks
from pitchmart.operators.runs import compute_run_lengths
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.session import using_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    get_executed_plan,
    count_spark_jobs,
    max_partition_fraction,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed towards the key 'hot', with null values in the earliest steps."""
    rng = random.Random(3)
    keys = ["hot"] * 14 + [None, "a", "b", "null", "y", "z"]
    rows = [
        (rng.choice(keys), step, None if step < 150 else rng.choice([None, -2, 0, 5]))
        for step in range(403)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, step int, value int")


@pytest.fixture(params=[1, 4, 37], ids="{}_blocks".format)
def any_block_count(request, spark):
    with using_settings(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": str(request.param)},
    ):
        yield


def test_running_sums_match_native_window(skewed, any_block_count):
    result_df = partition_into_blocks(skewed, ["key"], ["step"]).with_running_sums(
        total="value", number=lit(1)
    )

    running_window = Window.partitionBy("key").orderBy("step")
    expected = collect_tuples(
        skewed.select(
            "*", F.sum("value").over(running_window), F.count("*").over(running_window)
        ).orderBy("key", "step")
    )
    assert collect_tuples(result_df) == expected
    assert collect_tuples(result_df.select("step")) == [row[1:2] for row in expected]


@pytest.mark.parametrize("reach", [1, 5, 250])
def test_lag_and_lead_match_native_window_across_blocks(skewed, as_if_large, reach):
    def build_offset_columns(window):
        return {
            "before": lag("step", reach).over(window),
            "after": lead("step", reach).over(window),
        }

    result_df = partition_into_blocks(skewed, ["key"], ["step"]).with_neighbours(
        build_offset_columns, reach, reach
    )
    assert collect_multiset(result_df) == collect_multiset(
        skewed.withColumns(
            build_offset_columns(Window.partitionBy("key").orderBy("step"))
        )
    )


def test_hot_key_is_balanced_across_partitions(skewed, as_if_large):
    assert (
        max_partition_fraction(
            partition_into_blocks(skewed, ["key"], ["step"]).with_running_sums(
                total="value"
            )
        )
        < 0.26
    )


@pytest.mark.parametrize("key", ["same", None])
def test_running_sums_include_every_duplicate_row_without_skew(spark, as_if_large, key):
    duplicates_df = spark.range(0, 20_000, 1, 1).select(
        lit(key).cast("string").alias("key"), lit(2).alias("value")
    )
    result_df = partition_into_blocks(
        duplicates_df, ["key"], ["value"]
    ).with_running_sums(total="value")
    assert [row.total for row in result_df.collect()] == list(range(2, 40_001, 2))
    assert max_partition_fraction(result_df) < 0.32


def test_block_boundary_splits_at_most_one_key_and_records_it(spark, as_if_large):
    blocks = partition_into_blocks(
        spark.range(5000).withColumn("key", col("id") % 97), ["key"], ["id"]
    )
    partitions_per_key = Counter(
        key
        for key, _ in set(
            collect_tuples(blocks.arranged().select("key", spark_partition_id()))
        )
    )
    split_keys = [row.key for row in blocks.split_keys.collect()]
    assert (blocks.count, len(split_keys), len(partitions_per_key)) == (4, 3, 97)
    assert {key for key, count in partitions_per_key.items() if count > 1} <= set(
        split_keys
    )


def test_ordering_preserves_microsecond_precision(spark, as_if_large):
    df = spark.range(900).select(
        "id", timestamp_micros("id").cast("timestamp_ntz").alias("moment")
    )
    result_df = partition_into_blocks(df, [], ["moment"]).with_neighbours(
        lambda w: {"last": lag("id").over(w)}, before=1
    )
    assert dict(collect_tuples(result_df.select("id", "last"))) == dict(
        enumerate([None, *range(899)])
    )


def test_runs_are_merged_across_blocks(skewed, any_block_count):
    conditions = {
        "unknown": col("value").isNull(),
        "low": col("value") <= 0,
        "always": lit(True),
    }
    run_lengths_df = compute_run_lengths(skewed, ["key"], ["step"], conditions)
    stats_by_key = {
        row.key: row.asDict(recursive=True) for row in run_lengths_df.collect()
    }

    flagged_rows = skewed.withColumns(conditions).orderBy("step").collect()
    assert stats_by_key.keys() == {row.key for row in flagged_rows}
    for key, stats in stats_by_key.items():
        for name in conditions:
            flags = (bool(row[name]) for row in flagged_rows if row.key == key)
            run_lengths = [
                len(list(run)) if condition_met else 0
                for condition_met, run in groupby(flags)
            ]
            assert stats[name] == {
                "longest": max(run_lengths),
                "current": run_lengths[-1],
            }


def test_ids_are_contiguous_and_duplicates_do_not_skew_partitions(spark, as_if_large):
    df = spark.range(0, 4000, 1, 16).select(
        when(col("id") % 10 == 0, col("id")).otherwise(7).alias("value")
    )
    numbered_df = assign_ids(df, ["value"], start=2**40)

    ids, values = zip(*sorted(collect_tuples(numbered_df)))
    assert list(ids) == list(range(2**40, 2**40 + 4000))
    assert list(values) == sorted(values)
    assert max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ranks_match_native_windows_when_ties_span_blocks(
    skewed, any_block_count, within
):
    df = skewed.withColumn("bonus", when(col("step") > 100, col("step") % 3))
    score_order = [desc_nulls_last("value"), desc_nulls_last("bonus")]
    rank_window = Window.partitionBy(*within).orderBy(*score_order)
    row_number = (
        F.row_number().over(rank_window.orderBy(*score_order, "step")).alias("place")
    )

    expected_df = df.select(
        "*", rank().over(rank_window), dense_rank().over(rank_window), row_number
    )
    assert collect_tuples(
        with_ranks(df, ["value", "bonus"], within, ["step"])
    ) == collect_tuples(expected_df.orderBy(*within, "place"))


def test_size_estimate_includes_nested_fields(spark):
    text = repeat(lit("é"), 500)
    nested_df = spark.range(10).select(
        array(struct(text.alias("text")), struct(text.alias("text"))).alias("items")
    )
    assert 20_000 < sizing.measure(nested_df).size_bytes < 22_000
    assert sizing.measure(nested_df.where("false")).size_bytes == 0


@pytest.mark.parametrize(
    ("threshold", "limit"),
    [("-1", -1), ("512k", 2**19), ("100MB", 100 * 2**20), ("7b", 7)],
)
def test_fits_broadcast_respects_session_threshold(spark, threshold, limit):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert sizing.fits_broadcast(spark, limit) and not sizing.fits_broadcast(
            spark, limit + 1
        )


def test_role_playing_lookup_matches_two_left_joins(spark, skewed, either_size):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "name string, n int",
    )
    df = skewed.withColumn("other", when(col("step") % 2 == 0, "a"))
    result_df = lookup_join(
        df, lookup_df, ["name"], {"x_": [col("key")], "y_": [col("other")]}
    )

    expected_df = df.join(lookup_df.toDF("key", "x_n"), "key", "left").join(
        lookup_df.toDF("other", "y_n"), "other", "left"
    )
    assert collect_multiset(result_df) == collect_multiset(
        expected_df.select(*df.columns, "x_n", "y_n")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_over_size_limit_is_not_broadcast(spark, monkeypatch, hot_key):
    join_key = when(col("id") % 5 == 0, col("id")).otherwise(lit(hot_key))
    df = spark.range(0, 8000, 1, 64).select(join_key.alias("id"))
    lookup_df = spark.range(8000).withColumn("n", col("id"))
    assert "Broadcast" in get_executed_plan(lookup_join(df, lookup_df, ["id"]))

    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in get_executed_plan(lookup_join(df, lookup_df, ["id"]))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key(spark, as_if_large, hot_key):
    join_key = when(col("id") % 5 == 0, col("id")).otherwise(lit(hot_key))
    df = spark.range(0, 8000, 1, 64).select(join_key.alias("id"))
    lookup_df = spark.range(8000).withColumn("n", col("id"))
    assert max_partition_fraction(lookup_join(df, lookup_df, ["id"])) < 0.5


def test_semi_join_returns_each_matching_row_once(spark, skewed, either_size):
    filter_values = sizing.measure(
        spark.createDataFrame([("a",), ("a",), ("unused",)], "name string")
    )
    assert collect_multiset(
        semi_join_values(skewed, col("key"), filter_values)
    ) == collect_multiset(skewed.where("key = 'a'"))


@pytest.mark.parametrize(
    ("size", "page_sizes"),
    [(0, []), (25, [25]), (26, [25, 1]), (103, [25, 25, 25, 25, 3])],
)
def test_pagination_returns_all_rows_in_order(spark, as_if_large, size, page_sizes):
    df = spark.range(size).select(nullif(col("id") % 7, lit(3)).alias("value"))
    pages = sorted(paging.paginate(df, ["value"]).collect())

    assert [(page.page, len(page["items"])) for page in pages] == list(
        enumerate(page_sizes, start=1)
    )
    assert [item for page in pages for item in page["items"]] == df.orderBy(
        "value"
    ).collect()


def test_only_pages_spanning_range_partitions_are_reshuffled(spark, as_if_large):
    with mock.patch.object(
        paging, "paginate_numbered", wraps=paging.paginate_numbered
    ) as paginate_numbered_spy:
        pages_df = paging.paginate(spark.range(1003), ["id"], page_size=7)
    assert get_executed_plan(pages_df).count(" Exchange ") == 1
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        ids_by_page = [
            [item.id for item in page["items"]] for page in sorted(pages_df.collect())
        ]

    assert ids_by_page == [
        list(range(start, min(start + 7, 1003))) for start in range(0, 1003, 7)
    ]
    assert 0 < paginate_numbered_spy.call_args.args[0].count() <= 3 * 7


def test_repeated_lookup_is_lazy_and_shuffles_only_lookup_table(spark, as_if_large):
    df = spark.range(4000).withColumn(
        "key", when(col("id") % 3 == 0, col("id")).otherwise(7)
    )
    lookup_df = spark.range(3000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    with repeated_lookup(df, "key", table_bytes=10**6) as join:
        assert count_spark_jobs(spark, lambda: join(lookup_df)) == 0
        assert collect_multiset(join(lookup_df)) == collect_multiset(
            df.join(lookup_df, "key", "left")
        )
        assert get_executed_plan(join(lookup_df)).count("ENSURE_REQUIREMENTS") == 1
        assert max_partition_fraction(join(lookup_df)) < 0.45


@pytest.mark.parametrize(
    ("page", "expected"), [(1, range(25)), (401, range(10_000, 10_010)), (402, [])]
)
def test_get_page_handles_small_and_large_offsets(spark, page, expected):
    df = spark.range(10_010).repartition(3)
    assert collect_tuples(paging.get_page(df, ["id"], page)) == list(
        enumerate(expected, start=1)
    )


def test_get_page_rejects_page_zero(spark):
    with pytest.raises(ValueError, match="page must be at least 1"):
        paging.get_page(spark.range(1), ["id"], 0)


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain = {node: node + 1 for node in range(70)}
    cycle_with_tail = {100 + node: 101 + node for node in range(12)} | {112: 108}
    pointers_df = spark.createDataFrame(
        [*chain.items(), *cycle_with_tail.items(), (200, 200)], "node int, target int"
    )

    expected = [(node, 70, 70 - node) for node in chain] + [
        (node, None, None) for node in [*cycle_with_tail, 200]
    ]
    assert collect_multiset(resolve_pointer_chains(pointers_df)) == Counter(expected)


@pytest.mark.parametrize("edges_per_task", [0, 30, 1000])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    path = random.Random(5).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), *star, *star, (300, 300), (301, None)], "a int, b int"
    )

    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert collect_multiset(connected_components(edges_df, edges_per_task)) == Counter(
        expected
    )


def test_solver_matches_dense_solution_when_edges_span_blocks(spark):
    rng, size = np.random.default_rng(2), 100
    adjacency = rng.integers(1, 4, (size, size)) * (rng.random((size, size)) < 0.06)
    adjacency[0] = 1
    adjacency = np.triu(adjacency, 1) + np.triu(adjacency, 1).T
    dense_matrix = np.diag(adjacency.sum(axis=1) + 20.0) - adjacency
    rhs = rng.normal(size=size)
    entries = [
        (i, j, dense_matrix[i, j].item()) for i, j in np.argwhere(dense_matrix).tolist()
    ]
    matrix_df = spark.createDataFrame(entries, "node long, other long, weight double")
    rhs_df = spark.createDataFrame(enumerate(rhs.tolist()), "node long, target double")

    solution = [value for _, value in sorted(collect_tuples(solve(matrix_df, rhs_df)))]
    assert solution == pytest.approx(np.linalg.solve(dense_matrix, rhs), abs=1e-9)
    with pytest.raises(ArithmeticError):
        solve(matrix_df, rhs_df, max_steps=1)
