from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, try_to_date, when

from pitchmart.session import using_settings
from pitchmart.storage.scratch import get_shared_folder
from pitchmart.storage.tables import Store, replace_table
from tests.support import (
    collect_multiset,
    get_executed_plan,
    failing_commit,
    collect_tuples,
)


@pytest.fixture
def store(spark, output_dir):
    return Store(spark, output_dir)


def make_failing_df(spark):
    return spark.range(4).select(
        when(col("id") < 3, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_replace_can_read_from_target_table_and_retains_old_files(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    original_folders = table.folders()
    table.replace(table.read().select((col("id") + 10).cast("string").alias("text")))

    assert sorted(collect_tuples(table.read())) == [("10",), ("11",), ("12",)]
    assert table.superseded() == original_folders
    assert Path(original_folders[0]).exists()


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace({"good": spark.range(1), "bad": spark.range(2)})
    with pytest.raises(Exception, match="lost"):
        store.replace({"good": spark.range(5), "bad": lambda: make_failing_df(spark)})

    assert (store.read("good").count(), store.read("bad").count()) == (1, 2)
    assert store.write("good", spark.range(7)).count() == 7


def test_multi_table_replace_is_atomic_on_commit_failure(spark, store):
    store.replace({"grid": spark.range(1), "chart": spark.range(1)})
    with failing_commit("chart"):
        store.replace({"grid": spark.range(2), "chart": spark.range(2)})
    assert (store.read("grid").count(), store.read("chart").count()) == (1, 1)

    stored_tables = store.replace({"grid": spark.range(3), "chart": spark.range(3)})
    assert [df.count() for df in stored_tables.values()] == [3, 3]


def test_uncommitted_write_is_superseded_by_later_commit(spark, store):
    table = store.table("log")
    table.append(spark.range(1))
    uncommitted_write = table.stage(spark.range(2))
    assert table.superseded() == []

    table.append(spark.range(3))
    assert table.superseded() == [f"{table.path}/{uncommitted_write.name}"]
    assert table.read().count() == 4


def test_reading_missing_table_raises(store):
    assert not store.table("absent").exists()
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_labels_match_exactly_and_survive_compaction(spark, store):
    table = store.table("log")
    table.append(spark.range(2), "day-1")
    table.append(spark.range(3), "day-2")
    table.compact()

    assert [table.has(label) for label in ("day-1", "day-2", "1", "day")] == [
        True,
        True,
        False,
        False,
    ]
    assert (table.read().count(), len(table.folders())) == (5, 1)
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, store):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, value int")

    table = store.keyed_table("groups", ["key"])
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        make_df(("a", 6), (None, 7), (None, 7)),
        replacing=make_df(("b", 0), ("a", 0), (None, 0)),
    )
    table.upsert(make_df(("d", 8)))
    expected = Counter([("a", 6), (None, 7), (None, 7), ("c", 5), ("d", 8)])

    assert collect_multiset(table.read()) == expected
    assert spark.read.parquet(table.folders()[-1]).count() == 1
    table.compact()
    assert collect_multiset(table.read()) == expected
    table.upsert(make_df(("b", 9), ("c", 10)))
    assert collect_multiset(table.read()) == expected - Counter([("c", 5)]) + Counter(
        [("b", 9), ("c", 10)]
    )


def test_batch_key_lookup_handles_extreme_and_null_dates(spark, store, either_size):
    def make_df(*days):
        return spark.createDataFrame([(day,) for day in days], "key string").withColumn(
            "day", try_to_date("key")
        )

    table = store.table("days", cluster_by="day")
    table.replace(
        make_df(
            "0000-01-01",
            "1000-02-03",
            "2025-08-16",
            "2025-08-16",
            "+12345-01-01",
            "TBC",
            None,
        )
    )
    matched_df = table.rows_for(
        make_df("0000-01-01", "2025-08-16", "+12345-01-01", None, None, "new"), ["key"]
    )

    assert Counter(row.key for row in matched_df.select("key").collect()) == Counter(
        ["0000-01-01", "2025-08-16", "2025-08-16", "+12345-01-01", None]
    )
    plan = get_executed_plan(table.rows_for(make_df("2025-08-16", "2001"), ["key"]))
    assert (
        "LessThanOrEqual(day,2025-08-16)" in plan
        and "In(day, [2001-01-01,2025-08-16])" in plan
    )


def test_partitioned_table_preserves_column_order_and_supports_pruning(
    spark, output_dir
):
    df = spark.range(6).select((col("id") % 2).alias("side"), "id")
    stored_df = replace_table(df, output_dir, partition_by=["side"])

    assert collect_multiset(stored_df) == collect_multiset(df)
    assert "PartitionFilters: [isnotnull(side" in get_executed_plan(
        stored_df.where("side = 1")
    )


def session_without_shared_folder(master: str):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_outputs_default_to_shared_folder(spark):
    assert Store(spark).path.startswith(get_shared_folder(spark))
    assert Store(spark).path != Store(spark).path


def test_temporary_settings_are_restored(spark):
    with using_settings(
        spark, {"spark.sql.shuffle.partitions": "9", "spark.pitchmart.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "9"
    assert spark.conf.get("spark.pitchmart.trial", None) is None
