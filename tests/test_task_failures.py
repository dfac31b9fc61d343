"""Results stay correct when tasks fail midway and their retries see the rows in a different order."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pitchmart.operators.joins import lookup_join
from pitchmart.operators.numbering import assign_ids
from pitchmart.operators.sizing import measure
from pitchmart.operators.windows import partition_into_blocks
from pitchmart.storage.tables import replace_table
from tests.support import collect_multiset, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def inject_task_failures(df):
    """Return the same rows, failing each task's first attempt after it emits half a batch."""

    def fail_once_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise RuntimeError("simulated loss of an executor")
            yield batch[::-1]

    return df.mapInArrow(fail_once_then_reverse, df.schema)


@pytest.fixture
def rows(spark):
    key = when(col("id") % 3 == 0, col("id") % 50).otherwise(7)
    return spark.range(0, 3000, 1, 4).select(
        key.alias("key"), (col("id") % 5).alias("value")
    )


def test_ids_have_no_gaps_or_duplicates(rows):
    rows_with_ids = sorted(
        collect_tuples(
            inject_task_failures(
                assign_ids(inject_task_failures(rows), ["key", "value"])
            )
        )
    )
    assert rows_with_ids == [
        (row_id, *row)
        for row_id, row in enumerate(sorted(collect_tuples(rows)), start=1)
    ]


def test_running_sums_count_each_row_once(rows):
    result_df = partition_into_blocks(
        inject_task_failures(rows), ["key"], ["value"]
    ).with_running_sums(total="value")
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    assert collect_multiset(inject_task_failures(result_df)) == collect_multiset(
        rows.withColumn("total", F.sum("value").over(cumulative_window))
    )


def test_salted_lookup_join_returns_each_row_once(spark, rows):
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert collect_multiset(
        lookup_join(inject_task_failures(rows), lookup_df, ["key"])
    ) == collect_multiset(rows.join(lookup_df, "key", "left"))


def test_measured_size_excludes_failed_attempts(rows):
    assert measure(inject_task_failures(rows)).size_bytes == measure(rows).size_bytes


def test_table_write_discards_rows_from_failed_attempts(rows, output_dir):
    assert collect_multiset(
        replace_table(inject_task_failures(rows), output_dir)
    ) == collect_multiset(rows)
