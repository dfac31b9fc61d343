"""Helpers shared by the tests."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from pitchmart import crosscheck, schemas
from pitchmart.session import using_settings
from pitchmart.storage.tables import Table

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_landed_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence] = ()
) -> None:
    """Atomically add a Parquet file to a landing table, so a running stream never reads a partial file."""
    schema = to_arrow_schema(schemas.LANDED_TABLES[table])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(arrow_table, table_dir.parent / f".{filename}")
    (table_dir.parent / f".{filename}").rename(table_dir / filename)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as text."""
    with using_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[-1] for row in df.select("*", spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


@contextmanager
def failing_commit(table_name: str, label: str = "") -> Iterator[None]:
    """Inject a failure just before a write to the table is committed, and assert that the block raises it."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, staged) -> None:
        if table.path.endswith(f"/{table_name}") and staged.label.startswith(label):
            raise RuntimeError("simulated stop")
        original_commit(table, staged)

    with mock.patch.object(Table, "commit", commit_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def run_sql(sql: str, data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in schemas.LANDED_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.execute(sql)


def get_reference_rows(query_name: str, data_dir: Path | str) -> list[tuple]:
    return run_sql(crosscheck.build_statement(query_name), data_dir).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order and small floating-point differences."""
    cursor = run_sql(sql, data_dir)
    columns = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in actual_df.dtypes
    ]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in cursor.description]

    actual, expected = (
        sorted(rows, key=_sort_key)
        for rows in (collect_tuples(actual_df), cursor.fetchall())
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not all(map(_values_match, got, wanted))
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
