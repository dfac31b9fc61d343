"""Read and write relational tables with a numeric primary key, stored in a database or as Parquet extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap JDBC parallelism: a database supports far fewer connections than a cluster has cores.
MAX_CONNECTIONS = 32
JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
BACKTICK_JDBC_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:")


def read_relational(
    spark: SparkSession,
    location: str,
    table: str,
    schema: StructType,
    key: str = "id",
    options: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table with the given schema. `location` is a JDBC URL or a directory of extracts.

    JDBC reads are range-partitioned on `key`, with bounds queried from the database. The first and last
    partitions are unbounded, so every row is read exactly once regardless of gaps in the key. `options` are
    passed to Spark's JDBC reader, e.g. for credentials or to override `numPartitions`. `rename` maps database
    column names to schema column names. Raises ValueError if the database table lacks a schema column.
    """
    if not location.startswith("jdbc:"):
        return spark.read.schema(schema).parquet(f"{location}/{table}.parquet")

    def read_jdbc(**read_options) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            **{"url": location, **JDBC_OPTIONS, **read_options, **(options or {})},
        )

    # Quote the key using the database's own casing, because databases fold unquoted identifiers differently.
    table_df = read_jdbc(dbtable=table)
    quote = "`" if location.startswith(BACKTICK_JDBC_PREFIXES) else '"'
    quoted_key = (
        quote
        + {name.lower(): name for name in table_df.columns}.get(key.lower(), key)
        + quote
    )
    min_key, max_key = read_jdbc(
        query=f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {table}"
    ).first()
    if min_key is None:
        return _conform_to_schema(table_df, schema, rename)
    num_partitions = min(MAX_CONNECTIONS, spark.sparkContext.defaultParallelism)
    partitioned_df = read_jdbc(
        dbtable=table,
        partitionColumn=key,
        lowerBound=min_key,
        upperBound=max_key,
        numPartitions=num_partitions,
    )
    return _conform_to_schema(partitioned_df, schema, rename)


def write_relational(
    df: DataFrame, jdbc_url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Drop and recreate a database table from materialized data. `options` are passed to Spark's JDBC writer.

    Tasks insert in parallel, each in its own transaction. A task retried after committing would
    insert duplicates, so the row count is validated afterwards and a mismatch raises RuntimeError.
    """
    jdbc_options = {
        "url": jdbc_url,
        "numPartitions": MAX_CONNECTIONS,
        **JDBC_OPTIONS,
        **(options or {}),
    }
    df.write.save(format="jdbc", mode="overwrite", dbtable=table, **jdbc_options)

    count_df = df.sparkSession.read.load(
        format="jdbc", query=f"SELECT COUNT(*) AS written FROM {table}", **jdbc_options
    )
    written_count = count_df.first()[0]
    expected_count = df.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{table} holds {written_count} rows instead of {expected_count}; run the load again"
        )


def _conform_to_schema(
    df: DataFrame, schema: StructType, rename: Mapping[str, str] | None
) -> DataFrame:
    def get_missing_columns(source_df: DataFrame) -> list[str]:
        return [
            name
            for name in schema.names
            if name.lower() not in map(str.lower, source_df.columns)
        ]

    df = df.withColumnsRenamed(
        {
            old: new
            for old, new in (rename or {}).items()
            if new in get_missing_columns(df)
        }
    )
    if get_missing_columns(df):
        raise ValueError(
            f"the database table has no column {', '.join(get_missing_columns(df))}"
        )
    return df.to(schema)
