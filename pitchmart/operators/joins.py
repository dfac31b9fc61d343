"""Joins against lookup tables of unknown size, and null-safe joins."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    element_at,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pitchmart.operators.profile import union_all
from pitchmart.operators.sizing import (
    SizedTable,
    fits_broadcast,
    measure,
    estimate_table_bytes,
)
from pitchmart.session import shuffle_partitions
from pitchmart.storage.scratch import checkpoint

BUCKETS_PER_TASK = 64
# Salted keys hash to arbitrary tasks, so each must be much smaller than a task for the load to balance.
SALTS_PER_TASK = 16
# Keys are tiered by log frequency, so the number of tiers barely grows with the data.
LEVELS_PER_DOUBLING = 4
TIERS_PER_LEVEL = 32

# Maps an output column prefix to the join key expressions looked up under that prefix.
Roles = Mapping[str, Sequence[Column]]


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on same-named columns, treating nulls as equal, as `groupBy` does. Keeps the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join_values(rows: DataFrame, value: Column, lookup: SizedTable) -> DataFrame:
    """Keep rows whose `value` is in the first column of `lookup`. Avoids a shuffle if `lookup` can be broadcast."""
    values_df = lookup.rows.select(col(lookup.rows.columns[0]).alias("_listed"))
    strategy = (
        "broadcast" if fits_broadcast(rows.sparkSession, lookup.size_bytes) else "merge"
    )
    return rows.join(values_df.hint(strategy), value == col("_listed"), "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    roles: Roles | None = None,
) -> DataFrame:
    """Left-join a lookup table that is smaller than `rows` but grows with them.

    The table is materialized once and measured. If it is small enough it is broadcast, and `rows`
    are not shuffled. Otherwise this falls back to a sort-merge join with hot keys salted.
    Detecting hot keys takes an extra pass over `rows`, so checkpoint them first if they are expensive.

    By default `keys` are matched to columns of the same name. Use `roles` to match other
    expressions, or to join the same table several times, e.g. for the home and away teams.
    """
    roles = roles or {"": [col(key) for key in keys]}
    table, size_bytes = table if isinstance(table, SizedTable) else measure(table)
    if fits_broadcast(rows.sparkSession, size_bytes):
        return plain_lookup_join(rows, broadcast(table), keys, roles)
    salt_counts = {} if rows.isStreaming else _plan_hot_bucket_salts(rows, roles)
    return _salted_join(rows, table, keys, roles, salt_counts, "merge")


class LookupKeyUsage:
    """Frequencies of the keys `rows` look up in `roles`, for pruning mostly unused tables such as a name directory.

    Keys are counted once, and only if a table is too large to broadcast in full.
    """

    def __init__(self, rows: DataFrame, roles: Roles):
        self.rows = rows
        self.roles = roles

    def lookup_join(
        self, rows: DataFrame, table: DataFrame | SizedTable, keys: Sequence[str]
    ) -> DataFrame:
        """Run `lookup_join` on the counted rows, or on any rows that use a subset of their keys.

        A large table is first pruned to the referenced keys, so `rows` are shuffled only if it is still too large
        to broadcast. In that case a shuffle hash join avoids the sort, as long as one partition of the table fits.
        """
        return self._join(rows, self._part_in_use(rows, table, keys), keys)

    def tiered_join(
        self, table: DataFrame | SizedTable, keys: Sequence[str]
    ) -> DataFrame:
        """Run `lookup_join` on the counted rows, broadcasting only the most frequent keys if not all of them fit.

        A row is then shuffled only for the roles in which its key is rare. The input is scanned once per
        combination of such roles, so it should be cheap to read.
        """
        table = self._part_in_use(self.rows, table, keys)
        min_tier = (
            self._lowest_broadcast_tier(table.rows, keys)
            if _exceeds_broadcast_limit(self.rows, table)
            else None
        )
        if min_tier is None:
            return self._join(self.rows, table, keys)
        frequent_hashes = broadcast(
            self._counts.where(_frequency_tier() >= min_tier).select("_hash")
        )

        def split_by_frequency(
            df: DataFrame, key: Sequence[Column | str]
        ) -> list[DataFrame]:
            return [
                df.join(frequent_hashes, xxhash64(*key) == col("_hash"), how)
                for how in ("left_semi", "left_anti")
            ]

        frequent_lookup, rare_lookup = map(
            measure, split_by_frequency(table.rows, keys)
        )
        salt_counts = _plan_salts_from_key_counts(
            self._counts.where(_frequency_tier() < min_tier)
        )
        strategy = _choose_shuffle_strategy(rare_lookup)

        def join_group(rows: DataFrame, rare_roles: Roles) -> DataFrame:
            shuffled_df = _salted_join(
                rows, rare_lookup.rows, keys, rare_roles, salt_counts, strategy
            )
            frequent_roles = {
                prefix: key
                for prefix, key in self.roles.items()
                if prefix not in rare_roles
            }
            return plain_lookup_join(
                shuffled_df, broadcast(frequent_lookup.rows), keys, frequent_roles
            )

        groups: list[tuple[DataFrame, Roles]] = [(self.rows, {})]
        for prefix, key in self.roles.items():
            groups = [
                subgroup
                for rows, rare_roles in groups
                for subgroup in zip(
                    split_by_frequency(rows, key),
                    [rare_roles, {**rare_roles, prefix: key}],
                )
            ]
        return union_all(join_group(*group) for group in groups)

    def _part_in_use(
        self, rows: DataFrame, table: DataFrame | SizedTable, keys: Sequence[str]
    ) -> SizedTable:
        table = table if isinstance(table, SizedTable) else measure(table)
        if not _exceeds_broadcast_limit(rows, table):
            return table
        return measure(
            table.rows.join(
                self._counts.hint("merge"), xxhash64(*keys) == col("_hash"), "left_semi"
            )
        )

    def _join(
        self, rows: DataFrame, table: SizedTable, keys: Sequence[str]
    ) -> DataFrame:
        if not _exceeds_broadcast_limit(rows, table):
            return lookup_join(rows, table, keys, self.roles)
        return _salted_join(
            rows,
            table.rows,
            keys,
            self.roles,
            _plan_salts_from_key_counts(self._counts),
            _choose_shuffle_strategy(table),
        )

    def _lowest_broadcast_tier(
        self, table: DataFrame, keys: Sequence[str]
    ) -> int | None:
        """Return the lowest tier such that key hashes and lookup rows at or above it together fit in a broadcast."""
        hash_sizes = self._counts.groupBy(_frequency_tier()).agg(
            estimate_table_bytes(self._counts.select("_hash")).alias("size")
        )
        referenced_df = table.join(
            self._counts.select("_hash", _frequency_tier()).hint("merge"),
            xxhash64(*keys) == col("_hash"),
        )
        tier_sizes = (
            referenced_df.groupBy("_tier")
            .agg(estimate_table_bytes(table).alias("size"))
            .unionByName(hash_sizes)
        )
        min_tier, total_bytes = None, 0
        for tier, tier_bytes in sorted(
            tier_sizes.groupBy("_tier").sum("size").collect(), reverse=True
        ):
            total_bytes += tier_bytes
            if not fits_broadcast(table.sparkSession, total_bytes):
                break
            min_tier = tier
        return min_tier

    @cached_property
    def _counts(self) -> DataFrame:
        key_hashes = array(*(xxhash64(*key) for key in self.roles.values()))
        return checkpoint(
            self.rows.select(explode(key_hashes).alias("_hash"))
            .groupBy("_hash")
            .count()
        )


def plain_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], roles: Roles
) -> DataFrame:
    """Return the same result as `lookup_join` using ordinary left joins, without triggering a Spark job.

    Intended for input that is already aggregated to about one row per key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    for prefix, probe_keys in roles.items():
        lookup_df = table.toDF(
            *(key_aliases.get(column, prefix + column) for column in table.columns)
        )
        conditions = [
            probe_key == col(key)
            for probe_key, key in zip(probe_keys, key_aliases.values(), strict=True)
        ]
        rows = rows.join(lookup_df, conditions, "left").drop(*key_aliases.values())
    return rows


def lazy_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    roles: Roles,
    spread_by: Sequence[str],
) -> DataFrame:
    """Build a lazy `lookup_join` for use in a view. Hot keys are detected each time the view is queried.

    Rows with hot keys are salted by a hash of the `spread_by` columns. Fewer than two buckets per task
    and role can be hot, which bounds the size of the broadcast hot bucket list.
    """
    bucket_sizes = _count_rows_per_bucket(rows, roles)
    rows_per_task = (
        bucket_sizes.agg(F.sum("count")).scalar()
        / shuffle_partitions(rows.sparkSession)
        / len(roles)
    )
    bucket_shares = bucket_sizes.select(
        col("bucket").alias("_hot"), (col("count") / rows_per_task).alias("share")
    )
    hot_buckets = bucket_shares.where("share > 0.5").select(
        "_hot", ceil(col("share") * SALTS_PER_TASK).alias("_pieces")
    )

    def with_salt_count(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        return df.join(
            broadcast(hot_buckets), _bucket_for_key(rows, key) == col("_hot"), "left"
        ).fillna(1, ["_pieces"])

    exploded_salts = explode(sequence(lit(0), col("_pieces") - 1)).alias("_piece")
    replicated_df = with_salt_count(table, keys).select(*table.columns, exploded_salts)
    for prefix, key in roles.items():
        salted_df = with_salt_count(rows, key).select(
            *rows.columns, pmod(xxhash64(*spread_by), "_pieces").alias("_salt")
        )
        rows = plain_lookup_join(
            salted_df, replicated_df, [*keys, "_piece"], {prefix: [*key, col("_salt")]}
        ).drop("_salt")
    return rows


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, table_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that runs `lookup_join` on `key` against tables of at most `table_bytes`.

    If the tables are too large to broadcast, the materialized `rows` are salted, shuffled and sorted only once.
    """
    if fits_broadcast(rows.sparkSession, table_bytes):
        yield lambda table: rows.join(broadcast(table), key, "left")
        return
    salt_count = _salt_count_for_key(
        rows, [key], _plan_hot_bucket_salts(rows, {"": [col(key)]})
    )
    salted_df = rows.withColumn("_piece", pmod(F.hash(*rows.columns), salt_count))
    num_partitions = shuffle_partitions(rows.sparkSession)
    partitioned_df = (
        salted_df.repartition(num_partitions, key, "_piece")
        .sortWithinPartitions(key, "_piece")
        .persist()
    )

    def join_lookup(table: DataFrame) -> DataFrame:
        replicated_df = table.withColumn(
            "_piece", explode(sequence(lit(0), salt_count - 1))
        )
        return partitioned_df.join(
            replicated_df.hint("merge"), [key, "_piece"], "left"
        ).drop("_piece")

    try:
        yield join_lookup
    finally:
        partitioned_df.unpersist()


def _exceeds_broadcast_limit(rows: DataFrame, table: SizedTable) -> bool:
    """Return whether `table` is too large to broadcast. False for streaming `rows`, whose keys cannot be counted."""
    return not (rows.isStreaming or fits_broadcast(rows.sparkSession, table.size_bytes))


def _choose_shuffle_strategy(table: SizedTable) -> str:
    spark = table.rows.sparkSession
    return (
        "shuffle_hash"
        if fits_broadcast(spark, table.size_bytes // shuffle_partitions(spark))
        else "merge"
    )


def _frequency_tier() -> Column:
    """Return a counted key's frequency tier. Keys of similar frequency are spread over several tiers by hash."""
    level = floor(LEVELS_PER_DOUBLING * log2("count"))
    return (level * TIERS_PER_LEVEL + pmod("_hash", lit(TIERS_PER_LEVEL))).alias(
        "_tier"
    )


def _bucket_for_key(rows: DataFrame, key: Sequence[Column | str]) -> Column:
    return _bucket_for_hash(rows, xxhash64(*key))


def _bucket_for_hash(rows: DataFrame, key_hash: Column) -> Column:
    return pmod(
        key_hash, lit(BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession))
    ).cast("int")


def _count_rows_per_bucket(rows: DataFrame, roles: Roles) -> DataFrame:
    buckets_df = rows.select(
        explode(array(*(_bucket_for_key(rows, key) for key in roles.values()))).alias(
            "bucket"
        )
    )
    return buckets_df.groupBy("bucket").count()


def _plan_hot_bucket_salts(rows: DataFrame, roles: Roles) -> dict[int, int]:
    """Return the salt count for each hash bucket that holds more than half an average task's rows.

    The number of buckets depends on the number of tasks, not on the data volume.
    """
    return _plan_salts_from_bucket_sizes(_count_rows_per_bucket(rows, roles))


def _plan_salts_from_key_counts(key_counts: DataFrame) -> dict[int, int]:
    return _plan_salts_from_bucket_sizes(
        key_counts.groupBy(_bucket_for_hash(key_counts, col("_hash"))).sum("count")
    )


def _plan_salts_from_bucket_sizes(bucket_sizes: DataFrame) -> dict[int, int]:
    size_by_bucket = dict(bucket_sizes.collect())
    rows_per_task = sum(size_by_bucket.values()) / shuffle_partitions(
        bucket_sizes.sparkSession
    )
    hot_buckets = {
        bucket: size
        for bucket, size in size_by_bucket.items()
        if size > rows_per_task / 2
    }
    return {
        bucket: math.ceil(size / rows_per_task * SALTS_PER_TASK)
        for bucket, size in hot_buckets.items()
    }


def _salt_count_for_key(
    rows: DataFrame, key: Sequence[Column | str], salt_counts: Mapping[int, int]
) -> Column:
    """Return the number of salts for the key's bucket, or 1 if the bucket is not hot."""
    if not salt_counts:
        return lit(1)
    bucket, hot_buckets = _bucket_for_key(rows, key), [
        lit(bucket) for bucket in salt_counts
    ]
    salt_count_map = map_from_arrays(
        array(hot_buckets), lit(list(salt_counts.values()))
    )
    # Map lookups in Spark are linear scans, so check set membership first to skip buckets that are not hot.
    return when(bucket.isin(hot_buckets), element_at(salt_count_map, bucket)).otherwise(
        1
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    roles: Roles,
    salt_counts: Mapping[int, int],
    strategy: str,
) -> DataFrame:
    """Left-join after salting the rows in hot buckets and replicating their lookup rows once per salt."""
    if not salt_counts:
        return plain_lookup_join(rows, table.hint(strategy), keys, roles)
    # The salt does not depend on row order, so a retried task assigns the same salts.
    probe_keys = [probe_key for key in roles.values() for probe_key in key]
    salted_df = rows.withColumn("_salt", F.hash(spark_partition_id(), *probe_keys))
    replicated_df = table.withColumn(
        "_piece",
        explode(sequence(lit(0), _salt_count_for_key(rows, keys, salt_counts) - 1)),
    )
    salted_roles = {
        prefix: [*key, pmod("_salt", _salt_count_for_key(rows, key, salt_counts))]
        for prefix, key in roles.items()
    }
    return plain_lookup_join(
        salted_df, replicated_df.hint(strategy), [*keys, "_piece"], salted_roles
    ).drop("_salt")
