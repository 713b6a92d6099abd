"""Join and union helpers shared by the analyses."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)

from footfall.runtime.session import shuffle_partitions
from footfall.runtime.workspace import materialize

# A hot key gets one salt per average shuffle partition's worth of rows, subject to this minimum.
MIN_ROWS_PER_SALT = 10_000


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in any order, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does.

    The key columns come from ``left``, so ``how`` must be an inner or left join type.
    """
    if not keys:
        raise ValueError("a join needs at least one key")
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Inner join with a large lookup table, salting hot keys to reduce skew.

    Adaptive query execution detects skew by compressed size, so it can miss many identical rows.
    Instead, ``count`` names a lookup column with the row count per key. It affects only load
    balancing, never the result. The lookup is read more than once, so materialize it first.
    """
    rows_per_partition = lookup_df.agg(F.sum(count)).scalar() / shuffle_partitions(
        rows.sparkSession
    )
    rows_per_salt = greatest(lit(MIN_ROWS_PER_SALT), rows_per_partition)
    hot_keys_df = materialize(
        lookup_df.select(
            *keys, ceil(col(count) / rows_per_salt).alias("_salts")
        ).filter(col("_salts") > 1)
    )
    if hot_keys_df.isEmpty():
        return rows.join(lookup_df, list(keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: the number of hot keys is roughly bounded by the shuffle partition count.
        return (
            df.join(broadcast(hot_keys_df), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Salt by input partition ID, which, unlike row position, is stable across task retries.
    num_salts = coalesce("_salts", lit(1))
    row_salt = spark_partition_id() % num_salts
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup_df, exploded_salts), [*keys, "_salt"])
        .drop("_salt")
    )


def combine_single_rows(*tables: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Empty inputs contribute nulls."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
