"""Helpers for concurrent jobs, size-aware broadcast joins and repartitioning."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.runtime.workspace import materialize_with_total

BROADCAST_BYTES = 32 * 2**20
CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is within ``max_bytes``.

    Larger tables get a sort-merge join hint, so adaptive query execution can split skewed partitions.
    """
    lookup_df, size_bytes = materialize_with_total(
        lookup_df, _estimate_size_bytes(struct("*"), lookup_df.schema)
    )
    return lookup_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            data_size = octet_length(value)
        case StructType():
            data_size = sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        case ArrayType(elementType=element_type):
            data_size = aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _estimate_size_bytes(x, element_type),
            )
        case MapType():
            data_size = octet_length(to_json(value))
        case _:
            return lit(8)
    return 8 + coalesce(data_size, lit(0))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with too few partitions so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)
