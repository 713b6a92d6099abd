"""Skew-resistant lags, running totals, ranks and medians.

A window function sends all rows of a key to one task, and a hot key may hold much of a table. To
avoid this, rows are first split into range buckets of roughly equal size using sampled boundaries.
Windows run per key and bucket, with any required state carried over from earlier buckets. Sampling
only affects load balancing: results are exact for any choice of boundaries.

Sort order is ascending with nulls first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from footfall.functions.evaluation import optimizer_barrier
from footfall.operators.joins import null_safe_join
from footfall.runtime.parallel import broadcast_if_small
from footfall.runtime.session import shuffle_partitions
from footfall.runtime.workspace import (
    materialize,
    materialize_with_total,
    materialize_to_parquet,
)

BUCKET = "_piece"
_COPY = "_copy"

# Several buckets per shuffle partition even out hash partitioning. MAX_BUCKETS caps the sample at
# about a million sort keys, and the boundaries sent to every task at a sixteenth of that.
MIN_PIECE_ROWS = 10_000
BUCKETS_PER_PARTITION = 8
MAX_BUCKETS = 2**16
SAMPLES_PER_PIECE = 16
# Up to this many rows, summing in a single task is faster than launching the bucketing jobs.
MAX_UNCUT_TOTAL_ROWS = 200_000


@dataclass(frozen=True, eq=False)
class RangeBuckets:
    """A DataFrame split into range buckets by sort key."""

    rows: DataFrame
    """The input with a ``BUCKET`` column that is non-decreasing in sort order."""
    count: int
    cuts: Column
    """Bucket boundaries: the sort key of the last row in each bucket except the final one."""

    @property
    def row_before(self) -> Column:
        """The sort key of the previous bucket's last row; null in the first bucket."""
        return get(self.cuts, col(BUCKET) - 1)

    @property
    def last_row(self) -> Column:
        """The sort key of the current bucket's last row; null in the final bucket."""
        return get(self.cuts, col(BUCKET))


def bucket_by_range(
    rows: DataFrame, order: Sequence[str], size: int | None = None
) -> RangeBuckets:
    """Split rows into balanced range buckets. Planning takes one scan, whether or not ``size`` is given."""
    sort_key = struct(*order)
    keys_df = rows.select(sort_key.alias("place"))
    key_count = size
    if size is None:
        # Sample at the rate needed for the smallest buckets, and estimate the row count from that.
        keys_df, key_count = materialize_with_total(
            keys_df.sample(SAMPLES_PER_PIECE / MIN_PIECE_ROWS, 2**40), lit(1)
        )
        size = key_count * MIN_PIECE_ROWS // SAMPLES_PER_PIECE
    num_partitions = shuffle_partitions(rows.sparkSession)
    target_buckets = min(
        size // MIN_PIECE_ROWS, num_partitions * BUCKETS_PER_PARTITION, MAX_BUCKETS
    )
    if target_buckets < 2:
        null_boundaries = array(lit(None).cast(keys_df.schema["place"].dataType))
        return RangeBuckets(rows.withColumn(BUCKET, lit(0)), 1, null_boundaries)

    boundaries_df = materialize(
        _select_boundaries(
            keys_df.sample(target_buckets * SAMPLES_PER_PIECE / key_count, seed=0)
        )
    )
    num_boundaries, num_hot_keys = boundaries_df.select(
        F.size("cuts"), F.size("masses")
    ).first()
    if num_hot_keys and _COPY not in order:
        # A hot sort key fills a whole bucket. Materialize its rows with unique IDs so they can be split.
        is_hot_key = array_contains(boundaries_df.select("masses").scalar(), sort_key)
        hot_rows_df = materialize_to_parquet(
            rows.filter(is_hot_key).withColumn(_COPY, monotonically_increasing_id())
        )
        numbered_df = (
            rows.filter(~is_hot_key)
            .withColumn(_COPY, lit(0).cast("bigint"))
            .union(hot_rows_df)
        )
        buckets = bucket_by_range(numbered_df, [*order, _COPY], size)
        return replace(buckets, rows=buckets.rows.drop(_COPY))

    # Binary search for the number of boundaries below each row, using one projection per step.
    boundaries = boundaries_df.select("cuts").scalar()
    rows = rows.withColumn(BUCKET, lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = col(BUCKET) + 2**bit
        rows = rows.withColumn(
            BUCKET,
            when(get(boundaries, candidate - 1) < sort_key, candidate).otherwise(
                col(BUCKET)
            ),
        )
    # Stop predicate pushdown from inlining the search steps, which would blow up the expression size.
    return RangeBuckets(
        rows.withColumn(BUCKET, optimizer_barrier(col(BUCKET))),
        num_boundaries + 1,
        boundaries,
    )


def _select_boundaries(sample_df: DataFrame) -> DataFrame:
    """Return one row of evenly spaced sample keys (``cuts``) and hot keys selected repeatedly (``masses``)."""
    sorted_keys = sort_array(collect_list("place"))
    candidates = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_PIECE == 0
    )

    def equals_next(boundary: Column, index: Column) -> Column:
        return boundary.eqNullSafe(get("picked", index + 1))

    return sample_df.agg(candidates.alias("picked")).select(
        F.filter("picked", lambda boundary, index: ~equals_next(boundary, index)).alias(
            "cuts"
        ),
        array_distinct(F.filter("picked", equals_next)).alias("masses"),
    )


def with_lag(
    rows: DataFrame, key: str, order: Sequence[str], **lag_cols: str
) -> DataFrame:
    """Add values from the previous row with the same key, or null on the key's first row.

    Each keyword maps a new column name to the column in ``order`` to lag.
    """
    buckets = bucket_by_range(rows, [key, *order])
    bucket_window = Window.partitionBy(key, BUCKET).orderBy(*order)
    key_spans_boundary = buckets.row_before[key].eqNullSafe(col(key))
    is_first_in_bucket = row_number().over(bucket_window) == 1
    return buckets.rows.withColumns(
        {
            name: when(~is_first_in_bucket, lag(source).over(bucket_window)).when(
                key_spans_boundary, buckets.row_before[source]
            )
            for name, source in lag_cols.items()
        }
    ).drop(BUCKET)


def with_running_total(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the running total of a non-null ``weight`` within each group, including the current row.

    The input is read several times, so materialize it first.
    """
    row_count = rows.count()
    buckets = bucket_by_range(
        rows, [*by, *order], row_count if row_count > MAX_UNCUT_TOTAL_ROWS else 0
    )
    cumulative_window = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = buckets.rows.withColumn(name, F.sum(weight).over(cumulative_window))
    if buckets.count > 1:
        totals_df = null_safe_join(
            totals_df, _bucket_offsets(buckets, by, weight), [*by, BUCKET], "left"
        )
        totals_df = totals_df.withColumn(name, col(name) + coalesce("_carried", lit(0)))
    return totals_df.select(*rows.columns, name)


def _bucket_offsets(
    pieces: RangeBuckets, by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the running total carried into each bucket from earlier buckets.

    Only the group at a boundary can span it, so the result has at most one row per bucket, and
    ``MAX_BUCKETS`` bounds the broadcast size.
    """
    boundary_groups_df = pieces.rows
    for key in by:
        boundary_groups_df = boundary_groups_df.filter(
            pieces.last_row[key].eqNullSafe(col(key))
        )
    offset = F.sum(F.sum(weight)).over(Window.partitionBy(*by).orderBy(BUCKET))
    offsets_df = boundary_groups_df.groupBy(*by, BUCKET).agg(offset.alias("_carried"))
    return broadcast(offsets_df.withColumn(BUCKET, col(BUCKET) + 1))


def with_global_row_number(
    rows: DataFrame, *order: Column, name: str = "place"
) -> DataFrame:
    """Add a 1-based global row number, ordered by the given expressions."""
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order)}
    keyed_df = materialize(rows.withColumns(sort_keys))
    return with_running_total(keyed_df, [], list(sort_keys), lit(1), name).drop(
        *sort_keys
    )


def sort_by_measure_desc(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``key`` in code-point order with nulls last."""
    return rows.orderBy(desc(measure), asc_nulls_last(key))


def rank_by_measure(rows: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort rows as in :func:`sort_by_measure_desc` and add their 1-based rank as ``place``."""
    return with_global_row_number(
        rows, -col(measure), col(key).isNull(), col(key)
    ).orderBy("place")


def get_top_n_rows(rows: DataFrame, count: int, *order: Column) -> DataFrame:
    """Return the top ``count`` rows, for counts in the thousands. The ordering must have no ties.

    A plain ``orderBy().limit()`` sends that many rows from every partition to a single node. Here,
    each partition's candidates are first merged in a small number of intermediate tasks.
    """
    position_in_partition = monotonically_increasing_id() % 2**33
    candidates_df = rows.sortWithinPartitions(*order).filter(
        position_in_partition < count
    )
    num_merge_tasks = math.isqrt(shuffle_partitions(rows.sparkSession))
    return candidates_df.repartition(num_merge_tasks).orderBy(*order).limit(count)


def preview_rows(rows: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the rows with the lowest keys as a deterministic preview, without a full sort."""
    return rows.orderBy(key).limit(count)


def describe_values(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``min``, ``mean``, exact ``median`` and ``max`` of non-null values per group.

    Avoids Spark's built-in exact median, which holds a group's distinct values in one task's memory.
    """
    non_null_df = rows.filter(col(value_col).isNotNull())
    counts_df = materialize_to_parquet(
        non_null_df.groupBy(*by, value_col).agg(F.count("*").alias("_n"))
    )
    cumulative_df = with_running_total(counts_df, by, [value_col], col("_n"), "_last")
    group_sizes_df = broadcast_if_small(
        counts_df.groupBy(*by).agg(F.sum("_n").alias("_size"))
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_last") >= position, col(value_col)))

    lower = value_at(shiftright(col("_size") + 1, 1))
    upper = value_at(shiftright(col("_size"), 1) + 1)
    return (
        null_safe_join(cumulative_df, group_sizes_df, by)
        .groupBy(*by)
        .agg(
            F.sum("_n").alias("count"),
            F.min(value_col).alias("min"),
            (F.sum(col(value_col).cast("double") * col("_n")) / F.sum("_n")).alias(
                "mean"
            ),
            (lower / 2 + upper / 2).alias("median"),
            F.max(value_col).alias("max"),
        )
    )
