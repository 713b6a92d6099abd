"""Seeded splits, samples and folds of exact size, for DataFrames with a unique key.

``randomSplit`` and ``sampleBy`` return approximate sizes, and the rows they select depend on the
partitioning. Here each row's key determines a random sort key, and the lowest are held out.

The full table is never sorted or shuffled. A histogram of sort keys locates the bucket containing
the holdout threshold, and only the keys in that bucket are sorted. Sort keys are uniformly
distributed, so buckets are balanced regardless of data skew.
"""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from footfall.domain import SEED
from footfall.functions.seeded import SeededRandom
from footfall.operators.ordered import with_running_total
from footfall.runtime.parallel import broadcast_if_small
from footfall.runtime.workspace import materialize, materialize_with_total

TRAIN, TEST = "train", "test"

# 16,384 buckets: few enough for a single task to compute a running total of their sizes.
BUCKET_BITS = 14
# Up to this stratum size, a single task can sort the threshold bucket (about a million keys).
MAX_ROWS_FOR_PLAIN_RANK = 2**34


def train_test_split(
    rows: DataFrame, key: str, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: ``test`` for ``ceil(n * test_share)`` of the n rows, ``train`` for the rest."""
    sort_key = _random_sort_key(key, seed)
    buckets, size = materialize_with_total(
        _count_buckets(rows, sort_key, []), col("_size")
    )
    return rows.withColumn(
        "subset",
        _assign_subset(
            sort_key,
            _find_nth_sort_key(
                rows, sort_key, buckets, size, _compute_test_size(size, test_share)
            ),
        ),
    )


def sample_rows(rows: DataFrame, key: str, count: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``count`` rows, or all if there are fewer, independently of any split."""
    sort_key = _random_sort_key(key, seed, "sample")
    buckets, size = materialize_with_total(
        _count_buckets(rows, sort_key, []), col("_size")
    )
    return rows.filter(
        sort_key <= _find_nth_sort_key(rows, sort_key, buckets, size, min(count, size))
    )


def stratified_split(
    rows: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Like :func:`train_test_split`, but preserve label proportions and drop rows with a null label.

    Test rows are allocated to labels by the largest remainder method, with ties broken by label
    order. The added ``class_test_rows`` column holds the allocation for the row's label.
    """
    labelled_df = rows.filter(col(label).isNotNull())
    sort_key = _random_sort_key(key, seed)
    buckets, label_counts_by_size = _count_strata(labelled_df, sort_key, label)
    quotas = buckets.withColumn(
        "_quota",
        _allocate_test_quotas(buckets, label, label_counts_by_size, test_share),
    )
    thresholds = _find_stratum_thresholds(
        labelled_df, sort_key, quotas, [label], max(label_counts_by_size, default=0)
    )
    return labelled_df.join(broadcast_if_small(thresholds), label, "left").select(
        *rows.columns,
        coalesce("_quota", lit(0)).alias("class_test_rows"),
        _assign_subset(sort_key, col("_last")).alias("subset"),
    )


def stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with a 0-based ``fold``. Per label, fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    labelled_df = rows.filter(col(label).isNotNull())
    sort_key = _random_sort_key(key, seed)
    buckets, label_counts_by_size = _count_strata(labelled_df, sort_key, label)
    fold_boundaries = (
        call_function("div", col("_rows") * fold + folds - 1, lit(folds))
        for fold in range(1, folds)
    )
    quotas = buckets.withColumn(
        "_quota", explode(array_distinct(array(*fold_boundaries)))
    )
    thresholds = _find_stratum_thresholds(
        labelled_df, sort_key, quotas, [label], max(label_counts_by_size, default=0)
    )
    label_thresholds = thresholds.groupBy(label).agg(
        collect_list("_last").alias("_lasts")
    )
    fold = F.size(F.filter("_lasts", lambda threshold: threshold < sort_key))
    return labelled_df.join(broadcast_if_small(label_thresholds), label).select(
        *rows.columns, fold.alias("fold")
    )


def subset(rows: DataFrame, name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a split DataFrame."""
    return rows.filter(col("subset") == name)


def _compute_test_size(size: int, test_share: float) -> int:
    """Compute the test size with exact fractions, since ``0.07 * 100`` in floats would round up to 8."""
    if not 0 <= test_share <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    return math.ceil(size * Fraction(str(test_share)))


def _random_sort_key(key: str, seed: int, stream_name: str = "split") -> Column:
    return struct(
        SeededRandom(col(key), seed).bits(stream_name).alias("bits"),
        col(key).alias("key"),
    )


def _bucket(sort_key: Column) -> Column:
    return shiftright(sort_key["bits"], 64 - BUCKET_BITS).alias("_bucket")


def _assign_subset(sort_key: Column, test_threshold: Column) -> Column:
    return when(sort_key <= test_threshold, TEST).otherwise(TRAIN)


def _count_buckets(
    rows: DataFrame, sort_key: Column, strata_cols: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*strata_cols, _bucket(sort_key)).agg(
        F.count("*").alias("_size")
    )


def _count_strata(
    rows: DataFrame, sort_key: Column, label: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return per-label bucket counts, with label totals in ``_rows``, and the number of labels per size.

    The sizes are safe to collect: n rows have fewer than sqrt(2n) distinct label sizes.
    """
    label_size = F.sum("_size").over(Window.partitionBy(label))
    buckets = materialize(
        _count_buckets(rows, sort_key, [label]).withColumn("_rows", label_size)
    )
    return buckets, {
        size: total_rows // size
        for size, total_rows in buckets.groupBy("_rows").sum("_size").collect()
    }


def _allocate_test_quotas(
    buckets: DataFrame,
    label: str,
    label_counts_by_size: dict[int, int],
    test_share: float,
) -> Column:
    """Compute each label's number of test rows using the largest remainder method."""
    total_rows = (
        sum(size * num_labels for size, num_labels in label_counts_by_size.items()) or 1
    )
    test_size = _compute_test_size(total_rows, test_share)
    unallocated = test_size
    label_counts_by_remainder = Counter()
    for size, num_labels in label_counts_by_size.items():
        unallocated -= size * test_size // total_rows * num_labels
        label_counts_by_remainder[size * test_size % total_rows] += num_labels

    # Use decimals because the product can overflow 64 bits.
    numerator = col("_rows").cast("decimal(19,0)") * lit(test_size).cast(
        "decimal(18,0)"
    )
    remainder = numerator % total_rows
    gets_extra_row = lit(False)
    for cutoff_remainder, num_labels in sorted(
        label_counts_by_remainder.items(), reverse=True
    ):
        if unallocated < num_labels:
            gets_extra_row = remainder > cutoff_remainder
            if unallocated:
                tied_labels = (
                    buckets.filter(remainder == cutoff_remainder)
                    .select(label)
                    .distinct()
                )
                cutoff_label = (
                    tied_labels.orderBy(label).offset(unallocated - 1).first()[0]
                )
                gets_extra_row |= (remainder == cutoff_remainder) & (
                    col(label) <= cutoff_label
                )
            break
        unallocated -= num_labels
    return call_function("div", numerator, lit(total_rows)) + gets_extra_row.cast(
        "bigint"
    )


def _find_nth_sort_key(
    rows: DataFrame, sort_key: Column, buckets: DataFrame, size: int, count: int
) -> Column:
    """Return the ``count``-th smallest sort key as a literal, or null if there is none."""
    threshold = (
        _find_stratum_thresholds(
            rows, sort_key, buckets.withColumn("_quota", lit(count)), [], size
        )
        .select("_last.*")
        .first()
    )
    return (
        struct(lit(threshold.bits).alias("bits"), lit(threshold.key).alias("key"))
        if threshold
        else lit(None)
    )


def _find_stratum_thresholds(
    rows: DataFrame,
    sort_key: Column,
    buckets: DataFrame,
    strata_cols: Sequence[str],
    largest: int,
) -> DataFrame:
    """For each stratum and positive ``_quota``, return the sort key at that rank as ``_last``."""
    group_cols = [*strata_cols, "_quota"]
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    remaining_quota = col("_quota") - (cumulative_count - col("_size"))
    threshold_buckets = buckets.withColumn("_places", remaining_quota).filter(
        col("_places").between(1, col("_size"))
    )
    # Without strata there is at most one threshold bucket, so broadcast it without a size check.
    lookup = (
        broadcast_if_small(threshold_buckets)
        if strata_cols
        else broadcast(threshold_buckets)
    )
    candidates = rows.select(
        *strata_cols, _bucket(sort_key), sort_key.alias("_last")
    ).join(lookup, [*strata_cols, "_bucket"])
    if largest <= MAX_ROWS_FOR_PLAIN_RANK:
        ranked_df = candidates.withColumn(
            "_rank", row_number().over(Window.partitionBy(*group_cols).orderBy("_last"))
        )
    else:
        ranked_df = with_running_total(
            materialize(candidates), group_cols, ["_last"], lit(1), "_rank"
        )
    return ranked_df.filter(col("_rank") == col("_places")).select(*group_cols, "_last")
