"""Tests for order-dependent operations on range-bucketed DataFrames."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from footfall.operators import ordered
from footfall.operators.joins import null_safe_join, combine_single_rows, union_by_name
from footfall.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_rows


def skewed_rows(seed: int) -> list[tuple]:
    """Generate (key, value) rows with one hot key, a null key and many tied values."""
    rng = random.Random(seed)
    keys = (rng.choice([7, 7, 7, None, 1, 2, rng.randrange(50)]) for _ in range(400))
    return [(key, rng.randrange(40)) for key in keys]


def values_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.parametrize(
    "moment",
    ["id", "if(id % 3 = 0, 5, id)"],
    ids=["one key holds a third", "copies of one row hold a third"],
)
def test_range_buckets_are_balanced_and_ordered(spark, moment):
    source_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", f"{moment} AS moment"
    )
    buckets = ordered.bucket_by_range(source_df, ["key", "moment"])
    sort_key = struct("key", "moment")
    bucket_stats_df = buckets.rows.groupBy(ordered.BUCKET).agg(
        F.count("*"), F.min(sort_key), F.max(sort_key)
    )
    _, sizes, min_keys, max_keys = zip(*sorted(bucket_stats_df.collect()))
    assert sum(sizes) == 300_000
    assert max(sizes) < 3 * ordered.MIN_PIECE_ROWS
    assert all(
        max_key <= next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


@pytest.mark.parametrize("copies", [0, 200])
def test_lag_crosses_bucket_boundaries(spark, tiny_pieces, copies):
    rows = skewed_rows(1) + [(7, 20)] * copies
    expected = [
        (key, value, prev_value)
        for key, values in values_by_key(rows).items()
        for value, prev_value in zip(values, [None, *values])
    ]
    source_df = create_local_df(spark, rows, "key int, value int")
    assert_same_rows(
        ordered.with_lag(source_df, "key", ["value"], before="value"), expected
    )


def test_lag_preserves_nulls_across_buckets(spark, tiny_pieces):
    rows = [(1, step, None if step % 2 else f"page {step}") for step in range(100)]
    source_df = create_local_df(spark, rows, "key int, step int, page string")
    result_df = ordered.with_lag(source_df, "key", ["step", "page"], before="page")
    pages = [page for *_, page in rows]
    assert_same_rows(
        result_df, [(*row, prev_page) for row, prev_page in zip(rows, [None, *pages])]
    )


def test_running_totals_cross_bucket_boundaries(spark, tiny_pieces):
    rows = skewed_rows(2)
    expected = [
        (key, value, running_total)
        for key, values in values_by_key(rows).items()
        for value, running_total in zip(values, accumulate(values))
    ]
    source_df = create_local_df(spark, rows, "key int, value int")
    result_df = ordered.with_running_total(
        source_df, ["key"], ["value"], col("value"), "so_far"
    )
    assert_same_rows(result_df, expected)


def test_ranking_breaks_ties_by_code_point_with_null_last(spark):
    sorted_rows = [
        ("z", 9),
        ("", 5),
        ("Z", 5),
        ("a", 5),
        ("～", 5),
        ("😀", 5),
        (None, 5),
        ("b", 0),
    ]
    source_df = create_local_df(
        spark, reversed(sorted_rows), "page string, users bigint"
    )
    assert (
        collect_rows(ordered.sort_by_measure_desc(source_df, "users", "page"))
        == sorted_rows
    )
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    assert collect_rows(ordered.rank_by_measure(source_df, "users", "page")) == expected


def test_long_tail_of_ties_gets_consecutive_ranks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_UNCUT_TOTAL_ROWS", 0)
    pages_df = spark.range(60_000).selectExpr(
        "format_string('search?q=%06d', id) AS page", "1L AS users"
    )
    ranked_df = ordered.rank_by_measure(pages_df, "users", "page")
    assert ranked_df.filter("place = cast(right(page, 6) AS int) + 1").count() == 60_000


def test_medians_are_exact(spark, tiny_pieces):
    rows = skewed_rows(3)
    expected = [
        (
            key,
            len(values),
            values[0],
            statistics.mean(values),
            statistics.median(values),
            values[-1],
        )
        for key, values in values_by_key(rows).items()
    ]
    source_df = create_local_df(
        spark, [*rows, (7, None), (99, None)], "key int, value int"
    )
    assert_same_rows(ordered.describe_values(source_df, ["key"], "value"), expected)


@pytest.mark.parametrize("count", [1, 40, 5_000])
def test_top_n_is_independent_of_partitioning(spark, count):
    unsorted_df = spark.range(0, 2_000, 1, 20).selectExpr("id * 7919 % 2000 AS value")
    for source_df in (unsorted_df, unsorted_df.repartitionByRange(20, "value")):
        result_df = ordered.get_top_n_rows(source_df, count, desc("value"))
        assert (
            collect_rows(result_df)
            == [(value,) for value in reversed(range(2_000))][:count]
        )


def test_preview_is_independent_of_partitioning(spark):
    source_df = spark.range(100).orderBy(desc("id")).repartition(7)
    assert collect_rows(ordered.preview_rows(source_df, "id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_df(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right_df = create_local_df(
        spark, [(None, 10), ("a", 20), ("", 30)], "key string, y int"
    )
    result_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert_same_rows(result_df, [(None, 1, 10), ("a", 2, 20), ("b", 3, None)])


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    df = create_local_df(spark, [(1, "a")], "x int, y string")
    assert_same_rows(union_by_name([df, df.select("y", "x"), df]), [(1, "a")] * 3)


def test_combine_single_rows_fills_nulls_for_empty_input(spark):
    single_row_df = create_local_df(spark, [(1, None)], "a int, b int")
    empty_df = create_local_df(spark, [], "c string")
    assert collect_rows(combine_single_rows(single_row_df, empty_df)) == [
        (1, None, None)
    ]
