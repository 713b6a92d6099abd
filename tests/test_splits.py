"""Tests that splits have exact sizes and that row assignment depends only on the keys and the seed."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from footfall.functions.seeded import SeededRandom
from footfall.operators import ordered, splits
from footfall.plans.purchase import prospect_split
from footfall.plans.sentiment import review_stratified_split
from footfall.sources.tables import create_local_df, read_table
from tests.support import assert_same_rows, collect_rows


def held_out(split_df) -> set:
    return {row[0] for row in collect_rows(splits.subset(split_df, splits.TEST))}


def allocate_by_largest_remainder(sizes: Counter, test_size: int) -> dict:
    quotas = {label: test_size * size // sizes.total() for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % sizes.total()), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@pytest.fixture
def crowded_buckets(monkeypatch):
    """Use four buckets so the quota cutoff falls inside a bucket, as it does in a large table."""
    monkeypatch.setattr(splits, "BUCKET_BITS", 2)


@pytest.mark.parametrize(
    ("rows", "share", "expected"),
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (10, 0.3, 3),
        (11, 0.3, 4),
        (100, 0.07, 7),
        (50, 0.0, 0),
        (50, 1.0, 50),
    ],
)
def test_split_has_exact_subset_sizes(spark, crowded_buckets, rows, share, expected):
    subset_sizes = Counter(
        row[1]
        for row in collect_rows(splits.train_test_split(spark.range(rows), "id", share))
    )
    assert (subset_sizes["test"], subset_sizes["train"]) == (expected, rows - expected)


def test_split_holds_out_lowest_random_values_regardless_of_partitioning(spark):
    df = spark.range(100_000).select(concat(lit("key-"), "id").alias("key"))
    expected = {
        row[0]
        for row in collect_rows(
            df.orderBy(SeededRandom(col("key"), 42).bits("split")).limit(30_000)
        )
    }
    assert held_out(splits.train_test_split(df, "key")) == expected
    assert held_out(splits.train_test_split(df.repartition(3), "key")) == expected
    assert (
        len(held_out(splits.train_test_split(df, "key", seed=43)) & expected) < 10_000
    )


def test_split_is_unchanged_when_cutoff_bucket_is_too_large_for_one_task(
    spark, monkeypatch
):
    df = spark.range(150_000).selectExpr("id", "id % 3 = 0 AS label")
    expected = held_out(splits.stratified_split(df, "id", "label"))
    monkeypatch.setattr(splits, "BUCKET_BITS", 1)
    monkeypatch.setattr(splits, "MAX_ROWS_FOR_PLAIN_RANK", 0)
    monkeypatch.setattr(ordered, "MAX_UNCUT_TOTAL_ROWS", 0)
    assert held_out(splits.stratified_split(df, "id", "label")) == expected
    assert len(held_out(splits.train_test_split(df, "id"))) == 45_000


def test_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        splits.train_test_split(spark.range(3), "id", 30)


def test_prospect_holdout_is_uniform_across_ids(spark, medium_dir):
    split_df = prospect_split(spark, medium_dir)
    source_df = read_table(spark, medium_dir, "prospects").select(
        "prospect_id", "purchase"
    )
    assert_same_rows(split_df.drop("subset"), source_df)
    is_test = [row[2] == "test" for row in sorted(collect_rows(split_df))]
    assert sum(is_test) == math.ceil(len(is_test) * 3 / 10)
    decile_size = len(is_test) // 10
    assert all(
        0.2 < sum(is_test[n * decile_size :][:decile_size]) / decile_size < 0.4
        for n in range(10)
    )


def test_missing_values_do_not_affect_prospect_split(spark, awkward_dir):
    prospects_df = read_table(spark, awkward_dir, "prospects").select(
        "prospect_id", "purchase"
    )
    ranked_rows = collect_rows(
        prospects_df.orderBy(SeededRandom(col("prospect_id"), 42).bits("split"))
    )
    test_size = math.ceil(len(ranked_rows) * 3 / 10)
    expected = [
        (*row, "test" if rank < test_size else "train")
        for rank, row in enumerate(ranked_rows)
    ]
    assert_same_rows(prospect_split(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({"a": 7, "b": 3}, {"a": 1, "b": 1}),
        ({"😀": 2, "～": 2}, {"～": 1}),
        ({"a": 1, "b": 1, "c": 1, "d": 98}, {"d": 21}),
        ({"a": 2, "b": 2, "c": 2, "d": 94}, {"a": 1, "d": 19}),
    ],
)
def test_stratified_split_allocates_quotas_by_largest_remainder(
    spark, crowded_buckets, sizes, quotas
):
    df = create_local_df(
        spark, enumerate([None, *Counter(sizes).elements()]), "id int, label string"
    )
    split_rows = collect_rows(splits.stratified_split(df, "id", "label"))
    assert Counter(label for _, label, _, _ in split_rows) == sizes
    assert (
        Counter(label for _, label, _, subset in split_rows if subset == "test")
        == quotas
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_stratified_split_preserves_sentiment_proportions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_df = (
        read_table(spark, data_dir, "film_reviews")
        .select("review_id", "sentiment")
        .dropna()
    )
    sizes = Counter(label for _, label in collect_rows(labelled_df))
    quotas = allocate_by_largest_remainder(sizes, math.ceil(sizes.total() / 5))

    split_df = review_stratified_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("subset"),
        [(*row, quotas[row[1]]) for row in collect_rows(labelled_df)],
    )
    assert Counter(
        row[1] for row in collect_rows(split_df) if row[3] == "test"
    ) == Counter(quotas)
    repartitioned_split_df = splits.stratified_split(
        labelled_df.repartition(5), "review_id", "sentiment"
    )
    assert held_out(repartitioned_split_df) == held_out(split_df)


def test_stratified_folds_are_balanced_and_independent_of_partitioning(
    spark, crowded_buckets
):
    labels = ["a"] * 100 + ["b"] * 5 + ["c"] + [None] * 3
    df = create_local_df(spark, enumerate(labels), "id bigint, label string")
    fold_assignments = collect_rows(splits.stratified_folds(df, "id", "label", 3))
    sizes = Counter((label, fold) for _, label, fold in fold_assignments)
    assert [[sizes[label, fold] for fold in range(3)] for label in "abc"] == [
        [34, 33, 33],
        [2, 2, 1],
        [1, 0, 0],
    ]
    assert_same_rows(
        splits.stratified_folds(df.repartition(3), "id", "label", 3), fold_assignments
    )


@pytest.mark.parametrize(("count", "expected"), [(0, 0), (7, 7), (99, 50)])
def test_sample_has_exact_size(spark, count, expected):
    assert splits.sample_rows(spark.range(50), "id", count).count() == expected
