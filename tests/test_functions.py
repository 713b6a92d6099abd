"""Tests for column expressions, using Python's arithmetic, datetime and formatting as the reference."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, md5, when

from footfall.domain import PAGES
from footfall.functions import categories, formatting, numeric, purchase_rule, times
from footfall.functions.evaluation import optimizer_barrier
from footfall.functions.text import tokens
from footfall.sources.tables import create_local_df
from tests.brute_force import tokenize
from tests.support import INF, NAN, assert_same_rows, physical_plan, collect_rows

EPOCH = datetime(1970, 1, 1)


def evaluate(spark, function, values, data_type: str) -> list:
    result_df = create_local_df(spark, zip(values), f"value {data_type}").select(
        function(col("value"))
    )
    return [row[0] for row in collect_rows(result_df)]


def test_nan_infinity_and_null_are_not_finite(spark):
    values = [1.5, -1e308, NAN, INF, -INF, None]
    assert (
        evaluate(spark, numeric.is_finite, values, "double")
        == [True, True] + [False] * 4
    )
    assert (
        evaluate(spark, numeric.finite, values, "double") == [1.5, -1e308] + [None] * 4
    )


def test_clip_preserves_null_and_nan(spark):
    clipped = evaluate(
        spark, lambda x: numeric.clip(x, 0, 1), [-2, 0.25, INF, None, NAN], "double"
    )
    assert_same_rows([clipped], [[0.0, 0.25, 1.0, None, NAN]])


@pytest.mark.parametrize("modulus", [1_000_000, 2**40 + 15, 2**63 - 1])
def test_modular_product_is_exact_beyond_64_bits(spark, modulus):
    values = [0, 1, -7, 3_474_701_544, 2**63 - 2]
    factor = 2_654_435_761
    actual = evaluate(
        spark, lambda x: numeric.multiply_modulo(x, factor, modulus), values, "bigint"
    )
    assert actual == [value * factor % modulus for value in values]


def test_bins_are_left_closed_and_last_bin_includes_max(spark):
    def assign_bin(value):
        return numeric.equal_width_bin(value, lit(0.0), lit(10.0), 2)

    assert evaluate(spark, assign_bin, [0, 4.999, 5, 10], "double") == [1, 1, 2, 2]


def test_epoch_seconds_are_floored_in_any_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1500, 3, 1, 0, 0, 0, 500_000),
        EPOCH,
    ]
    seconds = evaluate(spark, times.epoch_seconds, timestamps, "timestamp_ntz")
    assert seconds == [(ts - EPOCH) // timedelta(seconds=1) for ts in timestamps]
    truncated = evaluate(spark, times.from_epoch_seconds, seconds, "bigint")
    assert truncated == [ts.replace(microsecond=0) for ts in timestamps]


def test_weeks_start_on_monday(spark):
    days = [date(2025, 1, 5), date(2025, 1, 6), date(1970, 1, 1)]
    mondays = [date(2024, 12, 30), date(2025, 1, 6), date(1969, 12, 29)]
    assert evaluate(spark, times.week_start, days, "date") == mondays


def test_unknown_categories_encode_and_decode_to_null(spark):
    page_names = ["home", "blog", "Home", "", None]
    encoded = evaluate(
        spark, lambda x: categories.encode_category(x, PAGES), page_names, "string"
    )
    assert encoded == [0, 6, None, None, None]
    page_codes = [0, 6, 7, -1, 2**32, None]
    decoded = evaluate(
        spark, lambda x: categories.decode_category(x, PAGES), page_codes, "bigint"
    )
    assert decoded == ["home", "blog", None, None, None, None]


@pytest.mark.parametrize(
    ("function", "template"),
    [
        (formatting.count_text, "{:,.0f}"),
        (formatting.percent_text, "{:.1f}%"),
        (formatting.dollar_text, "${:,.2f}"),
    ],
)
def test_display_text_matches_python_under_any_locale(spark, function, template):
    values = [0.0, -3.0, 2.675, 40.0, 1234.125, 1_234_567.891]
    expected = [template.format(value) for value in values]
    assert evaluate(spark, function, [*values, None], "double") == [*expected, None]


def test_tokenization_handles_unicode_under_any_locale(spark):
    texts = [
        "FILM Écran İstanbul ΟΔΟΣ",
        "it's a re-cut<br />of a_b, 42 ½½",
        "cafe\u0301s 映画👍音楽 𐐀𐐀 𐐀",
        "word " * 20_000 + "last",
        "a𐐨" * 200_000,
        " \r\n\t",
        "",
        None,
    ]
    assert evaluate(spark, tokens, texts, "string") == [
        tokenize(text) for text in texts
    ]


def test_purchase_rule_clips_probability_and_returns_null_for_invalid_input(spark):
    rows = [
        (40, 10_000.0, 1, 5),
        (64, 90_000.0, 0, 9),
        (0, 0.0, 0, 0),
        (40, INF, 1, 5),
        (None, 1.0, 1, 5),
    ]
    customers_df = create_local_df(
        spark, rows, "age int, income double, clicked_ad int, visits int"
    )
    assert_same_rows(
        customers_df.select(
            purchase_rule.rule_score(), purchase_rule.rule_probability()
        ),
        [(0.58, 0.58), (2.43, 1.0), (-0.1, 0.0), (None, None), (None, None)],
    )


def test_optimizer_barrier_prevents_recomputation_in_filter(spark):
    digest = when(col("id") > 0, md5(col("id").cast("string")))
    df = spark.range(3).withColumn("digest", optimizer_barrier(digest))
    assert df.count() == 3
    assert physical_plan(df.filter("digest > '1' AND digest < 'f'")).count("md5(") == 1
