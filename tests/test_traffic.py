"""Tests for reach and conversion: edge cases of exact metrics and error bounds of approximate ones."""

import pytest
from pyspark.sql.functions import length

from footfall.operators import traffic
from footfall.plans import streams
from footfall.plans import traffic as queries
from footfall.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    collect_rows,
    run_sql,
    table,
)

WEEKLY_REACH_SQL = """
SELECT date_trunc('week', ts)::DATE AS week_start, page, count(DISTINCT ts::DATE) AS active_days,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM web_events WHERE ts IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates(actual, expected, key_cols, exact_cols, approx_cols):
    """Assert groups and exact columns match, and estimates are within max(3, 10%), or 0 where 0 is expected."""
    actual, expected = (
        {tuple(row[key] for key in key_cols): row for row in arrow_table.to_pylist()}
        for arrow_table in (actual.toArrow(), expected)
    )
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        assert [actual[key][name] for name in exact_cols] == [
            row[name] for name in exact_cols
        ]
        for name in approx_cols:
            tolerance = max(3, 0.1 * row[name]) if row[name] else 0
            assert abs(actual[key][name] - row[name]) <= tolerance


def test_conversion_is_null_without_visitors_and_may_exceed_one(spark):
    purchases = [
        make_event(user_id, user_id, 0, event="purchase", price=10.0)
        for user_id in (1, 2, 3)
    ]
    other_events = [
        make_event(4, 1, 0),
        make_event(5, 9, 0, event=None),
        make_event(6, None, 0),
    ]
    for exact in (True, False):
        buyer_audience_df = traffic.audience(
            table(spark, "web_events", purchases), exact=exact
        )
        assert collect_rows(buyer_audience_df) == [(3, 3, 3, 0, None, 30.0)]
        full_audience_df = traffic.audience(
            table(spark, "web_events", purchases + other_events), exact=exact
        )
        assert collect_rows(full_audience_df) == [(6, 4, 3, 1, 3.0, 30.0)]


def test_ties_are_broken_by_page_name_and_earliest_hour(spark):
    null_page_rows = [make_event(3, 1, 1, None), make_event(4, 2, 7_201, None)]
    df = table(
        spark,
        "web_events",
        [make_event(1, 1, 7_200, "home"), make_event(2, 2, 0, "cart"), *null_page_rows],
    )
    assert collect_rows(traffic.top_page(traffic.page_reach(df, exact=True))) == [
        ("cart", 1)
    ]
    assert collect_rows(traffic.busiest_hour(traffic.hourly_volume(df))) == [
        (timestamp_at(0), 2)
    ]


@pytest.mark.parametrize(
    "query", [queries.page_reach_approx, streams.stream_page_reach]
)
def test_page_reach_estimates(spark, data_dir, query):
    expected = run_sql(queries.PAGE_REACH_SQL, data_dir)
    assert_estimates(query(spark, data_dir), expected, ["page"], ["events"], ["users"])


def test_page_reach_approx_ranks_by_estimated_users(spark, small_dir):
    rows = queries.page_reach_approx(spark, small_dir).collect()
    assert rows == sorted(
        rows, key=lambda row: (-row.users, row.page is None, row.page)
    )
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))


def test_daily_conversion_estimates(spark, data_dir):
    actual_df = queries.daily_conversion_approx(spark, data_dir)
    daily_counts_sql = (
        "SELECT ts::DATE AS event_date, count(*) AS events FROM web_events GROUP BY ALL"
    )
    expected = run_sql(
        f"FROM ({queries.DAILY_CONVERSION_SQL}) JOIN ({daily_counts_sql}) USING (event_date)",
        data_dir,
    )
    assert_estimates(
        actual_df, expected, ["event_date"], ["events"], ["users", "buyers", "visitors"]
    )
    assert actual_df.filter("NOT conversion <=> try_divide(buyers, visitors)").isEmpty()


def test_weekly_reach_counts_a_returning_user_once(spark, data_dir):
    actual_df = queries.weekly_reach_rollup(spark, data_dir)
    expected = run_sql(WEEKLY_REACH_SQL, data_dir)
    assert_estimates(
        actual_df,
        expected,
        ["week_start", "page"],
        ["active_days", "events"],
        ["users"],
    )


def test_estimates_ignore_duplicates_and_row_order(spark, medium_dir):
    events_df = read_table(spark, medium_dir, "web_events")
    shuffled_df = events_df.union(events_df.sample(0.5, seed=1)).repartition(13)
    assert_same_rows(
        *(
            traffic.page_reach(df, exact=False).drop("events")
            for df in (events_df, shuffled_df)
        )
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    events_df = spark.range(500_000).selectExpr(
        "id AS user_id", "'home' AS page", "timestamp_ntz'2025-01-01 00:00:00' AS ts"
    )
    assert (
        traffic.daily_reach_sketches(events_df).select(length("user_sketch")).first()[0]
        < 4_200
    )
