"""Tests for sessionization and user journeys, using hand-written cases and a brute-force reference."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.domain import EVENTS, FUNNEL_STEPS
from footfall.operators import journeys, sessions
from footfall.plans.sessions import SESSION_TABLE_SQL, daily_session_median_approx
from tests.brute_force import session_spans, split_into_sessions
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    collect_rows,
    run_sql,
    table,
)

VISITS = [
    make_event(1, 1, 0, "home"),
    make_event(2, 1, 1800.9, "product", "click"),
    make_event(3, 1, 3601, "cart", "add_to_cart"),
    make_event(4, 1, 3601, "checkout", "purchase", 20.0),
    make_event(5, 2, 100, "home"),
    make_event(6, 2, 700, "search", "bounce"),
    make_event(7, 3, 10_800, "checkout", "purchase", 5.5),
    make_event(8, None, 50),
    make_event(9, 2, None),
]


@pytest.fixture
def visits(spark):
    return table(spark, "web_events", VISITS)


def test_inactivity_equal_to_gap_continues_session(visits):
    assert_same_rows(
        sessions.sessions(visits),
        [
            (1, 1, timestamp_at(0), timestamp_at(1800), 2, 1800),
            (1, 2, timestamp_at(3601), timestamp_at(3601), 2, 0),
            (2, 1, timestamp_at(100), timestamp_at(700), 2, 600),
            (3, 1, timestamp_at(10_800), timestamp_at(10_800), 1, 0),
        ],
    )


@pytest.mark.parametrize(("pause", "sessions_per_user"), [(1800, 1), (1801, 2)])
def test_gap_threshold_is_exact_across_time_bucket_boundaries(
    spark, pause, sessions_per_user
):
    rows = [
        make_event(0, start, start + offset)
        for start in range(3_700)
        for offset in (0, pause)
    ]
    assert (
        sessions.sessions(table(spark, "web_events", rows)).count()
        == 3_700 * sessions_per_user
    )


def test_sessionize_assigns_session_ids_and_preserves_fractional_seconds(visits):
    actual = (
        sessions.sessionize(visits).filter("user_id = 1").select("ts", "session_id")
    )
    assert_same_rows(
        actual,
        [
            (timestamp_at(0), 1),
            (timestamp_at(1800.9), 1),
            (timestamp_at(3601), 2),
            (timestamp_at(3601), 2),
        ],
    )


def test_gaps_use_timestamps_truncated_to_seconds(visits):
    actual = sessions.with_gaps(visits).filter("user_id = 1")
    assert_same_rows(
        actual.select("event_id", "prev_ts", "gap_seconds", "is_start"),
        [
            (1, None, None, True),
            (2, timestamp_at(0), 1800, False),
            (3, timestamp_at(1800.9), 1801, True),
            (4, timestamp_at(3601), 0, False),
        ],
    )


def test_median_averages_two_middle_values(visits):
    assert collect_rows(sessions.session_stats(sessions.sessions(visits))) == [
        (4, 1.75, 300.0)
    ]


def test_rejects_negative_gap(visits):
    with pytest.raises(ValueError, match="gap"):
        sessions.sessions(visits, -1)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    moments=st.lists(
        st.tuples(st.integers(1, 3), st.integers(-1_200, 1_200)), max_size=60
    ),
    gap_minutes=st.sampled_from([0, 0.5, 1, 2]),
    partitions=st.integers(1, 5),
)
def test_sessions_match_brute_force_for_any_gap_and_partitioning(
    spark, moments, gap_minutes, partitions
):
    rows = [
        make_event(i, user_id, quarter_seconds / 4)
        for i, (user_id, quarter_seconds) in enumerate(moments)
    ]
    actual = sessions.sessions(
        table(spark, "web_events", rows).repartition(partitions), gap_minutes
    )
    expected = session_spans(rows, gap_minutes * 60)
    assert_same_rows(
        actual.select("user_id", "started_at", "ended_at", "events"), expected
    )


def test_high_volume_user_aggregates_to_bounded_buckets_per_day(spark):
    events = spark.range(345_600).selectExpr(
        "17L AS user_id",
        "timestamp_ntz'2025-01-01 00:00:00' + id * INTERVAL '0.5' SECOND AS ts",
    )
    assert sessions.aggregate_activity_buckets(events, 30).count() <= 2 * 48 + 1
    assert collect_rows(sessions.sessions(events)) == [
        (17, 1, timestamp_at(0), timestamp_at(172_799), 345_600, 172_799)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_daily_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions_by_day = defaultdict(list)
    for _, _, started_at, _, event_count, seconds in collect_rows(
        run_sql(SESSION_TABLE_SQL, data_dir)
    ):
        sessions_by_day[started_at.date()].append((event_count, seconds))
    actual = collect_rows(daily_session_median_approx(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(sessions_by_day)
    for day, session_count, mean_events, median in actual:
        event_counts, durations = zip(*sessions_by_day[day])
        assert (session_count, mean_events) == (
            len(event_counts),
            pytest.approx(sum(event_counts) / len(event_counts)),
        )
        assert sum(seconds < median for seconds in durations) <= 0.51 * session_count
        assert sum(seconds > median for seconds in durations) <= 0.51 * session_count


def test_funnel_steps_in_same_second_count_in_any_order(spark):
    same_second = [
        make_event(n, 1, n / 10, event=step)
        for n, step in enumerate(reversed(FUNNEL_STEPS))
    ]
    separate_seconds = [
        make_event(n, 2, n, event=step) for n, step in enumerate(reversed(FUNNEL_STEPS))
    ]
    separate_sessions = [
        make_event(n, 3, n * 1801, event=step) for n, step in enumerate(FUNNEL_STEPS)
    ]
    assert_same_rows(
        journeys.funnel(
            table(
                spark, "web_events", same_second + separate_seconds + separate_sessions
            )
        ),
        [
            (1, "view", 3, None),
            (2, "click", 1, 1 / 3),
            (3, "add_to_cart", 1, 1.0),
            (4, "purchase", 1, 1.0),
        ],
    )


@pytest.mark.parametrize("steps", [FUNNEL_STEPS, ("bounce", "view")])
def test_funnel_depth_matches_brute_force_for_sessions_spanning_many_buckets(
    spark, steps
):
    rng = random.Random(5)
    rows = [
        make_event(
            i, rng.randrange(120), rng.randrange(60) * 250, event=rng.choice(EVENTS)
        )
        for i in range(2_000)
    ]
    expected = []
    for session in split_into_sessions(rows):
        depth, step_ts = 0, session[0][2]
        for step in steps:
            step_ts = min(
                (row[2] for row in session if row[4] == step and row[2] >= step_ts),
                default=None,
            )
            if step_ts is None:
                break
            depth += 1
        expected.append((session[0][1], depth))
    actual = journeys.funnel_depths(table(spark, "web_events", rows), steps)
    assert_same_rows(actual.select("user_id", "depth"), expected)


def test_funnel_rejects_duplicate_steps(visits):
    with pytest.raises(ValueError, match="different"):
        journeys.funnel(visits, ["view", "view"])


def test_entry_page_comes_from_first_event_even_if_null(spark):
    rows = [
        make_event(2, 1, 0.1, "home"),
        make_event(1, 1, 0.9, "cart", received=60),
        make_event(1, 1, 0.9, None, "purchase", 9.0, received=5),
    ]
    actual = journeys.conversion_by_entry_page(table(spark, "web_events", rows))
    assert collect_rows(actual) == [(None, 1, 1, 1.0, 3.0, 0.0, 9.0)]


def test_page_transitions_do_not_cross_sessions_or_users(visits):
    assert_same_rows(
        journeys.page_moves(visits),
        [
            ("home", "product", 1, 0.5, 1800.0),
            ("home", "search", 1, 0.5, 600.0),
            ("cart", "checkout", 1, 1.0, 0.0),
        ],
    )
