"""Tests for named queries on a small dataset with hand-computed expected results."""

from datetime import date

import pytest

from footfall.plans import ingest, purchase, sessions, traffic
from tests.support import NAN, assert_same_rows, timestamp_at, make_event, write_tables

DAY = 86_400
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
NEW_YEAR_SECONDS = 1_735_689_600

EVENTS = [
    make_event(1, 1, 0, "home"),
    make_event(2, 1, 600, "search", "click"),
    make_event(2, 1, 600, "search", "click", received=DAY),
    make_event(3, 1, 4_200, "checkout", "purchase", 30.0),
    make_event(4, 1, DAY, "cart", "purchase", 4.0),
    make_event(5, 2, 100, "Home"),
    make_event(6, 9, DAY + 5, "blog", None, NAN),
    make_event(7, None, None, "help", "purchase", 10.0),
]
BEACONS = [
    (1, 5, NEW_YEAR_SECONDS + 9, 3, 3, 12.5),
    (2, None, NEW_YEAR_SECONDS * 1_000, 7, 0, 9.0),
]
DECODED = [
    (1, 5, timestamp_at(9), "cart", "purchase", 12.5),
    (2, None, None, None, "view", 0.0),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        web_events=EVENTS,
        app_beacons=BEACONS,
        shoppers=[
            (key, 30, 5e4, 1, 0, region, 0.0)
            for key, region in [(1, "North"), (2, None), (3, "West")]
        ],
        prospects=[
            (key, age, 1.0, key, 1.0, 0, 1) for key, age in enumerate([20, 30, 40, 50])
        ],
        new_prospects=[
            (1, 40, 1.0, 9, None, 0),
            (1, 40, 1.0, 9, None, 0),
            (2, 60, 1.0, None, NAN, 1),
        ],
    )


EXPECTED = {
    traffic.region_clickstream_summary: [
        (True, "North", 5, 1, 1, 1, 1.0, 34.0),
        (True, None, 1, 1, 0, 1, 0.0, 0.0),
        (False, None, 2, 1, 0, 0, None, 10.0),
    ],
    traffic.cohort_retention: [
        (FIRST, 0, 2, 2, 1, 1.0),
        (FIRST, 1, 2, 1, 1, 0.5),
        (SECOND, 0, 1, 1, 0, 1.0),
    ],
    ingest.event_schema_audit: [
        (FIRST, 5, 1, 1, 1, 0, 0, 0),
        (SECOND, 3, 0, 0, 0, 1, 2, 1),
    ],
    ingest.beacon_decode: DECODED,
    ingest.event_feeds_union: [
        *(("web", *event[:5], None if event[0] == 6 else event[5]) for event in EVENTS),
        *(("app", *beacon) for beacon in DECODED),
    ],
    sessions.session_ordinal_stats: [(1, 3, 5, DAY + 5), (2, 1, 1, 0), (3, 1, 1, 0)],
    sessions.session_stats_by_gap: [
        (5, 6, 7 / 6, 0.0),
        (30, 5, 7 / 5, 0.0),
        (720, 4, 7 / 4, 0.0),
    ],
    sessions.page_revenue_attribution: [
        ("home", 1, 30.0, 0.0, 15.0),
        ("search", 1, 0.0, 30.0, 15.0),
        ("cart", 1, 4.0, 4.0, 4.0),
    ],
    purchase.prospect_feature_drift: [
        ("age", 4, 2, 0, 35.0, 50.0, 0.5),
        ("income", 4, 2, 0, 1.0, 1.0, 0.0),
        ("visits", 4, 1, 1, 1.5, 9.0, 1.0),
        ("time_on_site", 4, 0, 2, 1.0, None, None),
        ("clicked_ad", 4, 2, 0, 0.0, 0.5, 0.5),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])
