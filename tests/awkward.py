"""Small synthetic tables of valid edge-case values."""

import random
from datetime import datetime, timedelta

from footfall.domain import EVENTS, PAGES, REGIONS
from tests.support import INF, NAN, timestamp_at

MAX_BIGINT = 2**63 - 1
MAX_INT = 2**31 - 1

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'a,"b"',
    "two\r\nlines",
    "back\\slash\\",
    "#note",
    "café",
    "～",
    "😀",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -35.5, 0.0, 5.0, 300.0]

# Just before the Unix epoch, a DST gap, a DST overlap, and a Sunday-to-Monday week boundary.
EDGE_CASE_START_TIMES = [
    datetime(1969, 12, 31, 23, 29, 58, 500_000),
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 11, 2, 0, 50),
    datetime(2025, 1, 5, 23, 40),
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.4,
    0.7,
    1,
    45,
    300,
    301,
    1799.5,
    1800,
    1800.4,
    1801,
    43_200,
    43_201,
]

# Edge-case and malformed input lines, each paired with its expected parse status.
LINES = [
    ("1,2,2025-01-01 00:00:00,home,view,0", "ok"),
    (" 007 , , 2025-03-09 02:30:00 , cart , purchase , -1.50 ", "ok"),
    ("999999999999999999,1,2099-12-31 23:59:59,Home,,", "ok"),
    ("1,2,2024-02-29 00:00:00,home\t,view,1", "ok"),
    ("", "blank"),
    ("   ", "blank"),
    ("event_id,user_id,ts,page,event,price", "header"),
    (" event_id ", "header"),
    ("\t", "field_count"),
    ("1,2,2025-01-01 00:00:00,home,view", "field_count"),
    ("1,2,2025-01-01 00:00:00,home,view,0,", "field_count"),
    ('1,2,2025-01-01 00:00:00,"a,b",view,0', "field_count"),
    (",,,,,", "bad_id"),
    ("1000000000000000000,2,2025-01-01 00:00:00,home,view,0", "bad_id"),
    ("١٢,2,2025-01-01 00:00:00,home,view,0", "bad_id"),
    ("1\n,2,2025-01-01 00:00:00,home,view,0", "bad_id"),
    ("1,-2,never,home,view,free", "bad_id"),
    ("1,2,,home,view,0", "bad_ts"),
    ("1,2,2025-02-29 00:00:00,home,view,0", "bad_ts"),
    ("1,2,2025-00-10 00:00:00,home,view,0", "bad_ts"),
    ("1,2,2025-01-01 24:00:00,home,view,0", "bad_ts"),
    ("1,2,2025-01-01 23:59:60,home,view,0", "bad_ts"),
    ("1,2,2025-1-1 00:00:00,home,view,0", "bad_ts"),
    ("1,2,2025-01-01T00:00:00,home,view,0", "bad_ts"),
    ("1,2,1969-12-31 23:59:59,home,view,0", "bad_ts"),
    ("1,2,2100-01-01 00:00:00,home,view,free", "bad_ts"),
    ("1,2,2025-01-01 00:00:00,home,view,1e2", "bad_price"),
    ("1,2,2025-01-01 00:00:00,home,view,.5", "bad_price"),
    ("1,2,2025-01-01 00:00:00,home,view,5.", "bad_price"),
    ("1,2,2025-01-01 00:00:00,home,view,+5", "bad_price"),
    ("1,2,2025-01-01 00:00:00,home,view,NaN", "bad_price"),
    ("1,2,2025-01-01 00:00:00,home,view,5\n", "bad_price"),
]

WORDS = "Good GOOD bad film the not it's re-cut a_b 42 ½½ x Über 映画 ｚｚ 𐐨𐐨 e\u0301clair 👍 <br />".split()


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)

    def sample_value(typical_values, edge_cases):
        return rng.choice(typical_values if rng.random() < 0.75 else edge_cases)

    def sample_text() -> str | None:
        return sample_value(
            [" ".join(rng.choices(WORDS, k=rng.randint(1, 25)))], EDGE_CASE_TEXTS
        )

    def sample_demographics() -> tuple:
        age = sample_value([20, 30, 41], [None, 0, -MAX_INT - 1])
        income = sample_value(
            [20_000.0, 30_000.0, round(rng.uniform(2e4, 11e4), 2)], EDGE_CASE_NUMBERS
        )
        return age, income, sample_value([1, 9, 14], [None, MAX_INT])

    def sample_features() -> tuple:
        return (
            *sample_demographics(),
            sample_value([0.5, 4.0], EDGE_CASE_NUMBERS),
            sample_value([0, 1], [None, 0]),
        )

    events = []
    event_ids = iter(rng.sample(range(10_000), 10_000))
    for user_id in [1, 2, 3, 3, 3, -4, MAX_BIGINT, None]:
        for ts in EDGE_CASE_START_TIMES:
            for _ in range(14):
                ts += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
                event_id = next(event_ids)
                for delay_days in rng.choice([[0], [0], [0], [0, 9]]):
                    page_and_event = sample_value(PAGES, EDGE_CASE_TEXTS), sample_value(
                        EVENTS, EDGE_CASE_TEXTS
                    )
                    price = sample_value([0.0, 19.99], EDGE_CASE_NUMBERS)
                    received_at = timestamp_at(86_400 * (delay_days + rng.randrange(9)))
                    row = (
                        event_id,
                        user_id,
                        sample_value([ts], [ts, ts, None]),
                        *page_and_event,
                        price,
                        received_at,
                    )
                    events += [row] * rng.choice([1, 1, 1, 3])
    # A day whose only event has a null user, page, event type and price.
    events.append(
        (
            -1,
            None,
            timestamp_at(86_400 * 200),
            None,
            None,
            None,
            timestamp_at(86_400 * 200),
        )
    )

    epoch_seconds = [
        None,
        -1,
        0,
        1_741_487_400,
        4_102_444_799,
        4_102_444_800,
        MAX_BIGINT,
    ]
    codes = [None, -1, 0, 3, 3, 3, 4, 5, 6, 7, MAX_INT]
    beacons = [
        (
            row_id,
            1,
            *map(
                rng.choice, [epoch_seconds, codes, codes, [19.99, *EDGE_CASE_NUMBERS]]
            ),
        )
        for row_id in range(120)
    ]
    new_prospects = [(row_id, *sample_features()) for row_id in range(1_000, 1_040)]
    new_reviews = [
        (row_id, rng.choice([None, *EDGE_CASE_START_TIMES]), sample_text())
        for row_id in range(1_000, 1_040)
    ]
    region_filters = [
        None,
        [],
        [None],
        ["North"],
        ["North", "North", None, "West"],
        [""],
        ["x"],
        ["😀"],
    ]
    return {
        "web_events": rng.sample(events, len(events)),
        "event_lines": [
            (line_number, "export.csv", line)
            for line_number, (line, _) in enumerate(LINES)
        ],
        "app_beacons": beacons + beacons[:5],
        "shoppers": [
            (
                row_id,
                *sample_demographics(),
                sample_value([0, 1], [None, 2]),
                sample_value(REGIONS, EDGE_CASE_TEXTS),
                sample_value([0.0, rng.uniform(20, 3_000)], EDGE_CASE_NUMBERS),
            )
            for row_id in range(2, 200)
        ],
        "region_filters": list(enumerate(region_filters)),
        "prospects": [
            (row_id, *sample_features(), sample_value([0, 1], [None, -1, 1]))
            for row_id in range(200)
        ],
        "new_prospects": new_prospects + new_prospects[:5],
        "film_reviews": [
            (
                row_id,
                sample_text(),
                sample_value(["positive", "negative"], [None, "mixed", "Positive", ""]),
            )
            for row_id in range(80)
        ],
        "new_reviews": new_reviews + new_reviews[:5],
        "stop_words": [("the",), ("not",), ("it",), ("Good",)],
    }
