"""Tests for incremental tables: late-arriving data, replayed loads and mid-load failures."""

import random

import pytest
from pyspark.sql.functions import col, lit

from footfall.sources import stored_table
from footfall.sources.tables import read_table
from footfall.streaming import incremental
from footfall.streaming.incremental import EventStore, HourlyPageTable, SessionTable
from tests.brute_force import session_spans
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    make_event,
    physical_plan,
    count_parquet_rows,
    collect_rows,
    count_input_rows,
    table,
    write_tables,
)

DAY = 86_400


@pytest.fixture
def deliver(spark):
    return lambda target, load_id, *rows: target.apply(
        load_id, table(spark, "web_events", rows)
    )


def test_late_events_are_aggregated_by_event_hour(spark, tmp_path, deliver):
    hourly_table = HourlyPageTable(spark, str(tmp_path))
    assert hourly_table.read().isEmpty()
    deliver(
        hourly_table,
        1,
        make_event(1, 1, 0, None, price=5.0),
        make_event(2, 1, 10, "cart", price=NAN),
    )
    deliver(
        hourly_table,
        3,
        make_event(3, 1, 3_599, None, price=2.0),
        make_event(4, 1, 20 * DAY),
        make_event(5, 1, None),
    )
    deliver(hourly_table, 2, make_event(6, 1, 1, None))
    assert_same_rows(
        hourly_table.read(),
        [
            (timestamp_at(0), None, 3, 7.0, 3),
            (timestamp_at(0), "cart", 1, 0.0, 1),
            (timestamp_at(20 * DAY), "home", 1, 0.0, 3),
        ],
    )
    assert [hourly_table.stored.holds(load_id) for load_id in range(5)] == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_late_events_merge_sessions_across_midnight_and_extend_session_start(
    spark, tmp_path, deliver
):
    sessions = SessionTable(spark, str(tmp_path))
    deliver(sessions, 1, make_event(1, 1, DAY - 1))
    deliver(sessions, 2, make_event(2, 1, DAY + 3_599))
    assert sessions.read().count() == 2
    deliver(sessions, 3, make_event(3, 1, DAY + 1_799.9))
    assert collect_rows(sessions.read()) == [
        (1, timestamp_at(DAY - 1), timestamp_at(DAY + 3_599), 3, 1, 3)
    ]
    deliver(sessions, 4, make_event(4, 1, DAY - 1_801))
    assert collect_rows(sessions.read()) == [
        (1, timestamp_at(DAY - 1_801), timestamp_at(DAY + 3_599), 4, 1, 4)
    ]


@pytest.mark.parametrize(
    "seconds", [(DAY - 1, DAY + 1_799), (DAY, DAY - 1_800)], ids=["after", "before"]
)
def test_session_gap_is_inclusive_across_day_boundary(
    spark, tmp_path, deliver, seconds
):
    sessions = SessionTable(spark, str(tmp_path))
    for load_id, event_time in enumerate(seconds):
        deliver(sessions, load_id, make_event(load_id, 1, event_time))
    assert collect_rows(sessions.read()) == [
        (1, timestamp_at(min(seconds)), timestamp_at(max(seconds)), 2, 0, 1)
    ]


def test_late_event_merges_into_multi_day_session(spark, tmp_path, deliver):
    sessions = SessionTable(spark, str(tmp_path))
    deliver(sessions, 1, *(make_event(n, 17, n * 1_800) for n in range(5 * 48)))
    deliver(sessions, 2, make_event(-1, 17, 2.5 * DAY + 1))
    assert collect_rows(sessions.read()) == [
        (17, timestamp_at(0), timestamp_at(5 * DAY - 1_800), 241, 1, 2)
    ]


def test_incremental_sessionization_matches_batch(spark, tmp_path, deliver):
    rng = random.Random(9)
    rows = [
        make_event(n, rng.randrange(3), rng.randrange(-200, 200) * 600.1)
        for n in range(400)
    ]
    sessions = SessionTable(spark, str(tmp_path), gap_minutes=45)
    for load_id in range(4):
        deliver(sessions, load_id, *rows[load_id::4])
    assert_same_rows(
        sessions.read().drop("first_load", "last_load"), session_spans(rows, 2_700)
    )


def test_event_store_keeps_earliest_received_duplicate(spark, tmp_path, deliver):
    store = EventStore(spark, str(tmp_path))
    original = make_event(1, None, None, None, price=NAN, received=0)
    retry = make_event(1, 5, 9, received=9 * DAY)
    deliver(store, 0, retry, retry)
    deliver(store, 1, original)
    assert_same_rows(store.read(), [(*original, 3)])


def test_event_store_scans_initial_load_once_and_later_loads_twice(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))

    def count_scans(load_id, ids):
        data_dir = write_tables(
            tmp_path / str(load_id), web_events=[make_event(n, 1, n) for n in ids]
        )
        return round(
            count_input_rows(
                spark,
                lambda: store.apply(load_id, read_table(spark, data_dir, "web_events")),
            )
            / len(ids)
        )

    assert (count_scans(1, range(100)), count_scans(2, range(90, 5_000))) == (1, 2)
    assert store.read().filter("deliveries = 2").count() == 10


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_event_store_handles_empty_loads_null_ids_and_duplicates(
    spark, tmp_path, deliver, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(incremental, "BROADCAST_BYTES", broadcast_bytes)
    store = EventStore(spark, str(tmp_path))
    null_fields_row = make_event(1, None, None, None, None, None)
    null_id_row = make_event(None, 2, 5)
    valid_row = make_event(2, 2, DAY)
    for load_id, rows in enumerate(
        [
            [],
            [null_fields_row, null_fields_row, null_id_row],
            [],
            [null_id_row, null_id_row],
            [null_fields_row, valid_row],
        ]
    ):
        deliver(store, load_id, *rows)
    assert_same_rows(
        store.read(),
        [(*null_fields_row, 3), (*null_id_row, 1), (*null_id_row, 2), (*valid_row, 1)],
    )
    assert (
        "SortMergeJoin"
        in physical_plan(store._look_up(spark.range(3).toDF("event_id")))
    ) == (not broadcast_bytes)


@pytest.mark.parametrize("kind", [SessionTable, EventStore])
def test_rows_written_are_proportional_to_load_size(spark, tmp_path, deliver, kind):
    target = kind(spark, str(tmp_path))
    deliver(target, 1, *(make_event(n, n % 500, n * 100) for n in range(3_000)))
    initial_row_count = count_parquet_rows(tmp_path)
    late_or_duplicate_events = [
        make_event(n, n % 500, n * 100) for n in range(0, 3_000, 300)
    ]
    new_events = [make_event(n, n % 500, n * 100) for n in range(3_000, 3_036)]
    deliver(target, 2, *late_or_duplicate_events, *new_events)
    assert initial_row_count == 3_000 and count_parquet_rows(
        tmp_path
    ) - initial_row_count == len(new_events) + 2 * len(late_or_duplicate_events)
    assert target.read().count() == 3_036


def test_compaction_limits_layer_count_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "LAYERS_PER_MERGE", 2)
    target = stored_table.StoredTable(
        spark, str(tmp_path), "id bigint, load int", col("id") % 2, ["id"]
    )
    expected = {}
    for load_id, ids in enumerate(
        [range(6), range(1), range(4, 8), range(2, 3), range(3, 5), range(4, 5)]
    ):
        upserts_df = spark.range(ids.start, ids.stop).withColumn("load", lit(load_id))
        target.amend(load_id, upserts_df, target.read().filter(col("id").isin(*ids)))
        expected |= dict.fromkeys(ids, load_id)
        assert_same_rows(target.read(), expected.items())
    assert (
        sum(
            path.endswith("period=0/kind=rows")
            for path in target.latest_commit().folders
        )
        == 2
    )
    assert target.latest_commit().load_runs == [[0, 5]]


def test_load_rewrites_only_affected_weekly_partitions(spark, tmp_path, deliver):
    target = HourlyPageTable(spark, str(tmp_path))
    deliver(target, 1, make_event(1, 1, 40_000), make_event(2, 1, 20 * DAY + 40_000))
    initial_files = set(target.read().inputFiles())
    deliver(target, 2, make_event(3, 1, 20 * DAY + 40_001))
    unchanged_files = initial_files & set(target.read().inputFiles())
    assert (len(initial_files), len(unchanged_files)) == (2, 1)
    [superseded_dir] = target.stored.superseded_folders()
    assert superseded_dir in (initial_files - unchanged_files).pop()


@pytest.mark.parametrize("kind", [HourlyPageTable, SessionTable, EventStore])
def test_loads_are_atomic_and_idempotent(spark, tmp_path, deliver, monkeypatch, kind):
    first_load = [make_event(1, 1, 0), make_event(2, 2, 0)]
    second_load = [make_event(1, 1, 0), make_event(3, 1, 900)]
    baseline = kind(spark, str(tmp_path / "a"))
    interrupted = kind(spark, str(tmp_path / "b"))
    deliver(baseline, 1, *first_load)
    rows_after_first_load = collect_rows(baseline.read())
    deliver(baseline, 2, *second_load)

    def fail_commit(*_):
        raise OSError("stopped")

    deliver(interrupted, 1, *first_load)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(stored_table, "publish_text", fail_commit)
        deliver(interrupted, 2, *second_load)
    assert_same_rows(interrupted.read(), rows_after_first_load)

    restarted = kind(spark, str(tmp_path / "b"))
    for load_id, rows in [(2, second_load), (2, second_load), (1, first_load)]:
        deliver(restarted, load_id, *rows)
    assert_same_rows(restarted.read(), baseline.read())


def test_latest_commit_is_found_and_stores_load_ids_as_ranges(spark, tmp_path):
    target = stored_table.StoredTable(spark, str(tmp_path), "id bigint", lit(0))
    for load_id in range(10):
        assert target.latest_commit().number == load_id
        target.rewrite(load_id, {"0"}, spark.range(load_id, load_id + 1).union)
    assert target.latest_commit().load_runs == [[0, 9]]
    assert_same_rows(target.read(), spark.range(10))


def test_write_conflict_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    target = stored_table.StoredTable(spark, str(tmp_path), "id bigint", lit(0))

    def update_with_concurrent_commit(existing_df):
        target.rewrite(2, {"0"}, spark.range(2, 3).union)
        return existing_df.union(spark.range(1, 2))

    with pytest.raises(FileExistsError):
        target.rewrite(1, {"0"}, update_with_concurrent_commit)
    assert collect_rows(target.read()) == [(2,)] and not target.holds(1)
