"""Tests for applying a user-supplied pandas function to each user's event history."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.operators.per_user import (
    apply_per_user,
    apply_per_user_in_batches,
    number_session_steps,
)
from tests.brute_force import split_into_sessions
from tests.support import assert_same_rows, make_event, collect_rows, table

SUMMARY_SCHEMA = "user_id bigint, users bigint, events bigint, in_order boolean"


@pytest.fixture
def summarize():
    def summarize_history(history: pd.DataFrame) -> pd.DataFrame:
        user_ids = history["user_id"]
        return history.head(1)[["user_id"]].assign(
            users=user_ids.nunique(dropna=False),
            events=len(history),
            in_order=history["ts"].is_monotonic_increasing,
        )

    return summarize_history


@pytest.fixture
def clicks() -> list[tuple]:
    """Return events whose user IDs include a hot key, a null and a value that loses precision as a float."""
    rng = random.Random(3)
    user_ids = [17] * 10 + [2**62 + 1, None, *range(12)]
    return [
        make_event(i // 2, rng.choice(user_ids), rng.randrange(300) * 600)
        for i in range(600)
    ]


@pytest.fixture(autouse=True)
def histories_span_several_batches(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)


def test_udf_receives_one_complete_sorted_history_per_call(spark, clicks, summarize):
    actual = apply_per_user(
        table(spark, "web_events", clicks), summarize, SUMMARY_SCHEMA
    )
    event_counts = Counter(row[1] for row in clicks)
    assert_same_rows(
        actual, [(user_id, 1, count, True) for user_id, count in event_counts.items()]
    )


def test_supports_custom_grouping_key_and_empty_results(spark):
    rows = [
        make_event(1, 1, 5, "home"),
        make_event(2, 2, 0, "home"),
        make_event(3, 2, 9, "cart"),
    ]
    actual = apply_per_user(
        table(spark, "web_events", rows),
        lambda pdf: pdf.iloc[1:][["event_id", "page"]],
        "page string, event_id bigint",
        key="page",
    )
    assert collect_rows(actual) == [("home", 1)]


@pytest.mark.parametrize("columns", [["user_id"], ["user_id", "page", "event"]])
def test_output_schema_mismatch_raises(spark, clicks, columns):
    events = table(spark, "web_events", clicks)
    with pytest.raises(PythonException, match="not the declared"):
        apply_per_user(
            events, lambda pdf: pdf[columns], "user_id bigint, page string"
        ).collect()


def test_rejects_reserved_column_name(spark, clicks, summarize):
    with pytest.raises(ValueError, match="reserved"):
        apply_per_user(
            table(spark, "web_events", clicks).withColumn("part", lit(1)),
            summarize,
            SUMMARY_SCHEMA,
        )


def test_batched_udf_receives_sorted_history_and_can_stop_early(spark, clicks):
    def take_first_twenty(batches):
        remaining = 20
        for batch in batches:
            yield batch.head(remaining)[["user_id", "ts"]]
            if (remaining := remaining - len(batch)) <= 0:
                return

    events = table(spark, "web_events", clicks)
    schema = "user_id bigint, ts timestamp_ntz"
    expected = apply_per_user(
        events, lambda history: history.head(20)[["user_id", "ts"]], schema
    )
    assert_same_rows(
        apply_per_user_in_batches(events, take_first_twenty, schema), expected
    )


def test_all_apply_modes_agree_on_history_over_one_million_rows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    events = spark.range(1_100_005).selectExpr(
        "if(id < 5, 1, 17) AS user_id", "id AS ts"
    )
    kwargs = {
        "schema": "user_id int, first bigint, last bigint, events bigint",
        "order": ["ts"],
    }

    def summarize_range(history):
        bounds = history["ts"].iloc[[0, -1]].tolist()
        return history.head(1)[["user_id"]].assign(
            first=bounds[0], last=bounds[1], events=len(history)
        )

    def summarize_range_in_batches(batches):
        result = summarize_range(next(batches))
        for batch in batches:
            assert (
                len(batch) <= 10_000
                and batch["ts"].iloc[0] == result["last"].iloc[0] + 1
            )
            result = result.assign(
                last=batch["ts"].iloc[-1], events=result["events"] + len(batch)
            )
        yield result

    def merge_partials(partials):
        totals = partials.groupBy("user_id").agg(
            F.min("first"), F.max("last"), F.sum("events")
        )
        return totals.toDF("user_id", "first", "last", "events")

    expected = [(1, 0, 4, 5), (17, 5, 1_100_004, 1_100_000)]
    assert_same_rows(apply_per_user(events, summarize_range, **kwargs), expected)
    assert_same_rows(
        apply_per_user(events, summarize_range, stitch=merge_partials, **kwargs),
        expected,
    )
    assert_same_rows(
        apply_per_user_in_batches(events, summarize_range_in_batches, **kwargs),
        expected,
    )


def test_udf_input_is_capped_at_max_rows_when_stitch_is_set(spark, clicks):
    def count_events(history):
        return history.head(1)[["user_id"]].assign(
            events=len(history), largest=len(history)
        )

    def merge_counts(partials):
        agg_exprs = F.sum("events").alias("events"), F.max("largest").alias("largest")
        return partials.groupBy("user_id").agg(*agg_exprs)

    schema = "user_id bigint, events bigint, largest bigint"
    actual = apply_per_user(
        table(spark, "web_events", clicks),
        count_events,
        schema,
        stitch=merge_counts,
        max_rows=50,
    )
    event_counts = Counter(row[1] for row in clicks)
    assert_same_rows(
        actual,
        [(user_id, count, min(count, 50)) for user_id, count in event_counts.items()],
    )


@pytest.mark.parametrize("max_rows", [1, 7, 10_000])
def test_session_step_numbers_are_independent_of_chunk_size(
    spark, clicks, tiny_pieces, max_rows
):
    clicks += [make_event(-1, 17, 6_000)] * 80
    expected, session_counts = [], Counter()
    for session in split_into_sessions(clicks):
        user_id = session[0][1]
        session_counts[user_id] += 1
        expected += [
            (row[0], user_id, session_counts[user_id], step)
            for step, row in enumerate(session, start=1)
        ]
    actual = number_session_steps(table(spark, "web_events", clicks), max_rows=max_rows)
    assert_same_rows(actual, expected)
