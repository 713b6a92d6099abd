"""Sessionization: group each user's events into sessions separated by an inactivity gap.

Timestamps are truncated to whole seconds, and inactivity exactly equal to the gap continues the
session. Rows with a null user or timestamp are not assigned to a session.

To limit skew, no window runs over a user's raw events. Events are pre-aggregated by user and time
bucket (``cell``) before any shuffle, using buckets too short to contain a session break. Only the
buckets are sorted, and with the default gap a user has at most 48 per day at any event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from footfall.domain import PURCHASE, SESSION_GAP_MINUTES
from footfall.functions.numeric import finite, floor_to, total
from footfall.functions.times import epoch_seconds, from_epoch_seconds, seconds_between
from footfall.operators.joins import salted_join
from footfall.operators.ordered import with_lag
from footfall.runtime.workspace import materialize_to_parquet

Combiner = Callable[[Column | str], Column]


class Measure(NamedTuple):
    """A per-event value and its aggregate function, which must also merge its own partial results."""

    combine: Combiner
    value: Column


def gap_seconds(gap_minutes: float) -> int:
    if gap_minutes < 0:
        raise ValueError("the session gap cannot be negative")
    return int(gap_minutes * 60)


def timed_events(events: DataFrame) -> DataFrame:
    """Drop events with a null user or timestamp and add ``second``, the time in whole epoch seconds."""
    valid_df = events.filter(col("user_id").isNotNull() & col("ts").isNotNull())
    return valid_df.withColumn("second", epoch_seconds(col("ts")))


def _time_bucket(gap_minutes: float) -> Column:
    return floor_to(col("second"), gap_seconds(gap_minutes) + 1).alias("cell")


def _span_aggregates() -> list[Column]:
    return [
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        count("*").alias("events"),
    ]


def aggregate_activity_buckets(
    events: DataFrame, gap_minutes: float, *aggregates: Column
) -> DataFrame:
    """Compute ``first_second``, ``last_second``, ``events`` and ``aggregates`` per user and ``cell``."""
    return (
        timed_events(events)
        .groupBy("user_id", _time_bucket(gap_minutes))
        .agg(*_span_aggregates(), *aggregates)
    )


def session_number(gap_minutes: float) -> Column:
    """Return the 1-based, per-user session number of each activity span. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    prev_max_end = F.max("last_second").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_second") - prev_max_end > gap_seconds(gap_minutes)
    return count_if(exceeds_gap).over(user_window) + 1


def merge_spans(
    spans: DataFrame, gap_minutes: float, combiners: Mapping[str, Combiner]
) -> DataFrame:
    """Merge activity spans (time buckets or existing sessions) into one row per session."""
    start_second = F.min("first_second")
    end_second = F.max("last_second")
    return (
        spans.withColumn("session_id", session_number(gap_minutes))
        .groupBy("user_id", "session_id")
        .agg(
            from_epoch_seconds(start_second).alias("started_at"),
            from_epoch_seconds(end_second).alias("ended_at"),
            F.sum("events").alias("events"),
            (end_second - start_second).alias("seconds"),
            *(combine(name).alias(name) for name, combine in combiners.items()),
        )
    )


def sessions(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, **measures: Measure
) -> DataFrame:
    """Aggregate events into one row per ``user_id`` and ``session_id``.

    Each row has ``started_at``, ``ended_at``, ``events``, ``seconds`` and one column per measure.
    """
    bucket_aggregates = (
        combine(value).alias(name) for name, (combine, value) in measures.items()
    )
    combiners = {name: measure.combine for name, measure in measures.items()}
    return merge_spans(
        aggregate_activity_buckets(events, gap_minutes, *bucket_aggregates),
        gap_minutes,
        combiners,
    )


def sessionize(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Assign a ``session_id`` to each event.

    The join key includes the time bucket to spread out skewed users, and hot buckets are salted.
    """
    bucket_sessions = aggregate_activity_buckets(events, gap_minutes).select(
        "user_id",
        "cell",
        col("events").alias("_events"),
        session_number(gap_minutes).alias("session_id"),
    )
    bucketed_df = timed_events(events).select(
        *events.columns, _time_bucket(gap_minutes)
    )
    sessionized_df = salted_join(
        bucketed_df,
        materialize_to_parquet(bucket_sessions),
        ["user_id", "cell"],
        "_events",
    )
    return sessionized_df.select(*events.columns, "session_id")


def with_gaps(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Add the user's previous timestamp ``prev_ts``, the elapsed ``gap_seconds`` and ``is_start``."""
    valid_df = timed_events(events).select(*events.columns)
    gap = seconds_between(col("prev_ts"), col("ts"))
    return with_lag(valid_df, "user_id", ["ts", "event_id"], prev_ts="ts").withColumns(
        {
            "gap_seconds": gap,
            "is_start": gap.isNull() | (gap > gap_seconds(gap_minutes)),
        }
    )


def session_stats(
    sessions_df: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``sessions`` count, ``avg_session_events`` and exact ``median_session_seconds``.

    The median comes from a histogram of durations. Durations are whole seconds, so its size is
    bounded by the length of the period, regardless of the number of sessions. Columns in ``sums``
    are also summed, and rows with null ``seconds`` contribute only to those sums.
    """
    sum_aggregates = [total(name).alias(name) for name in sums]
    duration_histogram = sessions_df.groupBy(*by, "seconds").agg(
        count("seconds").alias("sessions"),
        F.sum(when(col("seconds").isNotNull(), col("events"))).alias("events"),
        *sum_aggregates,
    )
    return duration_histogram.groupBy(*by).agg(
        *sum_aggregates,
        total("sessions").alias("sessions"),
        try_divide(F.sum("events"), F.sum("sessions")).alias("avg_session_events"),
        percentile("seconds", 0.5, col("sessions")).alias("median_session_seconds"),
    )


def summarize_audience_and_sessions(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row of exact audience metrics and :func:`session_stats` from a single scan.

    Time buckets carry buyer and visitor flags, and each user is counted in their first bucket.
    Rows with a null user or timestamp go into separate buckets that are excluded from sessions.
    """
    is_purchase = col("event") == PURCHASE
    has_user = col("user_id").isNotNull()
    role_flags = bool_or(is_purchase).alias("buyer"), bool_or(~is_purchase).alias(
        "visitor"
    )
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    full_user_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_bucket = has_user & (row_number().over(user_window) == 1)
    audience_flags = {
        "users": is_first_bucket,
        "buyers": is_first_bucket & bool_or("buyer").over(full_user_window),
        "visitors": is_first_bucket & bool_or("visitor").over(full_user_window),
    }
    sessions_df = (
        events.withColumn("second", epoch_seconds(col("ts")))
        .groupBy("user_id", _time_bucket(gap_minutes))
        .agg(
            *_span_aggregates(),
            *role_flags,
            total(finite(col("price"))).alias("revenue"),
        )
        .withColumns(
            {
                **audience_flags,
                "session_id": when(
                    has_user & col("cell").isNotNull(), session_number(gap_minutes)
                ),
            }
        )
        .groupBy("user_id", "session_id")
        .agg(
            when(
                col("session_id").isNotNull(),
                F.max("last_second") - F.min("first_second"),
            ).alias("seconds"),
            *(F.sum(name).alias(name) for name in ("events", "revenue")),
            *(count_if(name).alias(name) for name in audience_flags),
        )
    )
    count_cols = ["row_count", *audience_flags]
    totals = session_stats(
        sessions_df.withColumn("row_count", col("events")),
        sums=[*count_cols, "revenue"],
    )
    return totals.select(
        *count_cols,
        try_divide("buyers", "visitors").alias("conversion"),
        *totals.drop(*count_cols).columns,
    )


def compare_gaps(events: DataFrame, gaps_minutes: Sequence[int]) -> DataFrame:
    """Compute :func:`session_stats` per ``gap_minutes``. All gaps share one scan, shuffle and sort."""
    gaps = sorted(set(gaps_minutes))
    session_id_by_gap = map_from_arrays(lit(gaps), array(*map(session_number, gaps)))
    sessions_df = (
        aggregate_activity_buckets(events, gaps[0])
        .withColumn("numbers", session_id_by_gap)
        .select("*", explode("numbers").alias("gap_minutes", "session_id"))
        .groupBy("user_id", "gap_minutes", "session_id")
        .agg(
            F.sum("events").alias("events"),
            (F.max("last_second") - F.min("first_second")).alias("seconds"),
        )
    )
    gaps_df = events.sparkSession.tvf.explode(lit(gaps)).toDF("gap_minutes")
    stats = session_stats(sessions_df, ["gap_minutes"])
    return gaps_df.join(stats, "gap_minutes", "left").fillna(0, ["sessions"])


def aggregate_by_session_number(sessions_df: DataFrame) -> DataFrame:
    """Compute ``users``, ``events`` and overall ``span_seconds`` per session number, across users."""
    return sessions_df.groupBy("session_id").agg(
        count("*").alias("users"),
        F.sum("events").alias("events"),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias("span_seconds"),
    )


def daily_session_stats(sessions_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the session count, mean event count and median duration per ``start_date``.

    The median is approximate, with a relative rank error of at most ``1/accuracy``.
    """
    return sessions_df.groupBy(col("started_at").cast("date").alias("start_date")).agg(
        count("*").alias("sessions"),
        avg("events").alias("avg_session_events"),
        percentile_approx("seconds", 0.5, accuracy)
        .cast("double")
        .alias("median_seconds"),
    )


def user_activity(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute per-user ``events``, ``visits`` (sessions), ``seconds_on_site``, ``purchases`` and ``spend``."""
    is_purchase = col("event") == PURCHASE
    sessions_df = sessions(
        events,
        gap_minutes,
        purchases=Measure(F.sum, is_purchase.cast("int")),
        spend=Measure(F.sum, when(is_purchase, finite(col("price")))),
    )
    return sessions_df.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        count("*").alias("visits"),
        F.sum("seconds").alias("seconds_on_site"),
        total("purchases").alias("purchases"),
        total("spend").alias("spend"),
    )
