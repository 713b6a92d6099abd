"""Streaming jobs over the clickstream and the customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from footfall.domain import PURCHASE, SESSION_GAP_MINUTES
from footfall.functions.times import epoch_day
from footfall.operators import traffic
from footfall.operators.dashboard import key_figures
from footfall.streaming.incremental import EventStore, SessionTable
from footfall.streaming.sinks import Destination, LiveTable


def store_events(events: DataFrame, destination: Destination) -> LiveTable:
    """Ingest events into an :class:`EventStore`, deduplicating redeliveries."""
    store = EventStore(events.sparkSession, destination.table_folder)
    return LiveTable(destination.for_each_batch(events, store.apply), store.read)


def track_sessions(
    events: DataFrame,
    destination: Destination,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> LiveTable:
    """Maintain a :class:`SessionTable`, including open sessions.

    Spark's ``session_window`` would have to drop late rows, or else emit all sessions every batch.
    """
    table = SessionTable(events.sparkSession, destination.table_folder, gap_minutes)
    query = destination.for_each_batch(events.select("user_id", "ts"), table.apply)
    return LiveTable(query, table.read)


def track_hourly_events(events: DataFrame, destination: Destination) -> LiveTable:
    """Maintain ``events`` and ``revenue`` totals per hour and event type."""
    totals = traffic.hourly_volume(events, ["event"], traffic.revenue())
    return destination.keep_current(
        totals, ["hour_start", "event"], epoch_day(col("hour_start"), 28)
    )


def track_page_reach(events: DataFrame, destination: Destination) -> LiveTable:
    """Maintain ``events`` and approximate distinct ``users`` per page. State is a fixed-size sketch per page."""
    return destination.keep_current(traffic.page_reach(events, exact=False), ["page"])


def track_daily_conversion(events: DataFrame, destination: Destination) -> LiveTable:
    """Maintain exact daily ``buyers`` and ``visitors`` counts, and the ``conversion`` rate."""
    is_purchase = col("bought")
    user_activity = traffic.dated_events(events).select(
        "event_date", "user_id", (col("event") == PURCHASE).alias("bought")
    )
    return destination.keep_daily_summary(
        user_activity.dropna(),
        "event_date",
        ["user_id", "bought"],
        count_if(is_purchase).alias("buyers"),
        count_if(~is_purchase).alias("visitors"),
        try_divide(count_if(is_purchase), count_if(~is_purchase)).alias("conversion"),
    )


def track_region_figures(customers: DataFrame, destination: Destination) -> LiveTable:
    """Maintain the dashboard's KPIs per region as customer records arrive."""
    return destination.keep_current(key_figures(customers, ["region"]), ["region"])
