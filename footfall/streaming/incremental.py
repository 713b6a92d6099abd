"""Stored tables that ingest the clickstream incrementally, without reprocessing earlier loads.

``apply(load_id, events)`` merges one load and is idempotent for each load ID. A scheduler can
call it directly, and the streaming jobs call it for each micro-batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, min_by, struct

from footfall.domain import SESSION_GAP_MINUTES
from footfall.functions.times import epoch_day, epoch_seconds, from_epoch_seconds
from footfall.operators.sessions import (
    aggregate_activity_buckets,
    gap_seconds,
    merge_spans,
    session_number,
    timed_events,
)
from footfall.operators.traffic import hourly_volume, revenue
from footfall.runtime.parallel import BROADCAST_BYTES
from footfall.runtime.workspace import cached
from footfall.sources.stored_table import StoredTable
from footfall.sources.tables import SCHEMAS

# Approximate size of one ID in the hash table of a broadcast join.
_BROADCAST_ID_BYTES = 64


class IncrementalTable(ABC):
    """Base class for stored tables that are updated from one load of events at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        key: Sequence[str] = (),
    ) -> None:
        self.stored = StoredTable(spark, folder, schema, partition, key)

    def read(self) -> DataFrame:
        return self.stored.read()

    def apply(self, load_id: int, events: DataFrame) -> None:
        if not self.stored.holds(load_id):
            self._take(load_id, events)

    @abstractmethod
    def _take(self, load_id: int, events: DataFrame) -> None:
        """Merge and commit a load that has not been applied yet."""


class HourlyPageTable(IncrementalTable):
    """``events`` and ``revenue`` totals per hour and page, with the ``last_load`` that updated them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "hour_start timestamp_ntz, page string, events bigint, revenue double, last_load int"
        super().__init__(
            spark, folder, schema, epoch_day(col("hour_start"), span_days=7)
        )

    def _take(self, load_id: int, events: DataFrame) -> None:
        load_totals = hourly_volume(events, ["page"], revenue()).withColumn(
            "last_load", lit(load_id)
        )
        sum_exprs = F.sum("events").alias("events"), F.sum("revenue").alias("revenue")

        def merge_totals(existing: DataFrame) -> DataFrame:
            grouped = existing.unionByName(load_totals).groupBy("hour_start", "page")
            return grouped.agg(*sum_exprs, F.max("last_load").alias("last_load"))

        with cached(load_totals):
            self.stored.rewrite(
                load_id, self.stored.partitions_of(load_totals), merge_totals
            )


class SessionTable(IncrementalTable):
    """One row per session. A late event may move a session's start or merge two sessions.

    Sessions have no maximum length, so they are partitioned by both start and end day. A load then
    reads only the partitions within one session gap of its events. It writes only the sessions
    that gain an event. All loads of one table must use the same gap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: float = SESSION_GAP_MINUTES
    ) -> None:
        schema = (
            "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, "
            "first_load int, last_load int"
        )
        day_range = concat_ws(
            "_", epoch_day(col("started_at")), epoch_day(col("ended_at"))
        )
        super().__init__(
            spark, folder, schema, day_range, key=["user_id", "started_at"]
        )
        self.gap_minutes = gap_minutes

    def _partitions_within_reach(self, events: DataFrame) -> set[str]:
        gap = gap_seconds(self.gap_minutes)
        affected_ranges = (
            timed_events(events)
            .groupBy(col("ts").cast("date"))
            .agg(
                epoch_day(from_epoch_seconds(F.min("second") - gap)).alias("first"),
                epoch_day(from_epoch_seconds(F.max("second") + gap)).alias("last"),
            )
            .collect()
        )

        def overlaps_affected_range(partition: str) -> bool:
            first_day, last_day = map(int, partition.split("_"))
            return any(
                first_day <= bounds["last"] and bounds["first"] <= last_day
                for bounds in affected_ranges
            )

        return set(filter(overlaps_affected_range, self.stored.partitions()))

    def _take(self, load_id: int, events: DataFrame) -> None:
        load_aggs = {"first_load": F.min, "last_load": F.max}
        buckets = aggregate_activity_buckets(events, self.gap_minutes).withColumns(
            dict.fromkeys(load_aggs, lit(load_id))
        )
        existing = self.stored.read(self._partitions_within_reach(events))
        candidate_sessions = existing.join(
            events.select("user_id").distinct(), "user_id", "left_semi"
        ).withColumns(
            {
                "first_second": epoch_seconds(col("started_at")),
                "last_second": epoch_seconds(col("ended_at")),
            }
        )
        affected_spans = (
            candidate_sessions.unionByName(buckets, allowMissingColumns=True)
            .withColumn("session_id", session_number(self.gap_minutes))
            .withColumn(
                "new_cells",
                count("cell").over(Window.partitionBy("user_id", "session_id")),
            )
            .filter(col("new_cells") > 0)
        )
        with cached(affected_spans):
            merged = merge_spans(affected_spans, self.gap_minutes, load_aggs)
            replaced = affected_spans.filter(col("cell").isNull())
            self.stored.amend(
                load_id,
                merged.select(*existing.columns),
                replaced.select(*existing.columns),
            )


class EventStore(IncrementalTable):
    """Events deduplicated by ID, keeping the earliest arrival and a count of ``deliveries``.

    Events are partitioned by arrival day. A load looks up its IDs to find the partitions that hold its
    events, normally the last few, and upserts only those events. The lookup skips the files outside
    the load's ID range: most of them if IDs tend to increase over time, none if IDs are random.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS['web_events']}, deliveries bigint"
        super().__init__(
            spark, folder, schema, epoch_day(col("received_at")), key=["event_id"]
        )

    def _take(self, load_id: int, events: DataFrame) -> None:
        with cached(events.select("event_id").distinct()) as ids, cached(
            self._look_up(ids)
        ) as existing:
            payload_cols = [
                name
                for name in existing.columns
                if name not in ("event_id", "deliveries")
            ]
            earliest = min_by(struct(*payload_cols), "received_at").alias("earliest")
            merged = (
                existing.unionByName(events.withColumn("deliveries", lit(1)))
                .groupBy("event_id")
                .agg(earliest, F.sum("deliveries").alias("deliveries"))
            )
            self.stored.amend(
                load_id, merged.select("event_id", "earliest.*", "deliveries"), existing
            )

    def _look_up(self, ids: DataFrame) -> DataFrame:
        """Return the stored events that match ``ids``. Cache ``ids`` first, since it is read three times."""
        if not self.stored.partitions():
            return self.read()
        min_id, max_id, id_count = ids.agg(
            F.min("event_id"), F.max("event_id"), count("*")
        ).first()
        if id_count * _BROADCAST_ID_BYTES > BROADCAST_BYTES:
            # Force a sort-merge join: cached IDs compress so well that Spark could broadcast millions of them.
            ids = ids.hint("merge")

        def filter_by_ids(existing: DataFrame) -> DataFrame:
            in_range = existing.filter(col("event_id").between(min_id, max_id))
            return in_range.join(ids, "event_id", "left_semi")

        partitions = self.stored.partitions_of(filter_by_ids(self.read()))
        return filter_by_ids(self.stored.read(partitions))
