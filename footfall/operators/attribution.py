"""Attribute each purchase's revenue to the pages on its conversion path.

A purchase's path is all the user's events since their previous purchase, or the purchase itself if
there are none. Paths are unbounded, so they are never collected. Events are bucketed by range, which
splits high-volume users, and each segment (the part of a path within one bucket) is aggregated in its
bucket. A running total over these aggregates then assigns segments to paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from footfall.domain import PURCHASE
from footfall.functions.numeric import finite, total
from footfall.operators.joins import salted_join
from footfall.operators.ordered import BUCKET, bucket_by_range, with_running_total
from footfall.runtime.workspace import materialize_to_parquet

_SEGMENT_KEYS = ["user_id", "piece", "stretch"]


def attribute_revenue(events: DataFrame) -> DataFrame:
    """Compute ``touches`` and first-touch, last-touch and linear revenue for each page on any path."""
    segment_pages = materialize_to_parquet(_aggregate_path_segments(events))
    is_touch = ~col("is_purchase")
    segments = segment_pages.groupBy(*_SEGMENT_KEYS).agg(
        F.max("value").alias("value"),
        total(when(is_touch, col("touches"))).alias("touches"),
        F.min("first").alias("first"),
        F.max(when(is_touch, col("last"))).alias("last_touch"),
        F.max("last").alias("last"),
        count("*").alias("pages"),
    )
    converted_segments = materialize_to_parquet(
        _with_path_totals(materialize_to_parquet(segments)).filter(
            col("path_value").isNotNull()
        )
    )

    def sum_revenue(weight: Column) -> Column:
        return total(col("path_value") * weight.cast("double"))

    return (
        salted_join(segment_pages, converted_segments, _SEGMENT_KEYS, "pages")
        .filter(is_touch | (col("length") == 0))
        .groupBy("page")
        .agg(
            F.sum("touches").alias("touches"),
            sum_revenue(col("first") == col("path_first")).alias("first_touch_revenue"),
            sum_revenue(col("last") == col("path_last")).alias("last_touch_revenue"),
            sum_revenue(col("touches") / greatest("length", lit(1))).alias(
                "linear_revenue"
            ),
        )
    )


def _aggregate_path_segments(events: DataFrame) -> DataFrame:
    """Count ``touches`` and find the ``first`` and ``last`` touch per path segment and page.

    Purchases get separate rows with a ``value``. The segment id (``stretch``) increases with time
    within each user and bucket (``piece``).
    """
    is_purchase = col("event").eqNullSafe(PURCHASE)
    value = when(is_purchase, coalesce(finite(col("price")), lit(0.0)))
    payload = struct(
        "user_id", "ts", "page", is_purchase.alias("is_purchase"), value.alias("value")
    )
    deduplicated = events.groupBy("event_id").agg(
        min_by(payload, "received_at").alias("facts")
    )
    valid_events = materialize_to_parquet(
        deduplicated.select("event_id", "facts.*").dropna(subset=["user_id", "ts"])
    )
    buckets = bucket_by_range(valid_events, ["user_id", "ts", "event_id"])
    sort_key = struct("ts", "event_id")
    desc_window = Window.partitionBy("user_id", BUCKET).orderBy(
        desc("ts"), desc("event_id")
    )
    remaining_purchases = count_if("is_purchase").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # With no purchase remaining in its bucket, an event can be on a path only if its user spans the next bucket.
    may_be_on_path = (col("stretch") < 0) | (
        col("user_id") == buckets.last_row["user_id"]
    )
    return (
        buckets.rows.withColumn("stretch", -remaining_purchases)
        .filter(may_be_on_path)
        .withColumnRenamed(BUCKET, "piece")
        .groupBy(*_SEGMENT_KEYS, "is_purchase", "page")
        .agg(
            F.max("value").alias("value"),
            count("*").alias("touches"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )


def _with_path_totals(segments: DataFrame) -> DataFrame:
    """Return each segment with its path's value, length and endpoints. A path has at most one segment per bucket."""
    ends_path = col("value").isNotNull().cast("int")
    with_purchase_count = with_running_total(
        segments, ["user_id"], ["piece", "stretch"], ends_path, "purchases"
    )
    path_window = Window.partitionBy("user_id", "path")
    return with_purchase_count.withColumn("path", col("purchases") - ends_path).select(
        *_SEGMENT_KEYS,
        "pages",
        F.max("value").over(path_window).alias("path_value"),
        F.sum("touches").over(path_window).alias("length"),
        F.min("first").over(path_window).alias("path_first"),
        coalesce(
            F.max("last_touch").over(path_window), F.max("last").over(path_window)
        ).alias("path_last"),
    )
