"""Data quality checks of the clickstream against its schema and allowed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from footfall.domain import EVENTS, PAGES, PRICE_RANGE, PURCHASE
from footfall.functions.categories import encode_category, null_if_out_of_domain


def with_category_codes(events: DataFrame) -> DataFrame:
    """Add ``page_code`` and ``event_code``: indexes into the allowed values, or null if not found."""
    return events.withColumns(
        {
            "page_code": encode_category(col("page"), PAGES),
            "event_code": encode_category(col("event"), EVENTS),
        }
    )


def _build_violation_conditions() -> dict[str, Column]:
    price, (low, high) = col("price"), PRICE_RANGE
    is_valid_price = when(
        col("event") == PURCHASE, (price >= low) & (price < high)
    ).otherwise(price == 0)
    return {
        "null_users": col("user_id").isNull(),
        "null_times": col("ts").isNull(),
        "bad_pages": null_if_out_of_domain(col("page"), PAGES).isNull(),
        "bad_events": null_if_out_of_domain(col("event"), EVENTS).isNull(),
        "bad_prices": price.isNull() | ~is_valid_price,
    }


def audit_deliveries(events: DataFrame) -> DataFrame:
    """Count rows, violations of each check and ``redeliveries`` per ``arrival_date``.

    Redeliveries are a day's row count minus the events first seen that day. Using a min aggregate
    per event instead of ranking its duplicates scales to any number of duplicates.
    """
    violations = _build_violation_conditions()
    deliveries = events.withColumn("arrival_date", col("received_at").cast("date"))
    daily_counts = deliveries.groupBy("arrival_date").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    new_event_counts = (
        deliveries.groupBy("event_id")
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(count("*").alias("new_events"))
    )
    redeliveries = col("row_count") - coalesce("new_events", lit(0))
    return daily_counts.join(new_event_counts, "arrival_date", "left").select(
        "arrival_date", "row_count", *violations, redeliveries.alias("redeliveries")
    )
