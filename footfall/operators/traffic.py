"""Clickstream aggregations for volume, reach, revenue and conversion.

Rows are not deduplicated, strings are matched exactly, and revenue is the sum of finite prices. A
buyer is a user with a purchase, and a visitor is a user with any other non-null event. A user can
be either or both, so conversion (buyers / visitors) can exceed 1.

Exact user counts pre-aggregate by user to limit skew: a high-volume user is reduced to one row
before the shuffle, and a hot page or date is distributed by user. Approximate counts shuffle only
fixed-size sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    when,
)

from footfall.domain import PURCHASE
from footfall.functions.numeric import finite, floor_to, total
from footfall.functions.times import (
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    week_start,
)
from footfall.runtime.session import overridden
from footfall.runtime.workspace import materialize

# Relative standard deviation of approximate distinct counts. Halving it quadruples the 1.6 KB sketch.
ESTIMATE_DEVIATION = 0.025

# Spark falls back to sort-based aggregation above this many sketches per task (up to 4 KB each).
# The default threshold is 128.
_SKETCH_AGGREGATION_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768"
}


def _event_count() -> Column:
    return count("*").alias("events")


def revenue() -> Column:
    """Return an aggregate expression that sums finite prices as ``revenue``."""
    return total(finite(col("price"))).alias("revenue")


def _with_conversion(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    conversion = try_divide("buyers", "visitors").alias("conversion")
    return counts_df.select(
        *group_cols, "events", "users", "buyers", "visitors", conversion, "revenue"
    )


def dated_events(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and add ``event_date``."""
    return events.filter(col("ts").isNotNull()).withColumn(
        "event_date", col("ts").cast("date")
    )


def event_totals(events: DataFrame) -> DataFrame:
    """Aggregate ``events`` and ``revenue`` by event type."""
    return events.groupBy("event").agg(_event_count(), revenue())


def page_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` per page."""
    return events.groupBy("page").agg(_event_count())


def page_reach(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    exact: bool,
    rsd: float = ESTIMATE_DEVIATION,
) -> DataFrame:
    """Count ``events`` and distinct ``users`` per page."""
    if not exact:
        approx_users = approx_count_distinct("user_id", rsd).alias("users")
        return events.groupBy(*group_cols, "page").agg(_event_count(), approx_users)
    per_user_df = events.groupBy(*group_cols, "page", "user_id").agg(_event_count())
    return per_user_df.groupBy(*group_cols, "page").agg(
        F.sum("events").alias("events"), count("user_id").alias("users")
    )


def _hour_start() -> Column:
    return floor_to(epoch_seconds(col("ts")), HOUR_SECONDS).alias("hour_start")


def hourly_volume(
    events: DataFrame, group_cols: Sequence[str] = (), *agg_exprs: Column
) -> DataFrame:
    """Compute ``events`` and any extra aggregates per ``hour_start``. Hours without events are omitted."""
    return (
        events.filter(col("ts").isNotNull())
        .groupBy(_hour_start(), *group_cols)
        .agg(_event_count(), *agg_exprs)
        .withColumn("hour_start", from_epoch_seconds(col("hour_start")))
    )


def _user_totals(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    is_purchase = col("event") == PURCHASE
    return events.groupBy(*group_cols, "user_id").agg(
        _event_count(),
        bool_or(is_purchase).alias("buyer"),
        bool_or(~is_purchase).alias("visitor"),
        revenue(),
    )


def _count_users(user_totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    user_id = col("user_id")
    counts_df = user_totals_df.groupBy(*group_cols).agg(
        total("events").alias("events"),
        count(user_id).alias("users"),
        count(when(col("buyer"), user_id)).alias("buyers"),
        count(when(col("visitor"), user_id)).alias("visitors"),
        total("revenue").alias("revenue"),
    )
    return _with_conversion(counts_df, group_cols)


def audience(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    *,
    exact: bool,
    rsd: float = ESTIMATE_DEVIATION,
) -> DataFrame:
    """Compute ``events``, ``users``, ``buyers``, ``visitors``, ``conversion`` and ``revenue`` in one scan."""
    if exact:
        return _count_users(_user_totals(events, group_cols), group_cols)
    user_id = col("user_id")
    is_purchase = col("event") == PURCHASE
    approx_counts_df = events.groupBy(*group_cols).agg(
        _event_count(),
        approx_count_distinct(user_id, rsd).alias("users"),
        approx_count_distinct(when(is_purchase, user_id), rsd).alias("buyers"),
        approx_count_distinct(when(~is_purchase, user_id), rsd).alias("visitors"),
        revenue(),
    )
    return _with_conversion(approx_counts_df, group_cols)


class TrafficCube:
    """Event counts, revenue and HLL user sketches, pre-aggregated by hour, page and event in one scan."""

    def __init__(self, events: DataFrame) -> None:
        sketch = hll_sketch_agg("user_id").alias("sketch")
        with overridden(events.sparkSession, _SKETCH_AGGREGATION_CONFIG):
            self._cells = materialize(
                events.groupBy(_hour_start(), "page", "event").agg(
                    _event_count(), revenue(), sketch
                )
            )

    def event_totals(self) -> DataFrame:
        """Compute :func:`event_totals` from the cube."""
        return self._merged(["event"], revenue=total("revenue"))

    def page_reach(self) -> DataFrame:
        """Compute approximate :func:`page_reach` from the cube."""
        return self._merged(["page"], users=self._users(lit(True)))

    def hourly_volume(self) -> DataFrame:
        """Compute :func:`hourly_volume` from the cube."""
        return (
            self._merged(["hour_start"])
            .dropna()
            .withColumn("hour_start", from_epoch_seconds(col("hour_start")))
        )

    def audience(self) -> DataFrame:
        """Compute approximate :func:`audience` metrics from the cube."""
        conditions = {
            "users": lit(True),
            "buyers": col("event") == PURCHASE,
            "visitors": col("event") != PURCHASE,
        }
        count_exprs = {
            name: self._users(condition) for name, condition in conditions.items()
        }
        return _with_conversion(
            self._merged([], **count_exprs, revenue=total("revenue")), []
        )

    def _merged(self, group_cols: Sequence[str], **agg_exprs: Column) -> DataFrame:
        aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
        return self._cells.groupBy(*group_cols).agg(
            total("events").alias("events"), *aliased_exprs
        )

    @staticmethod
    def _users(condition: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))


def audience_by_region(events: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute exact :func:`audience` metrics by ``is_customer`` and ``region``; guests have a null region.

    Events are aggregated to one row per user before the join to avoid skew on the join key.
    """
    regions_df = customers_df.select("customer_id", "region")
    users_df = (
        _user_totals(events)
        .join(regions_df, col("user_id") == col("customer_id"), "left")
        .withColumn("is_customer", col("customer_id").isNotNull())
    )
    return _count_users(users_df, ["is_customer", "region"])


def _top_key_per_group(
    df: DataFrame, group_cols: Sequence[str], key_col: str, metric_col: str, alias: str
) -> DataFrame:
    """Return each group's top key and its metric as ``<alias>`` and ``<alias>_<metric_col>``.

    Ties for the highest metric resolve to the smallest key.
    """
    top_key = F.min(struct(-col(metric_col), key_col))[key_col]
    return (
        df.filter(col(key_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            top_key.alias(alias),
            coalesce(F.max(metric_col), lit(0)).alias(f"{alias}_{metric_col}"),
        )
    )


def top_page(reach_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the non-null page with the most users in :func:`page_reach` output (first by name on ties)."""
    return _top_key_per_group(reach_df, group_cols, "page", "users", "top_page")


def busiest_hour(hourly_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the hour with the most events in :func:`hourly_volume` output (earliest on ties)."""
    return _top_key_per_group(
        hourly_df, group_cols, "hour_start", "events", "busiest_hour"
    )


def peaks_by_day(events: DataFrame) -> DataFrame:
    """Return the exact :func:`top_page` and the :func:`busiest_hour` for each day."""
    dated_df = dated_events(events)
    group_cols = ["event_date"]
    top_pages_df = top_page(page_reach(dated_df, group_cols, exact=True), group_cols)
    busiest_hours_df = busiest_hour(hourly_volume(dated_df, group_cols), group_cols)
    return top_pages_df.join(busiest_hours_df, group_cols, "right").fillna(
        0, ["top_page_users"]
    )


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Aggregate ``events`` and a mergeable HLL ``user_sketch`` (up to about 4 KB) by date and page."""
    return (
        dated_events(events)
        .groupBy("event_date", "page")
        .agg(_event_count(), hll_sketch_agg("user_id").alias("user_sketch"))
    )


def weekly_reach(daily_sketches_df: DataFrame) -> DataFrame:
    """Roll up :func:`daily_reach_sketches` by week, counting users active on multiple days once."""
    return daily_sketches_df.groupBy(
        week_start(col("event_date")).alias("week_start"), "page"
    ).agg(
        count("*").alias("active_days"),
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute exact user counts, buyer counts and ``retention`` by ``cohort_date`` and ``day_no``.

    ``cohort_date`` is a user's first active date, and ``day_no`` is the number of days since then.
    Events are first aggregated to one row per user and day, so the number of dates bounds the
    partition size of both windows.
    """
    cohort_activity_df = (
        dated_events(events.dropna(subset="user_id"))
        .groupBy("user_id", "event_date")
        .agg(bool_or(col("event") == PURCHASE).alias("bought"))
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("event_date", "cohort_date").alias("day_no"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
    )
    # Every user in a cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    retention = (col("active_users") / cohort_size).alias("retention")
    return cohort_activity_df.select(
        "cohort_date",
        "day_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
        retention,
    )
