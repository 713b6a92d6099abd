"""Clickstream volume, reach, revenue and conversion queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.jobs.clickstream_report import (
    compute_metrics,
    run_clickstream_report,
    summarize,
    format_summary,
    write_report_tables,
)
from footfall.jobs.partition_trial import run_partition_benchmark
from footfall.operators import traffic
from footfall.operators.joins import union_by_name
from footfall.operators.ordered import rank_by_measure
from footfall.plans.sessions import sessions_sql
from footfall.runtime.workspace import new_scratch_path
from footfall.sources.files import OutputFolder
from footfall.sources.tables import read_table, table_path

REVENUE_SQL = "coalesce(sum(price) FILTER (isfinite(price)), 0) AS revenue"
CONVERSION_SQL = """
       count(DISTINCT user_id) FILTER (event = 'purchase') AS buyers,
       count(DISTINCT user_id) FILTER (event <> 'purchase') AS visitors,
       buyers / nullif(visitors, 0) AS conversion"""


def clickstream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clickstream job with approximate user counts and return its one-row summary."""
    output_dir = new_scratch_path(spark, "clickstream-report")
    return run_clickstream_report(
        spark, table_path(data_dir, "web_events"), output_dir
    ).summary


def clickstream_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report summary with exact user counts, for reconciliation."""
    return summarize(read_table(spark, data_dir, "web_events"), exact=True).drop(
        "buyers", "visitors"
    )


CLICKSTREAM_SUMMARY_SQL = f"""{sessions_sql()}, totals AS (
    SELECT count(*) AS row_count, count(DISTINCT user_id) AS users, {CONVERSION_SQL}, {REVENUE_SQL}
    FROM web_events
), best_page AS (
    SELECT page, count(DISTINCT user_id) AS reach FROM web_events WHERE page IS NOT NULL
    GROUP BY page ORDER BY reach DESC, page LIMIT 1
), best_hour AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS events FROM web_events
    WHERE ts IS NOT NULL GROUP BY hour_start ORDER BY events DESC, hour_start LIMIT 1
)
SELECT row_count, users, conversion, revenue,
       (SELECT count(*) FROM sessions) AS sessions,
       (SELECT avg(events) FROM sessions) AS avg_session_events,
       (SELECT median(seconds) FROM sessions) AS median_session_seconds,
       (SELECT page FROM best_page) AS top_page,
       coalesce((SELECT reach FROM best_page), 0) AS top_page_users,
       (SELECT hour_start FROM best_hour) AS busiest_hour,
       coalesce((SELECT events FROM best_hour), 0) AS busiest_hour_events
FROM totals
"""


def clickstream_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the exact summary as lines of text for a terminal or a message."""
    return format_summary(clickstream_summary_exact(spark, data_dir))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's three CSV tables with exact counts and return the union of their contents."""
    output = OutputFolder(new_scratch_path(spark, "report-tables"))
    tables = write_report_tables(
        compute_metrics(read_table(spark, data_dir, "web_events"), exact=True), output
    )
    return union_by_name(
        df.select(lit(name), df[0].cast("string"), df[1]).toDF(
            "report", "item", "amount"
        )
        for name, df in tables.items()
    )


REPORT_TABLES_SQL = """
SELECT 'events_count' AS report, event AS item, count(*) AS amount FROM web_events GROUP BY event
UNION ALL
SELECT 'top_pages_unique_users', page, count(DISTINCT user_id) FROM web_events GROUP BY page
UNION ALL
SELECT 'hourly_events', strftime(ts, '%Y-%m-%d %H:00:00'), count(*)
FROM web_events WHERE ts IS NOT NULL GROUP BY ALL
"""


def page_counts_repartitioned(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Count rows per page, benchmarking at 0.5x, 1x and 2x the partition count."""
    events = read_table(spark, data_dir, "web_events")
    return run_partition_benchmark(
        events, new_scratch_path(spark, "partition-trial"), partitions
    ).counts


PAGE_COUNTS_BY_LAYOUT_SQL = """
SELECT unnest(['half', 'same', 'twice']) AS layout, page, count(*) AS events
FROM web_events GROUP BY page
"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count and revenue by event type, ranked by row count."""
    return rank_by_measure(
        traffic.event_totals(read_table(spark, data_dir, "web_events")),
        "events",
        "event",
    )


EVENT_COUNTS_SQL = f"""
SELECT event, count(*) AS events, {REVENUE_SQL},
       row_number() OVER (ORDER BY count(*) DESC, event NULLS LAST) AS place
FROM web_events GROUP BY event
"""


def hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per calendar hour, in chronological order."""
    return traffic.hourly_volume(read_table(spark, data_dir, "web_events")).orderBy(
        "hour_start"
    )


HOURLY_EVENTS_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS events
FROM web_events WHERE ts IS NOT NULL GROUP BY hour_start
"""


def page_reach_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by exact distinct user count."""
    events = read_table(spark, data_dir, "web_events")
    return rank_by_measure(traffic.page_reach(events, exact=True), "users", "page")


PAGE_REACH_SQL = """
SELECT page, count(*) AS events, count(DISTINCT user_id) AS users,
       row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, page NULLS LAST) AS place
FROM web_events GROUP BY page
"""


def page_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by approximate distinct user count."""
    events = read_table(spark, data_dir, "web_events")
    return rank_by_measure(traffic.page_reach(events, exact=False), "users", "page")


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily user, buyer and visitor counts, conversion rate and revenue."""
    events = traffic.dated_events(read_table(spark, data_dir, "web_events"))
    return traffic.audience(events, ["event_date"], exact=True).drop("events")


DAILY_CONVERSION_SQL = f"""
SELECT ts::DATE AS event_date, count(DISTINCT user_id) AS users, {CONVERSION_SQL}, {REVENUE_SQL}
FROM web_events WHERE ts IS NOT NULL GROUP BY event_date
"""


def daily_conversion_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row counts with approximate user, buyer and visitor counts and conversion rate."""
    events = traffic.dated_events(read_table(spark, data_dir, "web_events"))
    return traffic.audience(events, ["event_date"], exact=False).drop("revenue")


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top page by distinct users and peak hour by row count."""
    return traffic.peaks_by_day(read_table(spark, data_dir, "web_events"))


DAILY_PEAKS_SQL = """
WITH best_pages AS (
    SELECT ts::DATE AS event_date, page, count(DISTINCT user_id) AS users
    FROM web_events WHERE page IS NOT NULL GROUP BY event_date, page
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY users DESC, page) = 1
), best_hours AS (
    SELECT ts::DATE AS event_date, date_trunc('hour', ts) AS hour_start, count(*) AS events
    FROM web_events WHERE ts IS NOT NULL GROUP BY event_date, hour_start
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY events DESC, hour_start) = 1
)
SELECT event_date, page AS top_page, coalesce(users, 0) AS top_page_users,
       hour_start AS busiest_hour, events AS busiest_hour_events
FROM best_hours LEFT JOIN best_pages USING (event_date)
"""


def weekly_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-count sketch per day and page, then roll up weekly reach from the sketches alone."""
    daily_sketches = traffic.daily_reach_sketches(
        read_table(spark, data_dir, "web_events")
    )
    stored_sketches = OutputFolder(new_scratch_path(spark, "reach")).parquet(
        "daily_reach", daily_sketches
    )
    return traffic.weekly_reach(stored_sketches)


def region_clickstream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach, conversion and revenue by customer region, grouping guests separately."""
    events = read_table(spark, data_dir, "web_events")
    return traffic.audience_by_region(events, read_table(spark, data_dir, "shoppers"))


REGION_CLICKSTREAM_SUMMARY_SQL = f"""
SELECT customer_id IS NOT NULL AS is_customer, region, count(*) AS events,
       count(DISTINCT user_id) AS users, {CONVERSION_SQL}, {REVENUE_SQL}
FROM web_events LEFT JOIN shoppers ON user_id = customer_id
GROUP BY is_customer, region
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first-seen date and compute daily retention and buyer counts."""
    return traffic.cohort_retention(read_table(spark, data_dir, "web_events"))


COHORT_RETENTION_SQL = """
WITH dated AS (SELECT user_id, ts::DATE AS day, event FROM web_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
members AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_users
    FROM dated GROUP BY user_id
)
SELECT cohort_date, (day - cohort_date)::INT AS day_no, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event = 'purchase') AS buyers, active_users / cohort_users AS retention
FROM dated JOIN members USING (user_id) GROUP BY cohort_date, day_no, cohort_users
"""
