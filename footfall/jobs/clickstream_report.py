"""Clickstream report job: writes three CSV tables and a single-row summary."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, struct

from footfall.domain import SESSION_GAP_MINUTES
from footfall.functions.formatting import count_text, format_decimal, dollar_text
from footfall.operators import traffic
from footfall.operators.joins import combine_single_rows
from footfall.operators.ordered import sort_by_measure_desc
from footfall.operators.sessions import (
    summarize_audience_and_sessions,
    session_stats,
    sessions,
)
from footfall.runtime.parallel import run_concurrently
from footfall.runtime.workspace import materialize
from footfall.sources.files import OutputFolder
from footfall.sources.tables import CLICKSTREAM, read_parquet_with_schema


@dataclass(frozen=True)
class ClickstreamReport:
    """Job outputs. Field names match the output subdirectories."""

    summary: DataFrame
    events_count: DataFrame
    top_pages_unique_users: DataFrame
    hourly_events: DataFrame


class ReportMetrics(NamedTuple):
    """Report aggregates: single-row ``totals`` and breakdowns by event type, page and hour."""

    totals: DataFrame
    event_totals: DataFrame
    page_reach: DataFrame
    hourly_volume: DataFrame


def compute_metrics(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, *, exact: bool
) -> ReportMetrics:
    """Compute the metrics. Approximate mode takes two scans in total; exact mode is lazy, with one per table used."""
    if exact:
        breakdowns = (
            traffic.event_totals(events),
            traffic.page_reach(events, exact=True),
            traffic.hourly_volume(events),
        )
        return ReportMetrics(
            summarize_audience_and_sessions(events, gap_minutes), *breakdowns
        )
    scans = [
        partial(traffic.TrafficCube, events),
        partial(materialize, session_stats(sessions(events, gap_minutes))),
    ]
    cube, stats = run_concurrently(events.sparkSession, scans)
    totals = combine_single_rows(
        cube.audience().withColumnRenamed("events", "row_count"), stats
    )
    return ReportMetrics(
        totals, cube.event_totals(), cube.page_reach(), cube.hourly_volume()
    )


def run_clickstream_report(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    gap_minutes: float = SESSION_GAP_MINUTES,
    *,
    exact: bool = False,
) -> ClickstreamReport:
    """Write the report for a Parquet event table, overwriting any existing output.

    User counts are approximate unless ``exact`` is set.
    """
    figures = compute_metrics(
        read_parquet_with_schema(spark, events_path, CLICKSTREAM),
        gap_minutes,
        exact=exact,
    )
    output = OutputFolder(output_dir)
    totals, tables = run_concurrently(
        spark,
        [
            partial(materialize, figures.totals),
            partial(write_report_tables, figures, output),
        ],
    )
    page_reach = tables["top_pages_unique_users"].toDF("page", "users")
    hourly_volume = tables["hourly_events"].toDF("hour_start", "events")
    return ClickstreamReport(
        output.json("summary", _build_summary(totals, page_reach, hourly_volume)),
        **tables,
    )


def write_report_tables(
    figures: ReportMetrics, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write counts per event type and users per page in descending order, and hourly counts chronologically."""
    event_counts = figures.event_totals.select("event", col("events").alias("count"))
    page_reach = figures.page_reach.select("page", col("users").alias("u"))
    tables = {
        "events_count": sort_by_measure_desc(event_counts, "count", "event"),
        "top_pages_unique_users": sort_by_measure_desc(page_reach, "u", "page"),
        "hourly_events": figures.hourly_volume.toDF("hour", "count").orderBy("hour"),
    }
    write_tasks = [partial(output.csv, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(event_counts.sparkSession, write_tasks)))


def summarize(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, *, exact: bool
) -> DataFrame:
    """Compute the summary without writing the report files."""
    figures = compute_metrics(events, gap_minutes, exact=exact)
    return _build_summary(figures.totals, figures.page_reach, figures.hourly_volume)


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary for display as numbered rows of metric name (``figure``) and value (``text``)."""

    def format_with_count(label_col: str, count_col: str) -> Column:
        return concat(
            col(label_col).cast("string"),
            lit(" ("),
            count_text(col(count_col)),
            lit(")"),
        )

    formatted_metrics = {
        "Rows": count_text(col("row_count")),
        "Users": count_text(col("users")),
        "Revenue": dollar_text(col("revenue")),
        "Conversion": format_decimal(col("conversion"), 4),
        "Sessions": count_text(col("sessions")),
        "Events per session": format_decimal(col("avg_session_events"), 2),
        "Median session seconds": format_decimal(col("median_session_seconds"), 1),
        "Top page (users)": format_with_count("top_page", "top_page_users"),
        "Busiest hour (events)": format_with_count(
            "busiest_hour", "busiest_hour_events"
        ),
    }
    lines = (
        struct(
            lit(line_no).alias("line_no"),
            lit(metric_name).alias("figure"),
            coalesce(text, lit("n/a")).alias("text"),
        )
        for line_no, (metric_name, text) in enumerate(
            formatted_metrics.items(), start=1
        )
    )
    return summary.select(inline(array(*lines)))


def _build_summary(
    totals: DataFrame, page_reach: DataFrame, hourly_volume: DataFrame
) -> DataFrame:
    return combine_single_rows(
        totals, traffic.top_page(page_reach), traffic.busiest_hour(hourly_volume)
    )
