"""Backfills: each replays a stored table through a streaming job and returns the job's output table.

Pass the ``job_dir`` of an interrupted run to resume where it stopped, reusing the same model.
Without one, the backfill starts from scratch in the shared directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.times import seconds_between
from footfall.operators.logistic import LogisticModel
from footfall.plans.dashboard import KEY_FIGURES_SQL
from footfall.plans.purchase import load_usable_prospects
from footfall.plans.sentiment import fit_sentiment_model
from footfall.plans.sessions import sessions_sql
from footfall.plans.traffic import CONVERSION_SQL, REVENUE_SQL
from footfall.runtime.workspace import new_scratch_path
from footfall.sources.corpus import as_corpus
from footfall.streaming import scoring, tracking
from footfall.streaming.feeds import replay_table
from footfall.streaming.sinks import Destination

log = logging.getLogger(__name__)


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table: str, job_dir: str | None
) -> tuple[DataFrame, Destination]:
    job_dir = job_dir or new_scratch_path(spark, "backfill")
    log.info(
        "replaying %s into %s; pass that as job_dir to resume after a stop",
        table,
        job_dir,
    )
    return replay_table(spark, data_dir, table, job_dir), Destination(job_dir)


def stream_event_store(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, keeping the first record received and a delivery count."""
    return tracking.store_events(
        *_prepare_backfill(spark, data_dir, "web_events", job_dir)
    ).drain()


EVENT_STORE_SQL = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM web_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""


def stream_hourly_events(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Aggregate row count and revenue by hour and event type."""
    return tracking.track_hourly_events(
        *_prepare_backfill(spark, data_dir, "web_events", job_dir)
    ).drain()


HOURLY_EVENT_TOTALS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, event, count(*) AS events, {REVENUE_SQL}
FROM web_events WHERE ts IS NOT NULL GROUP BY hour_start, event
"""


def stream_sessions(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return all sessions (30-minute inactivity gap) after late events have extended or merged them."""
    sessions_df = tracking.track_sessions(
        *_prepare_backfill(spark, data_dir, "web_events", job_dir)
    ).drain()
    duration_seconds = seconds_between(col("started_at"), col("ended_at"))
    return sessions_df.drop("first_load", "last_load").withColumn(
        "seconds", duration_seconds
    )


SESSION_SPANS_SQL = f"{sessions_sql()} SELECT * EXCLUDE (session_id) FROM sessions"


def stream_page_reach(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute row count and approximate distinct users per page."""
    return tracking.track_page_reach(
        *_prepare_backfill(spark, data_dir, "web_events", job_dir)
    ).drain()


def stream_daily_conversion(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute exact daily buyer count, visitor count and conversion rate."""
    return tracking.track_daily_conversion(
        *_prepare_backfill(spark, data_dir, "web_events", job_dir)
    ).drain()


DAILY_BUYERS_SQL = f"""
SELECT ts::DATE AS event_date, {CONVERSION_SQL}
FROM web_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event IS NOT NULL
GROUP BY event_date
"""


def stream_region_kpis(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard KPIs per region."""
    return tracking.track_region_figures(
        *_prepare_backfill(spark, data_dir, "shoppers", job_dir)
    ).drain()


REGION_FIGURES_SQL = f"SELECT region, {KEY_FIGURES_SQL} FROM shoppers GROUP BY region"


def stream_purchase_scores(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return one purchase probability and predicted class per new prospect."""
    return scoring.score_prospects(
        *_prepare_backfill(spark, data_dir, "new_prospects", job_dir),
        lambda: LogisticModel.fit(load_usable_prospects(spark, data_dir)),
    ).drain()


def stream_sentiment_counts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Count new reviews per day, along with positive and negative predictions."""
    reviews, destination = _prepare_backfill(spark, data_dir, "new_reviews", job_dir)
    job = scoring.track_daily_sentiment(
        as_corpus(reviews), destination, lambda: fit_sentiment_model(spark, data_dir)
    )
    return job.drain()
