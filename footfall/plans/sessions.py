"""Session queries. Unless stated otherwise, a session ends after more than 30 minutes of inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators import journeys, sessions
from footfall.operators.attribution import attribute_revenue
from footfall.operators.per_user import number_session_steps
from footfall.sources.tables import read_table

GAPS_TO_COMPARE = (5, 30, 720)


def sessions_sql(gap_minutes: int = 30, events_table: str = "web_events") -> str:
    """Build a WITH clause that defines the ``visits`` (sessionized events) and ``sessions`` CTEs."""
    return f"""
WITH timed AS (
    SELECT *, date_trunc('second', ts) AS cut FROM {events_table}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), paused AS (
    SELECT *, date_diff('second', lag(cut) OVER (PARTITION BY user_id ORDER BY cut), cut) AS pause
    FROM timed
), visits AS (
    SELECT *, sum((pause IS NULL OR pause > {gap_minutes * 60})::INT)
                  OVER (PARTITION BY user_id ORDER BY cut)::BIGINT AS session_id
    FROM paused
), sessions AS (
    SELECT user_id, session_id, min(cut) AS started_at, max(cut) AS ended_at, count(*) AS events,
           date_diff('second', min(cut), max(cut)) AS seconds
    FROM visits GROUP BY user_id, session_id
)"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's previous timestamp, the gap since it and a session start flag."""
    events = read_table(spark, data_dir, "web_events")
    return sessions.with_gaps(events.select("event_id", "user_id", "ts"))


EVENT_GAPS_SQL = """
SELECT event_id, user_id, ts,
       lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev_ts,
       date_diff('second', date_trunc('second', prev_ts), date_trunc('second', ts)) AS gap_seconds,
       coalesce(gap_seconds > 1800, true) AS is_start
FROM web_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a per-user session number."""
    events = read_table(spark, data_dir, "web_events")
    return sessions.sessionize(
        events.select("event_id", "user_id", "ts", "page", "event")
    )


SESSIONIZE_EVENTS_SQL = f"""{sessions_sql()}
SELECT event_id, user_id, ts, page, event, session_id FROM visits
"""


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its start, end, event count and duration."""
    return sessions.sessions(read_table(spark, data_dir, "web_events"))


SESSION_TABLE_SQL = f"{sessions_sql()} SELECT * FROM sessions"


def session_stats_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session count, mean event count and median duration across candidate inactivity gaps."""
    return sessions.compare_gaps(
        read_table(spark, data_dir, "web_events"), GAPS_TO_COMPARE
    )


SESSION_STATS_BY_GAP_SQL = " UNION ALL ".join(f"""({sessions_sql(gap)}
SELECT {gap} AS gap_minutes, count(*) AS sessions, avg(events) AS avg_session_events,
       median(seconds) AS median_session_seconds
FROM sessions)""" for gap in GAPS_TO_COMPARE)


def session_ordinal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, events and overall time span by session number (first, second, etc.)."""
    return sessions.aggregate_by_session_number(session_table(spark, data_dir))


SESSION_ORDINAL_STATS_SQL = f"""{sessions_sql()}
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       date_diff('second', min(cut), max(cut)) AS span_seconds
FROM visits GROUP BY session_id
"""


def daily_session_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, mean event count and approximate median duration by start date."""
    return sessions.daily_session_stats(session_table(spark, data_dir))


def per_user_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign session and step numbers by applying a pandas function to each user's events."""
    return number_session_steps(read_table(spark, data_dir, "web_events"))


SESSION_STEPS_SQL = f"""{sessions_sql()}
SELECT event_id, user_id, session_id,
       row_number() OVER (PARTITION BY user_id, session_id ORDER BY cut, event_id) AS step_no
FROM visits
"""


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-user features from events: visit count, mean minutes per visit, purchase flag and spend."""
    return sessions.user_activity(read_table(spark, data_dir, "web_events")).select(
        "user_id",
        "events",
        "visits",
        (col("seconds_on_site") / col("visits") / 60).alias("time_on_site"),
        (col("purchases") > 0).cast("int").alias("purchase"),
        "spend",
    )


USER_ACTIVITY_FEATURES_SQL = f"""{sessions_sql()}
SELECT * FROM (
    SELECT user_id, sum(events)::BIGINT AS events, count(*) AS visits,
           avg(seconds) / 60 AS time_on_site
    FROM sessions GROUP BY user_id
) JOIN (
    SELECT user_id, (count(*) FILTER (event = 'purchase') > 0)::INT AS purchase,
           coalesce(sum(price) FILTER (event = 'purchase' AND isfinite(price)), 0) AS spend
    FROM visits GROUP BY user_id
) USING (user_id)
"""


def entry_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, session size, conversions and revenue by entry page."""
    return journeys.conversion_by_entry_page(read_table(spark, data_dir, "web_events"))


ENTRY_PAGE_CONVERSION_SQL = f"""{sessions_sql()}
SELECT entry_page, count(*) AS sessions, count(*) FILTER (bought) AS buying_sessions,
       count(*) FILTER (bought) / count(*) AS buying_share, avg(events) AS avg_session_events,
       avg(seconds) AS avg_session_seconds, coalesce(sum(takings), 0) AS revenue
FROM sessions JOIN (
    SELECT user_id, session_id, first(page ORDER BY cut, event_id, received_at) AS entry_page,
           bool_or(event = 'purchase') AS bought, sum(price) FILTER (isfinite(price)) AS takings
    FROM visits GROUP BY user_id, session_id
) USING (user_id, session_id)
GROUP BY entry_page
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step in order: view, click, add to cart, purchase."""
    return journeys.funnel(read_table(spark, data_dir, "web_events"))


SESSION_FUNNEL_SQL = f"""{sessions_sql()}, viewed AS (
    SELECT user_id, session_id, min(cut) AS reached FROM visits WHERE event = 'view' GROUP BY ALL
), clicked AS (
    SELECT user_id, session_id, min(cut) AS reached FROM visits JOIN viewed USING (user_id, session_id)
    WHERE event = 'click' AND cut >= viewed.reached GROUP BY ALL
), carted AS (
    SELECT user_id, session_id, min(cut) AS reached FROM visits JOIN clicked USING (user_id, session_id)
    WHERE event = 'add_to_cart' AND cut >= clicked.reached GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_id, session_id FROM visits JOIN carted USING (user_id, session_id)
    WHERE event = 'purchase' AND cut >= carted.reached
), steps(step_no, event, reaching) AS (
    SELECT 1, 'view', count(*) FROM viewed UNION ALL
    SELECT 2, 'click', count(*) FROM clicked UNION ALL
    SELECT 3, 'add_to_cart', count(*) FROM carted UNION ALL
    SELECT 4, 'purchase', count(*) FROM bought
)
SELECT step_no, event, reaching AS sessions,
       reaching / nullif(lag(reaching) OVER (ORDER BY step_no), 0) AS step_rate
FROM steps
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean time gap of page-to-page transitions within sessions."""
    return journeys.page_moves(read_table(spark, data_dir, "web_events"))


PAGE_TRANSITIONS_SQL = f"""{sessions_sql()}, steps AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page,
           date_diff('second', lag(cut) OVER visit, cut) AS gap
    FROM visits
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY cut, event_id, received_at)
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
       avg(gap) AS avg_gap_seconds
FROM steps WHERE gap IS NOT NULL GROUP BY from_page, to_page
"""


def page_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to pages using first-touch, last-touch and linear models."""
    return attribute_revenue(read_table(spark, data_dir, "web_events"))


PAGE_REVENUE_SQL = """
WITH once AS (
    SELECT *, event IS NOT DISTINCT FROM 'purchase' AS bought FROM web_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), led AS (
    SELECT *, first_value(if(bought, event_id, NULL) IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS sale
    FROM once WHERE user_id IS NOT NULL AND ts IS NOT NULL
), steps AS (
    SELECT *, sum(if(bought AND isfinite(price), price, 0)) OVER (PARTITION BY sale) AS worth
    FROM led WHERE sale IS NOT NULL QUALIFY NOT bought OR count(*) OVER (PARTITION BY sale) = 1
), placed AS (
    SELECT page, worth, row_number() OVER (PARTITION BY sale ORDER BY ts, event_id) AS step,
           count(*) OVER (PARTITION BY sale) AS size
    FROM steps
)
SELECT page, count(*) AS touches, sum(if(step = 1, worth, 0)) AS first_touch_revenue,
       sum(if(step = size, worth, 0)) AS last_touch_revenue, sum(worth / size) AS linear_revenue
FROM placed GROUP BY page
"""
