"""Queries that ingest, validate, store and export events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.domain import EVENTS, PAGES, PURCHASE
from footfall.operators import quality
from footfall.runtime.workspace import new_scratch_path
from footfall.sources import feeds
from footfall.sources.event_lines import FIELDS, OK, ingest_lines
from footfall.sources.files import OutputFolder
from footfall.sources.tables import read_table
from footfall.sources.time_layout import describe_slices, store_by_time


def event_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and return each line's status and typed fields as stored."""
    ingest_result = ingest_lines(
        read_table(spark, data_dir, "event_lines"), new_scratch_path(spark, "lines")
    )
    valid_df = ingest_result.events.select("line_id", lit(OK).alias("status"), *FIELDS)
    return valid_df.unionByName(
        ingest_result.quarantine.select("line_id", "status"), allowMissingColumns=True
    )


PARSED_LINES_SQL = rf"""
WITH split AS (
    SELECT line_id, raw_line, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f
    FROM event_lines
), checked AS (
    SELECT *, try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS parsed, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN f[1] = 'event_id' THEN 'header'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN NOT (f[1] SIMILAR TO '[0-9]{{1,18}}' AND f[2] SIMILAR TO '[0-9]{{0,18}}') THEN 'bad_id'
        WHEN parsed IS NULL OR strftime(parsed, '%Y-%m-%d %H:%M:%S') <> f[3]
             OR year(parsed) NOT BETWEEN 1970 AND 2099 THEN 'bad_ts'
        WHEN f[6] NOT SIMILAR TO '(-?[0-9]+(\.[0-9]+)?)?' THEN 'bad_price'
        ELSE 'ok' END AS status
    FROM split
)
SELECT * FROM (SELECT line_id, status FROM checked) LEFT JOIN (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS event_id, try_cast(f[2] AS BIGINT) AS user_id,
           parsed AS ts, if(f[4] IN {PAGES}, f[4], NULL) AS page,
           if(f[5] IN {EVENTS}, f[5], NULL) AS event, try_cast(f[6] AS DOUBLE) AS price
    FROM checked WHERE status = 'ok'
) USING (line_id)
"""


def beacon_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode app beacons into timestamps, page names and event names, keeping prices only for purchases."""
    return feeds.decode_beacons(read_table(spark, data_dir, "app_beacons"))


DECODED_BEACONS_SQL = f"""
SELECT beacon_id, user_id,
       make_timestamp(if(ts_sec BETWEEN 0 AND 4102444799, ts_sec, NULL) * 1000000) AS ts,
       if(page_idx >= 0, {list(PAGES)}[page_idx::BIGINT + 1], NULL) AS page,
       if(event_idx >= 0, {list(EVENTS)}[event_idx::BIGINT + 1], NULL) AS event,
       if(event = 'purchase', if(isfinite(price), price::DOUBLE, NULL), 0) AS price
FROM app_beacons
"""


def event_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the web and app feeds into one clickstream without deduplicating."""
    web_events_df = read_table(spark, data_dir, "web_events")
    return feeds.combine_feeds(
        web_events_df, read_table(spark, data_dir, "app_beacons")
    )


COMBINED_FEEDS_SQL = f"""
SELECT 'web' AS feed, event_id AS source_id, user_id, ts, page, event,
       if(isfinite(price), price, NULL) AS price
FROM web_events
UNION ALL SELECT 'app', * FROM ({DECODED_BEACONS_SQL})
"""


def event_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event's page and type as indexes into their fixed category lists."""
    encoded_df = quality.with_category_codes(read_table(spark, data_dir, "web_events"))
    return encoded_df.select("event_id", "page_code", "event_code")


EVENT_CATEGORY_CODES_SQL = f"""
SELECT event_id, list_position({list(PAGES)}, page) - 1 AS page_code,
       list_position({list(EVENTS)}, event) - 1 AS event_code
FROM web_events
"""


def event_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid values and duplicate deliveries per arrival date."""
    return quality.audit_deliveries(read_table(spark, data_dir, "web_events"))


DELIVERY_AUDIT_SQL = f"""
SELECT received_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) - count(user_id) AS null_users, count(*) - count(ts) AS null_times,
       count(*) FILTER (page IS NULL OR page NOT IN {PAGES}) AS bad_pages,
       count(*) FILTER (event IS NULL OR event NOT IN {EVENTS}) AS bad_events,
       count(*) FILTER (price IS NULL OR NOT isfinite(price)
           OR if(event = 'purchase', price < 5 OR price >= 300, price <> 0)) AS bad_prices,
       count(*) FILTER (delivery > 1) AS redeliveries
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS delivery
    FROM web_events
) GROUP BY arrival_date
"""


def purchase_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all purchases as JSON Lines and return the exported records."""
    purchases_df = read_table(spark, data_dir, "web_events").filter(
        col("event") == PURCHASE
    )
    output = OutputFolder(new_scratch_path(spark, "export"))
    return output.json(
        "purchases", purchases_df.select("event_id", "user_id", "ts", "page", "price")
    )


PURCHASES_SQL = """
SELECT event_id, user_id, ts, page, if(isfinite(price), price, NULL) AS price
FROM web_events WHERE event = 'purchase'
"""


def events_time_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clickstream in balanced, sorted time-range partitions and summarize each stored partition."""
    events_df = read_table(spark, data_dir, "web_events")
    return describe_slices(
        store_by_time(events_df, new_scratch_path(spark, "time-layout"))
    )
