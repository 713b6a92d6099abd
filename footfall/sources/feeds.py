"""Decode mobile app beacons and union them with the web feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from footfall.domain import EVENTS, PAGES, PURCHASE
from footfall.functions.categories import decode_category
from footfall.functions.numeric import finite
from footfall.functions.times import from_epoch_seconds

# The last second of 2099. Larger values are usually milliseconds sent by mistake.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799


def decode_beacons(beacons: DataFrame) -> DataFrame:
    """Decode beacons into clickstream columns. Invalid codes become null; non-purchases get a price of 0."""
    epoch_seconds = col("ts_sec")
    event = decode_category(col("event_idx"), EVENTS)
    return beacons.select(
        "beacon_id",
        "user_id",
        from_epoch_seconds(
            when(epoch_seconds.between(0, MAX_VALID_EPOCH_SECONDS), epoch_seconds)
        ).alias("ts"),
        decode_category(col("page_idx"), PAGES).alias("page"),
        event.alias("event"),
        when(event == PURCHASE, finite(col("price").cast("double")))
        .otherwise(0.0)
        .alias("price"),
    )


def combine_feeds(web_events: DataFrame, beacons: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its ``feed`` and its original ID as ``source_id``."""

    def normalize_feed(df: DataFrame, feed: str, id_col: str) -> DataFrame:
        source_cols = lit(feed).alias("feed"), col(id_col).alias("source_id")
        price = finite(col("price")).alias("price")
        return df.select(*source_cols, "user_id", "ts", "page", "event", price)

    web_df = normalize_feed(web_events, "web", "event_id")
    return web_df.unionByName(
        normalize_feed(decode_beacons(beacons), "app", "beacon_id")
    )
