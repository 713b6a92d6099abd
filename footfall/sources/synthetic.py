"""Synthetic tables of any size, for demos, load tests and known-answer tests.

Each is a projection of a range of row IDs, so it needs no shuffle and is independent of partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footfall.domain import EVENTS, PAGES, PRICE_RANGE, PURCHASE, REGIONS, SEED
from footfall.functions.categories import decode_category
from footfall.functions.numeric import clip, multiply_modulo
from footfall.functions.purchase_rule import INTERCEPT, rule_probability
from footfall.functions.seeded import SeededRandom
from footfall.functions.times import (
    DAY_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    utc_time,
)

# The synthetic clickstreams' seed, period and number of users, and the multiplier that hashes
# row IDs to those users.
CLICKSTREAM_SEED = 7
FIRST_DAY = "2025-01-01"
PERIOD_SECONDS = 30 * DAY_SECONDS
USERS = 1_000_000
USER_MULTIPLIER = 2_654_435_761

# Sampling weights of the pages and event types in the weighted clickstream.
PAGE_SHARES = {
    "home": 0.22,
    "search": 0.17,
    "product": 0.28,
    "cart": 0.12,
    "checkout": 0.05,
    "help": 0.08,
    "blog": 0.08,
}
EVENT_SHARES = {
    "view": 0.45,
    "click": 0.30,
    "add_to_cart": 0.13,
    "purchase": 0.02,
    "bounce": 0.10,
}

# Distribution parameters for synthetic customers and prospects. Upper bounds of ranges are exclusive.
AGE_RANGE = (18, 65)
INCOME_MEAN, INCOME_DEVIATION = 50_000, 15_000
LOWEST_INCOME = 20_000.0
TOP_PROSPECT_INCOME = 100_000.0
TOP_CUSTOMER_INCOME = 120_000.0
MEAN_VISITS = 10
MEAN_MINUTES_ON_SITE = 5
AD_CLICK_SHARE = 0.3
BUYER_SHARE = 0.4
SPEND_RANGE = (20, 300)


def _generate_ids(
    spark: SparkSession, rows: int, id_col: str, partitions: int | None
) -> DataFrame:
    return spark.range(0, rows, 1, partitions).toDF(id_col)


def _as_clickstream(events: DataFrame, rng: SeededRandom) -> DataFrame:
    """Convert each ``offset`` to a timestamp within the period, and assign a random price to purchases."""
    ts = from_epoch_seconds(epoch_seconds(utc_time(FIRST_DAY)) + col("offset"))
    price = when(
        col("event") == PURCHASE, rng.uniform("price", *PRICE_RANGE)
    ).otherwise(0.0)
    return events.select(
        "event_id", "user_id", ts.alias("ts"), "page", "event", price.alias("price")
    )


def modular_clickstream(
    spark: SparkSession,
    rows: int,
    *,
    users: int = USERS,
    seed: int = CLICKSTREAM_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate events that cycle through users, seconds, pages and types, so their report is predictable."""
    event_id = col("event_id")
    events = _generate_ids(spark, rows, "event_id", partitions).withColumns(
        {
            "user_id": multiply_modulo(event_id, USER_MULTIPLIER, users) + 1,
            "offset": event_id % PERIOD_SECONDS,
            "page": decode_category(event_id % len(PAGES), PAGES),
            "event": decode_category(event_id % len(EVENTS), EVENTS),
        }
    )
    return _as_clickstream(events, SeededRandom(event_id, seed))


def weighted_clickstream(
    spark: SparkSession,
    rows: int,
    *,
    users: int = USERS,
    pages: Mapping[str, float] = PAGE_SHARES,
    event_types: Mapping[str, float] = EVENT_SHARES,
    seed: int = CLICKSTREAM_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate events with uniformly sampled users and timestamps, and weighted pages and types."""
    rng = SeededRandom(col("event_id"), seed)
    events = _generate_ids(spark, rows, "event_id", partitions).withColumns(
        {
            "user_id": rng.integer("user", 1, users + 1),
            "offset": rng.integer("offset", 0, PERIOD_SECONDS),
            "page": rng.choice("page", list(pages), list(pages.values())),
            "event": rng.choice("event", list(event_types), list(event_types.values())),
        }
    )
    return _as_clickstream(events, rng)


def _with_profile(df: DataFrame, rng: SeededRandom, max_income: float) -> DataFrame:
    """Add the age, income and visits columns that customers and prospects have in common."""
    return df.withColumns(
        {
            "age": rng.integer("age", *AGE_RANGE).cast("int"),
            "income": rng.normal("income", INCOME_MEAN, INCOME_DEVIATION),
            "visits": rng.poisson("visits", MEAN_VISITS),
        }
    ).withColumn("income", clip(col("income"), LOWEST_INCOME, max_income))


def customers(
    spark: SparkSession, rows: int, *, seed: int = SEED, partitions: int | None = None
) -> DataFrame:
    """Generate dashboard customers, uniformly distributed across regions, with a 40% purchase rate."""
    rng = SeededRandom(col("customer_id"), seed)
    profiles = _with_profile(
        _generate_ids(spark, rows, "customer_id", partitions), rng, TOP_CUSTOMER_INCOME
    )
    return profiles.withColumns(
        {
            "purchase": rng.bernoulli("purchase", BUYER_SHARE),
            "region": rng.choice("region", REGIONS),
        }
    ).withColumn("spend", col("purchase") * rng.uniform("spend", *SPEND_RANGE))


def prospects(
    spark: SparkSession,
    rows: int,
    *,
    intercept: float = INTERCEPT,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate prospects with five independent features and a ``purchase`` sampled from the purchase rule.

    Nearly all labels are positive by default; ``BALANCED_INTERCEPT`` gives roughly balanced classes.
    """
    rng = SeededRandom(col("row_id"), seed)
    profiles = _with_profile(
        _generate_ids(spark, rows, "row_id", partitions), rng, TOP_PROSPECT_INCOME
    )
    return profiles.withColumns(
        {
            "time_on_site": rng.exponential("time_on_site", MEAN_MINUTES_ON_SITE),
            "clicked_ad": rng.bernoulli("clicked_ad", AD_CLICK_SHARE),
        }
    ).withColumn("purchase", rng.bernoulli("purchase", rule_probability(intercept)))
