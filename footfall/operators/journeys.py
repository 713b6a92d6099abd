"""Session journey analysis: entry page conversion, funnels and page transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from footfall.domain import FUNNEL_STEPS, PURCHASE, SESSION_GAP_MINUTES
from footfall.functions.categories import encode_category
from footfall.functions.numeric import finite, total
from footfall.operators.joins import null_safe_join
from footfall.operators.ordered import with_lag
from footfall.operators.sessions import (
    Measure,
    aggregate_activity_buckets,
    gap_seconds,
    session_number,
    sessions,
    timed_events,
)
from footfall.runtime.workspace import materialize

# Sort key for events within a session. The page is appended so it can be read back from the key.
VISIT_ORDER = ("second", "event_id", "received_at", "page")


def conversion_by_entry_page(
    events_df: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute session count, average session length, conversion rate and revenue per entry page."""
    sessions_df = sessions(
        events_df,
        gap_minutes,
        entry=Measure(F.min, struct(*VISIT_ORDER)),
        bought=Measure(F.max, col("event") == PURCHASE),
        revenue=Measure(F.sum, finite(col("price"))),
    )
    return sessions_df.groupBy(col("entry.page").alias("entry_page")).agg(
        count("*").alias("sessions"),
        count_if("bought").alias("buying_sessions"),
        (count_if("bought") / count("*")).alias("buying_share"),
        avg("events").alias("avg_session_events"),
        avg("seconds").alias("avg_session_seconds"),
        total("revenue").alias("revenue"),
    )


def funnel_depths(
    events_df: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Compute each session's funnel ``depth``: the number of ``steps`` completed in order.

    Other events may occur between steps, and events within the same second match in any order.

    Sessions are unbounded in size, so their events are never collected. Instead, each activity
    bucket is reduced to a small transition array that maps every possible entry depth to an exit
    depth. Applying these arrays in sequence gives the session's depth. With the default gap,
    a session has at most 48 of them per day.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("a funnel needs one or more steps, all different")
    # Encode (second, step) as one integer, so a bucket holds at most len(steps) values per second.
    event_code = col("second") * len(steps) + encode_category(col("event"), steps)
    buckets_df = aggregate_activity_buckets(
        events_df, gap_minutes, sort_array(collect_set(event_code)).alias("marks")
    )

    def advance_depth(depth: Column, next_code: Column) -> Column:
        return depth + (pmod(next_code, lit(len(steps))) == depth).cast("int")

    exit_depths = [
        aggregate("marks", lit(depth), advance_depth) for depth in range(len(steps))
    ]
    transition = struct("cell", array(*exit_depths, lit(len(steps))).alias("exits"))
    transitions = sort_array(collect_list("passage"))
    return (
        buckets_df.select(
            "user_id", "first_second", "last_second", transition.alias("passage")
        )
        .withColumn("session_id", session_number(gap_minutes))
        .groupBy("user_id", "session_id")
        .agg(
            aggregate(
                transitions, lit(0), lambda depth, bucket: bucket["exits"][depth]
            ).alias("depth")
        )
    )


def funnel(
    events_df: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Count the ``sessions`` reaching each step, with the conversion rate from the previous step."""
    counts = (count_if(col("depth") > index) for index in range(len(steps)))
    counts_df = funnel_depths(events_df, steps, gap_minutes).agg(
        array(*counts).alias("reached")
    )
    index = col("index")
    return counts_df.select(
        "reached", posexplode(lit(list(steps))).alias("index", "event")
    ).select(
        (index + 1).alias("step_no"),
        "event",
        get("reached", index).alias("sessions"),
        try_divide(get("reached", index), get("reached", index - 1)).alias("step_rate"),
    )


def page_moves(
    events_df: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute the count, share and mean gap of in-session transitions per ``from_page`` and ``to_page``."""
    visits_df = timed_events(events_df).select("user_id", *VISIT_ORDER)
    gap = col("second") - col("from_second")
    transitions_df = materialize(
        with_lag(
            visits_df, "user_id", VISIT_ORDER, from_page="page", from_second="second"
        )
        .filter(gap <= gap_seconds(gap_minutes))
        .groupBy("from_page", col("page").alias("to_page"))
        .agg(count("*").alias("moves"), avg(gap).alias("avg_gap_seconds"))
    )
    outgoing_totals_df = transitions_df.groupBy("from_page").agg(
        F.sum("moves").alias("departures")
    )
    return null_safe_join(transitions_df, outgoing_totals_df, ["from_page"]).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / col("departures")).alias("move_share"),
        "avg_gap_seconds",
    )
