"""Parse raw CSV lines into typed events. Invalid lines get a rejection reason and never fail the job."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, trim, when
from pyspark.sql.types import StructField, StructType

from footfall.domain import EVENTS, PAGES
from footfall.functions.categories import null_if_out_of_domain
from footfall.functions.evaluation import optimizer_barrier
from footfall.runtime.parallel import ensure_min_partitions
from footfall.sources.files import OutputFolder
from footfall.sources.tables import CLICKSTREAM

# The order of the fields in a line.
FIELDS = ("event_id", "user_id", "ts", "page", "event", "price")
DOMAINS = {"page": PAGES, "event": EVENTS}

# Validation patterns for IDs, timestamps (1970 to 2099) and prices.
ID_PATTERN = r"[0-9]{1,18}"
TIME_PATTERN = (
    r"(19[7-9]|20[0-9])[0-9]-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
PRICE_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

OK = "ok"


class IngestResult(NamedTuple):
    events: DataFrame
    """``line_id`` and the typed fields of each valid line."""
    quarantine: DataFrame
    """``line_id``, ``file_name``, ``raw_line`` and ``status`` of each rejected line."""


def _matches(column: Column, pattern: str) -> Column:
    return column.rlike(rf"\A(?:{pattern})\z")


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.name in DOMAINS:
        return null_if_out_of_domain(raw_value, DOMAINS[field.name])
    return raw_value.try_cast(field.dataType)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a validation ``status`` and, if that is ``ok``, six typed fields.

    Invalid lines get the first matching status of ``blank``, ``header``, ``field_count``,
    ``bad_id``, ``bad_ts`` and ``bad_price``. Fields are unquoted and may be padded
    with spaces. Empty fields and unknown categories become null.
    """
    schema = StructType.fromDDL(CLICKSTREAM)
    split_df = lines.withColumn("_fields", split("raw_line", ","))
    trimmed_df = split_df.withColumns(
        {name: trim(get("_fields", i)) for i, name in enumerate(FIELDS)}
    )
    event_id, user_id, ts, price = map(col, ["event_id", "user_id", "ts", "price"])
    status = (
        when(col("raw_line").isNull() | (trim("raw_line") == ""), "blank")
        .when(event_id == FIELDS[0], "header")
        .when(size("_fields") != len(FIELDS), "field_count")
        .when(
            ~_matches(event_id, ID_PATTERN) | ~_matches(user_id, f"|{ID_PATTERN}"),
            "bad_id",
        )
        .when(
            ~_matches(ts, TIME_PATTERN) | ts.try_cast("timestamp_ntz").isNull(),
            "bad_ts",
        )
        .when(~_matches(price, f"|{PRICE_PATTERN}"), "bad_price")
        .otherwise(OK)
    )
    typed_cols = {
        field.name: when(col("status") == OK, _cast_field(field)) for field in schema
    }
    return (
        trimmed_df.withColumn("status", optimizer_barrier(status))
        .withColumns(typed_cols)
        .drop("_fields")
    )


def ingest_lines(lines: DataFrame, output_dir: str) -> IngestResult:
    """Parse lines into event and quarantine tables, replacing the previous run's output.

    Both are written in a single pass and commit, as the partitions ``ingest/outcome=events`` and
    ``ingest/outcome=quarantine``, so they always come from the same run.
    """
    is_valid = col("status") == OK
    routed_df = parse_lines(ensure_min_partitions(lines)).select(
        "line_id",
        *FIELDS,
        *(
            when(~is_valid, col(name)).alias(name)
            for name in ("file_name", "raw_line", "status")
        ),
        when(is_valid, "events").otherwise("quarantine").alias("outcome"),
    )
    stored_df = OutputFolder(output_dir).parquet(
        "ingest", routed_df, partition_by="outcome"
    )
    return IngestResult(
        stored_df.filter(col("outcome") == "events").select("line_id", *FIELDS),
        stored_df.filter(col("outcome") == "quarantine").drop(*FIELDS, "outcome"),
    )
