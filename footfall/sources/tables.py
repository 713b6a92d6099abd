"""The declared schemas of the shop's tables, and readers that enforce them."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CLICKSTREAM = "event_id bigint, user_id bigint, ts timestamp_ntz, page string, event string, price double"
_FEATURES = "age int, income double, visits int, time_on_site double, clicked_ad int"

SCHEMAS = {
    "web_events": f"{CLICKSTREAM}, received_at timestamp_ntz",
    "event_lines": "line_id bigint, file_name string, raw_line string",
    "app_beacons": (
        "beacon_id bigint, user_id bigint, ts_sec bigint, page_idx int, event_idx int, price float"
    ),
    "shoppers": (
        "customer_id bigint, age int, income double, visits int, purchase int, region string, "
        "spend double"
    ),
    "region_filters": "filter_id bigint, regions array<string>",
    "prospects": f"prospect_id bigint, {_FEATURES}, purchase int",
    "new_prospects": f"prospect_id bigint, {_FEATURES}",
    "film_reviews": "review_id bigint, review string, sentiment string",
    "new_reviews": "review_id bigint, posted_at timestamp_ntz, review string",
    "stop_words": "word string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    missing = sorted(set(required) - set(actual))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def read_parquet_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Raise on missing columns, which Spark would fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path).columns, df.columns, path)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables from ``<data_dir>/<name>.parquet``, a file or a folder."""
    return read_parquet_with_schema(spark, table_path(data_dir, name), SCHEMAS[name])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, transferred to the JVM via Arrow."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
