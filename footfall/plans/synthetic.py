"""Synthetic versions of the shop's tables, each with the same row count as the source table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import synthetic
from footfall.sources.tables import read_table


def _get_size_options(spark: SparkSession, data_dir: str, table: str) -> dict[str, int]:
    """Return the table's row count and a partition count that sizes generator tasks like its read tasks."""
    df = read_table(spark, data_dir, table)
    num_partitions = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return {"rows": df.count(), "partitions": num_partitions}


def source_clickstream_modular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a clickstream by modular arithmetic on row numbers, so its report is known in advance."""
    return synthetic.modular_clickstream(
        spark, **_get_size_options(spark, data_dir, "web_events")
    )


def source_clickstream_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded clickstream with realistic page and event distributions."""
    return synthetic.weighted_clickstream(
        spark, **_get_size_options(spark, data_dir, "web_events")
    )


def source_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded customer table for the dashboard."""
    return synthetic.customers(spark, **_get_size_options(spark, data_dir, "shoppers"))


def source_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded prospects labelled by the purchase rule."""
    return synthetic.prospects(spark, **_get_size_options(spark, data_dir, "prospects"))
