"""Range-partition the clickstream by timestamp, so that time-range queries can skip unrelated files."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    spark_partition_id,
    struct,
    transform,
    when,
)

from footfall.functions.times import epoch_seconds, utc_time
from footfall.runtime.session import shuffle_partitions
from footfall.sources.files import OutputFolder

SAMPLES_PER_SLICE = 2_000


def store_by_time(events: DataFrame, output_dir: str, slices: int = 16) -> DataFrame:
    """Write all rows to ``events_by_time``, partitioned by ``slice_no``, and return the stored table.

    Slice 0 holds the rows with a null timestamp. The others are consecutive time ranges with similar
    row counts, and equal timestamps share a slice. The number of tasks writing a slice scales with
    its size, and its files, read in name order, are sorted by timestamp.
    """
    ts = col("ts")
    boundaries = _estimate_slice_boundaries(
        events.select("ts").filter(ts.isNotNull()), slices
    )
    slice_no = when(ts.isNull(), 0)
    for index, boundary in enumerate(boundaries, start=1):
        slice_no = slice_no.when(ts <= boundary, index)
    sorted_events = (
        # Salting spreads a skewed timestamp across several tasks, even if its rows are identical.
        events.withColumn("_salt", F.hash(*events.columns, spark_partition_id()))
        .repartitionByRange(_get_write_partition_count(events), "ts", "_salt")
        .select(
            *events.columns, slice_no.otherwise(len(boundaries) + 1).alias("slice_no")
        )
        .sortWithinPartitions("slice_no", "ts")
    )
    return OutputFolder(output_dir).parquet(
        "events_by_time", sorted_events, partition_by="slice_no"
    )


def _get_write_partition_count(events: DataFrame) -> int:
    """Return an explicit partition count, since AQE would coalesce partitions of highly compressible rows."""
    spark = events.sparkSession
    read_parallelism = max(
        events.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return min(read_parallelism, shuffle_partitions(spark))


def _estimate_slice_boundaries(timestamps: DataFrame, slices: int) -> list[Column]:
    """Estimate the inclusive upper bound of every slice but the last from sampled timestamp quantiles.

    When several quantiles fall on one skewed timestamp, the missing boundaries are estimated from
    the remaining timestamps.
    """
    boundaries: set[Row] = set()
    while (num_missing := slices - 1 - len(boundaries)) > 0 and (
        row_count := timestamps.count()
    ):
        sample = timestamps.sample(
            min(1.0, slices * SAMPLES_PER_SLICE / row_count), seed=0
        )
        quantiles = percentile_approx(
            "ts", [(index + 1) / (num_missing + 1) for index in range(num_missing)]
        )
        candidates = sample.agg(transform(quantiles, _to_sortable_string)).first()[0]
        if boundaries.issuperset(candidates):
            break
        boundaries.update(candidates)
        timestamps = timestamps.filter(
            ~col("ts").isin([utc_time(boundary.text) for boundary in candidates])
        )
    return [utc_time(boundary.text) for boundary in sorted(boundaries)]


def _to_sortable_string(ts: Column) -> Column:
    """Encode ``ts`` as (epoch seconds, text), since faulty clocks report years outside ``datetime``'s range."""
    return struct(epoch_seconds(ts).alias("second"), ts.cast("string").alias("text"))


def describe_slices(events: DataFrame) -> DataFrame:
    """Return the ``row_count``, ``first_ts`` and ``last_ts`` of each stored slice."""
    return events.groupBy("slice_no").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
