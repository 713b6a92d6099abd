"""Partition benchmark job: times a typical aggregation at different partition counts to help size jobs."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.operators.joins import union_by_name
from footfall.operators.traffic import page_counts
from footfall.runtime.workspace import materialize
from footfall.sources.files import OutputFolder
from footfall.sources.tables import create_local_df


class PartitionBenchmark(NamedTuple):
    counts: DataFrame
    """``events`` per ``layout`` and ``page``. Counts are identical across layouts."""
    timings: DataFrame
    """The number of ``partitions`` and elapsed ``seconds`` for each ``layout``."""


def run_partition_benchmark(
    events: DataFrame, output_dir: str, base_partitions: int = 8
) -> PartitionBenchmark:
    """Time a per-page row count at 0.5x, 1x and 2x ``base_partitions``, running each sequentially.

    The timings are written as JSON to ``partition_timings``.
    """
    layouts = {
        "half": max(1, base_partitions // 2),
        "same": base_partitions,
        "twice": 2 * base_partitions,
    }
    counts, timings = [], []
    for layout, num_partitions in layouts.items():
        start_time = time.perf_counter()
        counts_df = materialize(page_counts(events.repartition(num_partitions)))
        timings.append((layout, num_partitions, time.perf_counter() - start_time))
        counts.append(counts_df.select(lit(layout).alias("layout"), "page", "events"))
    timings_df = create_local_df(
        events.sparkSession, timings, "layout string, partitions int, seconds double"
    )
    saved_timings_df = OutputFolder(output_dir).json(
        "partition_timings", timings_df.coalesce(1)
    )
    return PartitionBenchmark(union_by_name(counts), saved_timings_df)
