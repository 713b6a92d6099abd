"""Streaming sinks that write to stored tables."""

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import epoch_day
from footfall.operators.joins import null_safe_join
from footfall.runtime.session import overridden
from footfall.runtime.workspace import cached
from footfall.sources.stored_table import StoredTable

# For state that grows with the input: keep it on disk, and checkpoint only what each batch changed.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query, and a function to ``read`` its table as of the latest micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, and return the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    """A streaming job's table and checkpoint location, and its trigger interval.

    With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes all available data and then terminates.

    Every micro-batch commits every state store partition, and their number is fixed on the first
    run. The default is one per core at that time, rather than the high count that suits a large batch
    shuffle. Set ``state_partitions`` if the cluster starts small and scales up.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table_folder(self) -> str:
        return f"{self.folder}/table"

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's ID and rows. A restart may replay the last one."""
        writer = stream.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_id, batch_df)
            )
        )

    def keep_current(
        self, totals: DataFrame, keys: Sequence[str], partition: Column | None = None
    ) -> LiveTable:
        """Materialize a streaming aggregate by upserting each micro-batch's changed rows on ``keys``."""
        partition = lit(0) if partition is None else partition
        table = StoredTable(
            totals.sparkSession, self.table_folder, totals.schema, partition
        )

        def upsert_batch(batch_id: int, updates: DataFrame) -> None:
            # Evaluate even a replayed micro-batch, since that is what advances the stream's state.
            with cached(updates):
                table.rewrite(
                    batch_id, table.partitions_of(updates), _build_upsert(updates, keys)
                )

        with self._state_settings(totals.sparkSession):
            return LiveTable(self.for_each_batch(totals, upsert_batch), table.read)

    def keep_daily_summary(
        self,
        facts: DataFrame,
        date_col: str,
        dedup_cols: Sequence[str],
        *aggregates: Column,
    ) -> LiveTable:
        """Maintain aggregates per ``date_col``, deduplicating each day's rows on ``dedup_cols``.

        Rows seen so far are stored in a second table, partitioned by day. A micro-batch reads only its
        own days and appends only unseen rows. A streaming ``dropDuplicates`` would keep every day in
        state, and would shuffle all duplicates of a row to one task; here they are reduced map-side.
        """
        spark = facts.sparkSession
        keys = [date_col, *dedup_cols]
        seen = StoredTable(
            spark, f"{self.folder}/seen", facts.schema, epoch_day(col(date_col))
        )

        def summarize(days: Collection[str]) -> DataFrame:
            return seen.read(days).groupBy(date_col).agg(*aggregates)

        table = StoredTable(spark, self.table_folder, summarize([]).schema, lit(0))

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            with cached(batch_df.dropDuplicates(keys)) as deduplicated:
                days = seen.partitions_of(deduplicated)
                seen.amend(
                    batch_id,
                    null_safe_join(
                        deduplicated, seen.read(days).select(*keys), keys, "left_anti"
                    ),
                )
            table.rewrite(
                batch_id, table.partitions(), _build_upsert(summarize(days), [date_col])
            )

        return LiveTable(self.for_each_batch(facts, process_batch), table.read)

    def append(self, stream: DataFrame) -> LiveTable:
        """Append each row to a Parquet table exactly once, using Spark's transactional file sink."""
        spark = stream.sparkSession
        with self._state_settings(spark):
            query = self._start(
                stream.writeStream.format("parquet").option("path", self.table_folder)
            )
        return LiveTable(
            query, lambda: spark.read.schema(stream.schema).parquet(self.table_folder)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _state_settings(self, spark: SparkSession) -> AbstractContextManager:
        """Override the state store config only temporarily, since a query copies the session config on start."""
        store_config = {
            name: spark.conf.get(name, None) or value
            for name, value in ROCKSDB_STATE_STORE_CONFIG.items()
        }
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        return overridden(
            spark, {**store_config, "spark.sql.shuffle.partitions": str(num_partitions)}
        )


def _build_upsert(
    updates: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    def upsert(existing: DataFrame) -> DataFrame:
        unchanged = null_safe_join(existing, updates.select(*keys), keys, "left_anti")
        return unchanged.unionByName(updates)

    return upsert
