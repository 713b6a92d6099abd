"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.runtime.filesystem import qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    A session on one machine may leave the setting out and gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_total(rows: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and the sum of ``value_col`` over its rows.

    ``observe`` would avoid the second job, but once it has been used, Spark 4.1 can no longer
    serialize any of that session's fitted classifiers for its tasks.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(F.sum(value_col)).first()[0] or 0


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize to Parquet. Use instead of :func:`materialize` for data that grows with the input.

    Parquet has more setup overhead than a checkpoint, but is about three times as fast per row.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
