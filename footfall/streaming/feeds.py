"""Streaming sources backed by Parquet tables."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.filesystem import exists, publish_text, read_text
from footfall.sources.tables import SCHEMAS, read_table, require_columns, table_path

MIN_FILES_PER_BATCH = 4
# By default Spark silently skips any file more than a week older than the newest that it has seen.
MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files in a folder.

    Raise if the folder already contains files and they are missing a column of ``schema``.
    """
    existing = spark.read.schema(schema).parquet(folder)
    if not existing.isEmpty():
        require_columns(spark.read.parquet(folder).columns, existing.columns, folder)
    return _file_stream(spark, folder, schema, files_per_batch)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, job_dir: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches, to backfill the job in ``job_dir``.

    A micro-batch consists of whole files. A table with enough of them is streamed in place; one
    with fewer is first copied, without a shuffle, into smaller files in the job's folder. The job
    then records its source path, so that a restart reads the same files.
    """
    pointer_path = f"{job_dir}/replayed_{name}.txt"
    if not exists(spark, pointer_path):
        table = read_table(spark, data_dir, name)
        source_path = table_path(data_dir, name)
        min_files = num_batches * MIN_FILES_PER_BATCH
        if len(table.inputFiles()) < min_files:
            source_path = f"{job_dir}/{name}-{uuid.uuid4().hex}"
            table.write.option(
                "maxRecordsPerFile", math.ceil(table.count() / min_files)
            ).parquet(source_path)
        publish_text(spark, pointer_path, source_path)
    source_path = read_text(spark, pointer_path)
    num_files = len(spark.read.schema(SCHEMAS[name]).parquet(source_path).inputFiles())
    return _file_stream(
        spark, source_path, SCHEMAS[name], math.ceil(num_files / num_batches)
    )


def _file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(folder)
