"""Schemas and reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.filesystem import size_in_bytes
from footfall.sources.tables import read_parquet_with_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    A single small file would be read by one task, so it is repartitioned across the available cores.
    """
    path = table_path(data_dir, name)
    df = read_parquet_with_schema(spark, path, SCHEMAS[name])
    file_bytes = size_in_bytes(spark, path) if len(df.inputFiles()) == 1 else 0
    if 2 * _MIN_TASK_BYTES <= file_bytes < _ROW_GROUP_BYTES:
        return df.repartition(
            min(file_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism),
            df[0],
        )
    return df
