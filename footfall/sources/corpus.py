"""Loaders for labelled text corpora, in-memory texts and stop words."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, json_object_keys
from pyspark.sql.types import DataType, StringType, StructField, StructType

from footfall.sources.files import read_files
from footfall.sources.tables import create_local_df, require_columns


def as_corpus(
    df: DataFrame,
    key: str = "review_id",
    text: str = "review",
    label: str = "sentiment",
) -> DataFrame:
    """Rename columns to the standard ``doc_id``, ``text`` and ``label``, ignoring any that are missing."""
    column_mapping = {key: "doc_id", text: "text", label: "label"}
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


def load_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    key: str = "review_id",
    text: str = "review",
    label: str = "sentiment",
    key_type: str = "bigint",
    label_type: str = "string",
) -> DataFrame:
    """Read a corpus from Parquet, ORC, JSON Lines or CSV files and standardize its column names.

    The files are read with the declared types, the label is then cast to string, and no rows are
    dropped. A missing text or label column fails the job; if the key column is missing, the result
    has no ``doc_id``.
    """
    types = {
        key: DataType.fromDDL(key_type),
        text: StringType(),
        label: DataType.fromDDL(label_type),
    }
    if file_format == "json":
        source_cols = [name for name in types if _json_has_field(spark, path, name)]
    else:
        # These formats store column names in a header or metadata, so no records need to be scanned.
        source_cols = read_files(spark, path, file_format).columns
    require_columns(source_cols, [text, label], path)
    # CSV fields are matched by position, so the schema must include unused columns too.
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in source_cols]
    )
    raw_df = read_files(spark, path, file_format, schema)
    corpus = as_corpus(
        raw_df.select(*(raw_df[name] for name in types if name in source_cols)),
        key,
        text,
        label,
    )
    return corpus.withColumn("label", col("label").cast("string"))


def _json_has_field(spark: SparkSession, path: str, field_name: str) -> bool:
    """Return True if any record has the field or the input is empty. Avoids schema inference's full scan."""
    lines = spark.read.text(path)
    matching_lines = lines.filter(array_contains(json_object_keys("value"), field_name))
    return not matching_lines.isEmpty() or lines.isEmpty()


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` (zero-based index) and ``text`` from in-memory texts."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_local_df(spark, zip(words), "word string")
