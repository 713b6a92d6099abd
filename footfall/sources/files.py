"""Read and write named outputs in a directory, with options that let values round-trip unchanged."""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.numeric import finite
from footfall.runtime.filesystem import exists, move, publish_text

# RFC 4180 quoting. Null is an empty field and the empty string is "". Timestamps have second precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
}


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read files with the format options used by :class:`OutputFolder`. Malformed records fail the job."""
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    if file_format == "csv":
        # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
        reader = reader.options(
            **CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
    elif file_format == "json":
        reader = reader.options(**JSON_OPTIONS)
    return reader.load(path, schema=schema)


@dataclass(frozen=True)
class OutputFolder:
    """A directory with one subdirectory of part files per output.

    The directory is created on write if needed. An overwrite is staged and swapped in once
    complete, and the previous version is archived under ``_earlier``, so nothing is deleted and a
    failed run loses no data. Subdirectories not created by this class are never overwritten. Each
    method returns a DataFrame that lazily reads the written output.
    """

    path: str

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write CSV with a header in each file. Sort order is preserved across the numbered part files."""
        return self._write(name, rows, "csv", **CSV_OPTIONS)

    def json(self, name: str, rows: DataFrame) -> DataFrame:
        """Write JSON Lines. NaN and infinite values become null, since JSON cannot represent them."""
        float_cols = [
            column for column, dtype in rows.dtypes if dtype in ("float", "double")
        ]
        sanitized_df = rows.withColumns(
            {column: finite(rows[column]) for column in float_cols}
        )
        return self._write(name, sanitized_df, "json", **JSON_OPTIONS)

    def parquet(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write Parquet, optionally partitioned by a column."""
        return self._write(name, rows, "parquet", partitionBy=partition_by)

    def _write(
        self, name: str, rows: DataFrame, file_format: str, **options
    ) -> DataFrame:
        spark = rows.sparkSession
        target_path = f"{self.path}/{name}"
        marker_path = f"{self.path}/_outputs/{name}"
        if not exists(spark, marker_path):
            if exists(spark, target_path):
                raise FileExistsError(
                    f"{target_path} is not an earlier output, so it is left alone"
                )
            publish_text(spark, marker_path, "")
        if exists(spark, target_path):
            version = (
                f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
            )
            staging_path = f"{self.path}/_drafts/{version}"
            rows.write.save(staging_path, file_format, **options)
            move(spark, target_path, f"{self.path}/_earlier/{version}")
            move(spark, staging_path, target_path)
            spark.catalog.refreshByPath(target_path)
        else:
            rows.write.save(target_path, file_format, **options)
        return read_files(spark, target_path, file_format, rows.schema)
