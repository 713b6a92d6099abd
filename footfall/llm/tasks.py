"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import lengths_to_offsets, run_offsets
from footfall.llm.frames import temp_column_name
from footfall.runtime.filesystem import publish_bytes
from footfall.runtime.workspace import new_scratch_path

SLICE_BYTES = 2**22

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive already submitted with the job.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}/footfall-code.zip"
        publish_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch[column], max_bytes)
        )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., Columns],
    schema: str,
    text_col: Column | str,
    *other_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of the input columns.

    Only the input columns are serialised to the Python workers.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(*inputs: pa.Array) -> pa.Array:
        outputs = (
            compute_fn(*(values[row_slice] for values in inputs))
            for row_slice in text_slices(inputs[0])
        )
        return pa.concat_batches(
            [_to_record_batch(columns, arrow_schema) for columns in outputs]
        ).to_struct_array()

    # Mark the UDF as non-deterministic so the optimiser does not duplicate it into downstream filters.
    result_col = temp_column_name(df)
    df = df.withColumn(
        result_col, compute_udf.asNondeterministic()(text_col, *other_cols)
    )
    return df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the Arrow record batches of each partition."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in map_fn(batches)
        ),
        schema,
    )


def map_reduce_groups(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, Columns]]],
    record_schema: str,
    reduce_fn: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle a large number of small records by group id, and reduce each group in memory.

    ``map_fn`` yields records with their group ids, and is responsible for bounding group sizes.
    Records for the same group are packed into one row of arrays, avoiding most of Spark's per-row overhead.
    """
    record_fields = StructType.fromDDL(record_schema)
    record_arrow_schema = to_arrow_schema(record_fields)
    output_arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_ids, columns in map_fn(batches):
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))),
                kind="stable",
            )
            sorted_batch, offsets = _to_record_batch(columns, record_arrow_schema).take(
                order
            ), run_offsets(group_ids[order])
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, sorted_batch[name])
                for name in record_arrow_schema.names
            }
            yield {
                "group": group_ids[order[offsets[:-1]]].astype(np.int64),
                **list_columns,
            }

    def unpack_and_reduce(packed_rows: pa.Table) -> pa.Table:
        group = pa.table(
            {
                name: pc.list_flatten(packed_rows[name])
                for name in record_arrow_schema.names
            }
        )
        return pa.Table.from_batches(
            [_to_record_batch(reduce_fn(group), output_arrow_schema)]
        )

    packed_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in record_fields
    )
    return (
        map_partitions(df, map_and_pack, f"group bigint, {packed_ddl}")
        .groupBy("group")
        .applyInArrow(unpack_and_reduce, schema)
    )
