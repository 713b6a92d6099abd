"""Helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.tables import SCHEMAS, create_local_df

NEW_YEAR = datetime(2025, 1, 1)
NAN, INF = math.nan, math.inf


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-01-01 00:00:00."""
    return NEW_YEAR + timedelta(seconds=seconds)


def make_event(
    event_id, user_id, seconds, page="home", event="view", price=0.0, received=None
) -> tuple:
    """Build a ``web_events`` row, with times given in seconds since the start of 2025."""
    ts = None if seconds is None else timestamp_at(seconds)
    received_at = (ts or NEW_YEAR) if received is None else timestamp_at(received)
    return event_id, user_id, ts, page, event, price, received_at


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within ``tolerance`` and treating NaNs as equal."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _matches(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 1,)
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    return 2, float(f"{value:.7g}") if isinstance(value, float) else value


def _matches(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _matches(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count input rows across all stages of an action, including reads of materialized intermediate results."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def read_part_files(directory: Path, suffix: str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(directory.glob(f"part-*{suffix}"))
    )


def count_parquet_rows(directory: Path) -> int:
    """Count rows in all Parquet files under a directory, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))
