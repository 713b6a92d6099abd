"""Apply a user-defined pandas function to each user's event history.

Use this for logic that the DataFrame API cannot express. Spark shuffles and sorts the events,
and each task streams its partition through the function in Arrow batches.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, shiftleft, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.domain import SESSION_GAP_MINUTES
from footfall.operators.ordered import BUCKET, bucket_by_range
from footfall.operators.sessions import gap_seconds, session_number, timed_events
from footfall.runtime.workspace import materialize_to_parquet

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART = "part"
MAX_PART_ROWS = 1_000_000

_UNSPLIT_PART = -1
_IS_HISTORY_START = "_opens"
_NULLABLE_INTEGERS = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}

UserFunction = Callable[[pd.DataFrame], pd.DataFrame]
BatchUserFunction = Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]
MergeFunction = Callable[[DataFrame], DataFrame]


def apply_per_user(
    events: DataFrame,
    func: UserFunction,
    schema: str,
    *,
    key: str = "user_id",
    order: Sequence[str] = ("ts", "event_id"),
    stitch: MergeFunction | None = None,
    max_rows: int = MAX_PART_ROWS,
    vectorized: bool = False,
) -> DataFrame:
    """Apply ``func`` to the event history of each ``key`` and return the combined results.

    Without ``stitch``, each history must fit in a single task's memory. For larger histories,
    pass ``stitch`` or use :func:`apply_per_user_in_batches`.

    Args:
        func: Takes a history sorted by ``order`` and returns a pandas DataFrame with exactly the
            columns in ``schema``. A column mismatch fails the job.
        stitch: Merge function that lets long histories be processed in parallel. They are split
            into consecutive parts, and ``func`` treats each part as a complete history. ``stitch``
            receives the partial results, with a ``part`` column that increases in history order,
            and must return what ``func`` would have produced for the unsplit history.
        max_rows: Maximum number of rows per part. Only used with ``stitch``.
        vectorized: Whether ``func`` groups by user itself. If so, it receives multiple complete
            histories per call, which is several times faster when histories are short.
    """
    output_schema = StructType.fromDDL(schema)
    runner = _create_runner(events, func, output_schema, vectorized)
    if stitch is None:
        return (
            _partition_histories(events, key, order)
            .mapInArrow(runner.run, f"{schema}, {PART} bigint")
            .drop(PART)
        )
    histories = _partition_split_histories(events, key, order, max_rows)
    results = materialize_to_parquet(
        histories.mapInArrow(runner.run, f"{schema}, {PART} bigint")
    )
    merged_df = stitch(results.where(col(PART) != _UNSPLIT_PART)).select(
        *output_schema.names
    )
    return results.where(col(PART) == _UNSPLIT_PART).drop(PART).unionByName(merged_df)


def apply_per_user_in_batches(
    events: DataFrame,
    func: BatchUserFunction,
    schema: str,
    *,
    key: str = "user_id",
    order: Sequence[str] = ("ts", "event_id"),
) -> DataFrame:
    """Like :func:`apply_per_user`, but process histories of any length in bounded memory.

    ``func`` is called once per history with an iterator of consecutive sorted batches, and yields
    pandas DataFrames. It can keep state across batches in local variables.
    A single task processes the entire history, so ``stitch`` is faster for heavily skewed users.
    """
    runner = _create_runner(events, func, StructType.fromDDL(schema), vectorized=False)
    return (
        _partition_histories(events, key, order)
        .drop(PART)
        .mapInArrow(runner.run_in_batches, schema)
    )


def _create_runner(
    events: DataFrame,
    func: UserFunction | BatchUserFunction,
    output_schema: StructType,
    vectorized: bool,
) -> "_Runner":
    if PART in (*events.columns, *output_schema.names):
        raise ValueError(f"the column name {PART} is reserved")
    return _Runner(func, to_arrow_schema(output_schema), vectorized)


def _partition_histories(
    events: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Partition events by ``key``, sort within partitions and flag each history's first row."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    flagged_df = events.withColumns(
        {PART: lit(_UNSPLIT_PART), _IS_HISTORY_START: row_number == 1}
    )
    return flagged_df.sortWithinPartitions(key, *order)


def _partition_split_histories(
    events: DataFrame, key: str, order: Sequence[str], max_rows: int
) -> DataFrame:
    """Like :func:`_partition_histories`, but split at range bucket boundaries and every ``max_rows`` rows."""
    buckets = bucket_by_range(events, [key, *order])
    bucket_window = Window.partitionBy(key, BUCKET).orderBy(*order)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_index = F.row_number().over(bucket_window) - 1
    is_split = (
        buckets.row_before[key].eqNullSafe(col(key))
        | buckets.last_row[key].eqNullSafe(col(key))
        | (count("*").over(full_bucket_window) > max_rows)
    )
    part_id = shiftleft(col(BUCKET).cast("bigint"), 32) + floor(row_index / max_rows)
    flagged_df = buckets.rows.withColumns(
        {
            PART: when(is_split, part_id).otherwise(_UNSPLIT_PART),
            _IS_HISTORY_START: row_index % max_rows == 0,
        }
    )
    return flagged_df.sortWithinPartitions(key, BUCKET, *order).drop(BUCKET)


@dataclass(frozen=True)
class _Runner:
    """Applies a user-defined function to one partition of sorted rows with history-start flags."""

    routine: UserFunction | BatchUserFunction
    schema: pa.Schema
    vectorized: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply the function, buffering each batch's last history as it may continue in the next."""
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            start_indexes = np.flatnonzero(
                batch[_IS_HISTORY_START].to_numpy(zero_copy_only=False)
            )
            if len(start_indexes):
                yield from self._apply([*buffered, batch.slice(0, start_indexes[-1])])
                buffered = [batch.slice(start_indexes[-1])]
            else:
                buffered.append(batch)
        yield from self._apply(buffered)

    def run_in_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, history in groupby(
            _iter_history_frames(batches), key=lambda item: item[0]
        ):
            for result in self.routine(pdf for _, pdf in history):
                yield from self._checked(result).to_batches()

    def _apply(self, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not any(batch.num_rows for batch in batches):
            return
        pdf = pa.Table.from_batches(batches).to_pandas(
            types_mapper=_NULLABLE_INTEGERS.get
        )
        part_ids, is_call_start = (
            pdf.pop(PART).to_numpy("int64"),
            pdf.pop(_IS_HISTORY_START).to_numpy(),
        )
        if self.vectorized:
            prev_is_unsplit = np.concatenate([[False], part_ids[:-1] == _UNSPLIT_PART])
            is_call_start = is_call_start & ~(
                prev_is_unsplit & (part_ids == _UNSPLIT_PART)
            )
        results = [
            self._call(pdf.iloc[start:end].reset_index(drop=True), part_ids[start])
            for start, end in pairwise([*np.flatnonzero(is_call_start), len(pdf)])
        ]
        yield from pa.concat_tables(results).combine_chunks().to_batches()

    def _call(self, history: pd.DataFrame, part_id: int) -> pa.Table:
        table = self._checked(self.routine(history))
        return table.append_column(PART, pa.array(np.full(len(table), part_id)))

    def _checked(self, result: pd.DataFrame) -> pa.Table:
        if sorted(map(str, result.columns)) != sorted(self.schema.names):
            raise ValueError(
                f"the routine returned {list(result.columns)}, not the declared {self.schema.names}"
            )
        return pa.Table.from_pandas(
            result, self.schema, preserve_index=False, nthreads=1
        )


def _iter_history_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pd.DataFrame]]:
    """Split batches at history boundaries and yield (history ID, pandas DataFrame) pairs."""
    history_id = 0
    for batch in batches:
        pdf = batch.to_pandas(types_mapper=_NULLABLE_INTEGERS.get)
        is_start = pdf.pop(_IS_HISTORY_START).to_numpy()
        for start, end in pairwise(sorted({0, *np.flatnonzero(is_start), len(pdf)})):
            history_id += int(is_start[start])
            yield history_id, pdf.iloc[start:end].reset_index(drop=True)


def number_session_steps(
    events: DataFrame,
    gap_minutes: float = SESSION_GAP_MINUTES,
    max_rows: int = MAX_PART_ROWS,
) -> DataFrame:
    """Assign each event a ``session_id`` and a ``step_no`` within that session, both 1-based.

    Also serves as an example of :func:`apply_per_user` with a ``stitch`` function.
    """
    max_gap_seconds = gap_seconds(gap_minutes)

    def assign_steps(history: pd.DataFrame) -> pd.DataFrame:
        user_ids = history["user_id"]
        exceeds_gap = (
            history["second"].groupby(user_ids).diff().fillna(0) > max_gap_seconds
        )
        session_ids = exceeds_gap.astype("int64").groupby(user_ids).cumsum() + 1
        step_numbers = history.groupby([user_ids, session_ids]).cumcount() + 1
        return history.assign(session_id=session_ids, step_no=step_numbers)

    def merge_parts(partial_results: DataFrame) -> DataFrame:
        steps = partial_results.withColumnRenamed("session_id", "fragment")
        fragment_keys = ["user_id", PART, "fragment"]
        session_window = Window.partitionBy("user_id", "session_id").orderBy(PART)
        fragments = (
            steps.groupBy(*fragment_keys)
            .agg(
                F.min("second").alias("first_second"),
                F.max("second").alias("last_second"),
                count("*").alias("steps"),
            )
            .withColumn("session_id", session_number(gap_minutes))
            .withColumn(
                "steps_before", F.sum("steps").over(session_window) - col("steps")
            )
        )
        return steps.join(fragments, fragment_keys).withColumn(
            "step_no", col("steps_before") + col("step_no")
        )

    return apply_per_user(
        timed_events(events).select("event_id", "user_id", "second"),
        assign_steps,
        "event_id bigint, user_id bigint, second bigint, session_id bigint, step_no bigint",
        order=("second", "event_id"),
        stitch=merge_parts,
        max_rows=max_rows,
        vectorized=True,
    ).drop("second")
