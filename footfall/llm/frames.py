"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from footfall.runtime.session import overridden
from footfall.runtime.workspace import materialize_to_parquet

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage and have Spark clean up the upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest step, not for all steps combined.
    """
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_parquet(rows)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a composite key of id and text hash, to distinguish documents with duplicate or null ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    name = "_work"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_columns(
    rows: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup`` on its ``key`` and add columns derived from the matched row (null if unmatched)."""
    match_col = temp_column_name(rows)
    joined = rows.join(
        lookup.select(struct("*").alias(match_col)),
        join_key == col(match_col)["key"],
        "left",
    )
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(match_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
