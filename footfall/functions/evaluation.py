"""Helpers to prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream operators reuse its value instead of recomputing it.

    Predicate pushdown inlines a column's full expression into every pushed filter, once per
    reference. The optimiser cannot inline through a generator, so a single-row ``explode`` prevents
    this. Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(expr))
