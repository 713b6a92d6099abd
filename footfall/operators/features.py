"""Validation and standardisation of numeric feature tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when
from pyspark.sql.types import BooleanType, NumericType

from footfall.functions.numeric import finite, is_finite
from footfall.sources.tables import require_columns

log = logging.getLogger(__name__)


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the given columns are finite."""
    condition = lit(True)
    for name in columns:
        condition &= is_finite(col(name))
    return condition


@dataclass(frozen=True)
class Examples:
    """A binary classification dataset with 0/1 labels and finite features."""

    rows: DataFrame
    key: str
    label: str
    features: tuple[str, ...]

    def having(self, df: DataFrame) -> "Examples":
        """Return a copy with the same columns but different rows, such as the training split."""
        return replace(self, rows=df)

    def matrix(self) -> DataFrame:
        """Select the key, the unscaled ``features`` as an array of doubles, and a double ``label``."""
        return self.rows.select(
            self.key,
            feature_array(self.features).alias("features"),
            col(self.label).cast("double").alias("label"),
        )


@dataclass(frozen=True)
class ValidationResult:
    """A feature table split into valid examples and rejected rows."""

    examples: Examples
    set_aside: DataFrame

    def report_set_aside(self) -> int:
        """Count and log the rejected rows. This triggers a scan, so it only runs on request."""
        count = self.set_aside.count()
        log.info("set aside %d rows that lack a feature or a label of 0 or 1", count)
        return count


def feature_array(features: Sequence[str]) -> Column:
    return array(*(col(name).cast("double") for name in features))


def validate_examples(df: DataFrame, key: str, label: str) -> ValidationResult:
    """Split rows into valid and rejected, treating all columns but the key and label as features.

    No values are imputed or clipped.
    """
    require_columns(df.columns, [key, label], "the feature table")
    features = tuple(name for name in df.columns if name not in (key, label))
    for name in (label, *features):
        if not isinstance(df.schema[name].dataType, (NumericType, BooleanType)):
            raise TypeError(
                f"the column {name} is not a number: encode it or leave it out"
            )
    is_valid = all_finite([label, *features]) & col(label).cast("double").isin(0, 1)
    return ValidationResult(
        Examples(df.filter(is_valid), key, label, features), df.filter(~is_valid)
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises features using the training means and population standard deviations.

    Spark's ``StandardScaler`` uses the sample standard deviation and does not support nulls.
    """

    features: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float]
    rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit in a single pass. Constant features get a standard deviation of 1, so they scale to 0."""
        means, stddevs = [], []
        for name in features:
            value = finite(col(name).cast("double"))
            has_variance = F.min(value) < F.max(value)
            means.append(when(has_variance, avg(value)).otherwise(F.min(value)))
            stddevs.append(when(has_variance, stddev_pop(value)))
        stats = train_df.agg(array(*means), array(*stddevs), F.count("*")).first()
        return cls(
            list(features), stats[0], [value or 1.0 for value in stats[1]], stats[2]
        )

    def standardised(self) -> dict[str, Column]:
        """Return each feature's z-score, which is null for non-finite values or an empty training set."""
        return {
            name: (finite(col(name).cast("double")) - lit(mean)) / stddev
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_z`` column for each feature."""
        return df.withColumns(
            {f"{name}_z": z for name, z in self.standardised().items()}
        )
