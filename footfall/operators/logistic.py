"""Regularised logistic regression, fitted with Spark ML and scored with column expressions."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from footfall.operators.features import Examples, Scaler
from footfall.operators.metrics import with_prediction
from footfall.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Weights converge to within about 1e-6 of the optimum. A tighter value stalls the line search on noise.
TOLERANCE = 1e-7

# With fewer rows, a task spends longer sending its gradient than computing it.
MIN_ROWS_PER_TASK = 25_000

# The conditioning row's value for every feature, and its contribution to each feature's sum of squares.
CONDITIONING_VALUE = 1e9
CONDITIONING_MASS = 16.0


@dataclass(frozen=True)
class Coefficients:
    weights: Sequence[float]
    intercept: float

    @classmethod
    def without_contrast(
        cls, num_features: int, has_negatives: bool, has_positives: bool
    ) -> "Coefficients":
        """Return coefficients that always predict the only training class, or probability 0.5 if none."""
        return cls(
            [0.0] * num_features,
            math.inf if has_positives else -math.inf if has_negatives else 0.0,
        )


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def fit_coefficients(
    train_df: DataFrame,
    row_count: int,
    num_features: int,
    inverse_strength: float,
    max_iterations: int,
) -> Coefficients:
    """Fit coefficients by minimising ``inverse_strength * sum(log_loss) + sum(weights**2) / 2``.

    The intercept is not penalised. ``train_df`` has ``row_count`` rows, each with a ``label`` and a
    ``features`` vector of length ``num_features``. Each iteration computes one gradient in one pass.
    """
    weighted_df = train_df.select("label", "features", lit(1.0).alias("weight"))
    conditioning_df = _conditioning_row(
        train_df.sparkSession, num_features, inverse_strength
    )
    model = LogisticRegression(
        weightCol="weight",
        # Spark averages the loss over the rows, so divide the penalty by the row count to match.
        regParam=1 / (inverse_strength * row_count),
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    ).fit(
        weighted_df.union(conditioning_df).coalesce(
            math.ceil(row_count / MIN_ROWS_PER_TASK)
        )
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the regression used all %d iterations and may be short of its optimum",
            max_iterations,
        )
    return Coefficients(model.coefficients.toArray().tolist(), model.intercept)


def _conditioning_row(
    spark: SparkSession, num_features: int, inverse_strength: float
) -> DataFrame:
    """Build a synthetic row that speeds up convergence without changing the optimum.

    Spark always divides each feature by its standard deviation before solving. For a rare term this
    is tiny, which inflates the term's penalty and takes about eight times as many passes. A row of
    huge values with near-zero weight raises every standard deviation to the scale of the penalty:
    it adds weight * value**2 to the variance, but only weight * value (about 1e-8) to the gradient.
    """
    weight = CONDITIONING_MASS / inverse_strength / CONDITIONING_VALUE**2
    features = array_to_vector(array_repeat(lit(CONDITIONING_VALUE), num_features))
    return spark.range(0, 1, 1, 1).select(lit(0.0), features, lit(weight))


def weight_table(
    spark: SparkSession,
    coefficients: Coefficients | None,
    name_col: str,
    feature_names: Sequence[str],
    intercept_name: str,
) -> DataFrame:
    """Return the ``weight`` and ``odds_ratio`` of each feature and the intercept, or no rows if unfitted."""
    named_weights = []
    if coefficients:
        named_weights = [
            *zip(feature_names, coefficients.weights),
            (intercept_name, coefficients.intercept),
        ]
    rows = [(name, weight, math.exp(weight)) for name, weight in named_weights]
    return create_local_df(
        spark, rows, f"{name_col} string, weight double, odds_ratio double"
    )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardised features. ``coefficients`` may be None if a class was missing."""

    scaler: Scaler
    coefficients: Coefficients | None

    @classmethod
    def fit(
        cls,
        training: Examples,
        inverse_strength: float = 1.0,
        max_iterations: int = 1000,
        *,
        always_predict: bool = False,
    ) -> "LogisticModel":
        """Fit the model. If a class is missing it predicts null, or the other class with ``always_predict``."""
        scaler = Scaler.fit(training.rows, training.features)
        num_features = len(training.features)
        label = col(training.label).cast("double")
        has_class = [
            not training.rows.filter(label == value).isEmpty() for value in (0, 1)
        ]
        if not all(has_class):
            return cls(
                scaler,
                (
                    Coefficients.without_contrast(num_features, *has_class)
                    if always_predict
                    else None
                ),
            )
        features = array_to_vector(array(*scaler.standardised().values()))
        train_df = training.rows.select(
            label.alias("label"), features.alias("features")
        )
        return cls(
            scaler,
            fit_coefficients(
                train_df, scaler.rows, num_features, inverse_strength, max_iterations
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` and the ``prediction`` to a batch or streaming DataFrame.

        Both are null for rows with a non-finite feature.
        """
        probability = lit(None).cast("double")
        if self.coefficients:
            terms = zip(self.coefficients.weights, self.scaler.standardised().values())
            margin = sum(
                (weight * z for weight, z in terms), lit(self.coefficients.intercept)
            )
            probability = sigmoid(margin)
        return with_prediction(df, probability)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature``'s weight on the standardised scale, plus the ``intercept``."""
        return weight_table(
            spark, self.coefficients, "feature", self.scaler.features, "intercept"
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "LogisticModel":
        data = json.loads(text)
        coefficients = data["coefficients"] and Coefficients(**data["coefficients"])
        return cls(Scaler(**data["scaler"]), coefficients)
