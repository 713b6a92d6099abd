"""Random forests trained with Spark ML on unscaled features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from footfall.domain import SEED
from footfall.functions.evaluation import optimizer_barrier
from footfall.operators.features import Examples, all_finite, feature_array
from footfall.operators.metrics import with_prediction
from footfall.operators.splits import sample_rows
from footfall.runtime.parallel import ensure_min_partitions
from footfall.sources.tables import create_local_df

# During training, each row stores a bootstrap count and a node ID for every tree.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8

# Tells Spark that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. ``trees`` is None if the training set was empty."""

    features: Sequence[str]
    trees: RandomForestClassificationModel | None
    rows: int

    @classmethod
    def fit(
        cls,
        training: Examples,
        trees: int = 100,
        max_depth: int = 10,
        max_bins: int = 32,
        seed: int = SEED,
        *,
        cache_node_ids: bool = True,
        max_train_rows: int | None = None,
    ) -> "ForestModel":
        """Train with bootstrap sampling, Gini impurity and sqrt(num_features) candidates per split.

        Bootstrap counts depend on row position, so rows are first repartitioned and sorted by key.
        This makes training deterministic regardless of input partitioning or task retries.

        Args:
            cache_node_ids: Cache each row's node ID per tree between levels. This is faster,
                but doubles the per-row state, to about 1 KB for 100 trees.
            max_train_rows: Train on a seeded sample of at most this many rows to bound that
                state. Defaults to all rows. Does not limit how many rows can be scored.
        """
        row_count = training.rows.count()
        if max_train_rows is not None and row_count > max_train_rows:
            training = training.having(
                sample_rows(training.rows, training.key, max_train_rows, seed)
            )
            row_count = max_train_rows
        if not row_count:
            return cls(training.features, None, 0)
        num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
        partitioned_df = training.matrix().repartition(num_partitions, training.key)
        train_df = partitioned_df.sortWithinPartitions(training.key).select(
            col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector("features").alias("features"),
        )
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            maxBins=max_bins,
            impurity="gini",
            featureSubsetStrategy=str(math.isqrt(len(training.features))),
            cacheNodeIds=cache_node_ids,
            checkpointInterval=max_depth + 1,
            seed=seed,
        )
        return cls(training.features, classifier.fit(train_df), row_count)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class 1 ``probability``, averaged over the trees, and the ``prediction``.

        Both are null for rows with a non-finite feature.
        """
        if self.trees is None:
            return with_prediction(df, lit(None).cast("double"))
        is_valid = all_finite(self.features)
        zeros = lit([0.0] * len(self.features))
        values = when(is_valid, feature_array(self.features)).otherwise(zeros)
        input_df = ensure_min_partitions(df).select(
            struct("*").alias("row"), array_to_vector(values).alias("features")
        )
        probability = optimizer_barrier(vector_to_array("probability")[1])
        scored_df = self.trees.transform(input_df).select(
            "row.*", probability.alias("probability")
        )
        return with_prediction(scored_df, when(is_valid, col("probability")))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature``'s importance (normalised mean impurity decrease) and rank (``place``)."""
        scores = (
            self.trees.featureImportances.toArray()
            if self.trees
            else [0] * len(self.features)
        )
        ranked = sorted(
            zip(self.features, map(float, scores)), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [
            (name, score, rank) for rank, (name, score) in enumerate(ranked, start=1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, place bigint"
        )
