"""Binary and multiclass logistic regression on TF-IDF features."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, arrow_udf, col, get, lit, unwrap_udt, when

from footfall.functions.evaluation import optimizer_barrier
from footfall.operators.logistic import (
    Coefficients,
    fit_coefficients,
    sigmoid,
    weight_table,
)
from footfall.operators.tfidf import MAX_TERMS, Vocabulary, scale_vectors
from footfall.runtime.parallel import (
    BROADCAST_BYTES,
    run_concurrently,
    ensure_min_partitions,
)
from footfall.runtime.workspace import cached, materialize_to_parquet
from footfall.sources.corpus import create_texts_df


@dataclass(frozen=True)
class TextClassifier:
    """A fitted vocabulary and the logistic regressions that predict ``classes``.

    A binary model has one regression, which gives the probability of the second class. A multiclass
    model has a one-vs-rest regression per class. A model with no classes predicts null.
    """

    vocabulary: Vocabulary
    classes: Sequence[str]
    regressions: Sequence[Coefficients]
    training_rows: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        stop_words: DataFrame,
        classes: Sequence[str] | None = None,
        *,
        inverse_strength: float = 1.0,
        **options,
    ) -> "TextClassifier":
        """Fit a model for a single regularization strength. See :meth:`fit_each`."""
        return cls.fit_each(corpus, stop_words, classes, [inverse_strength], **options)[
            0
        ]

    @classmethod
    def fit_each(
        cls,
        corpus: DataFrame,
        stop_words: DataFrame,
        classes: Sequence[str] | None,
        inverse_strengths: Sequence[float],
        *,
        max_terms: int = MAX_TERMS,
        max_iterations: int = 200,
        always_predict: bool = False,
    ) -> list["TextClassifier"]:
        """Fit one model per regularization strength, computing the features only once.

        Rows with a null ``text`` or ``label`` are ignored.

        Args:
            classes: Labels to train on; rows with other labels are ignored. Defaults to all observed
                labels in code-point order. If any class has no rows, no regression is fitted.
            always_predict: Fall back to the classes that have rows, even if there is one or none.
        """
        training_df = corpus.filter(is_labelled(classes)).select("text", "label")
        vocabulary = Vocabulary.fit(training_df, stop_words, max_terms)
        num_rows = vocabulary.documents
        num_features = len(vocabulary.terms)
        with cached(
            vocabulary.transform(ensure_min_partitions(training_df)).select(
                "label", "features"
            )
        ) as vectors:
            class_counts = dict(vectors.groupBy("label").count().collect())
            classes = sorted(class_counts) if classes is None else list(classes)
            if len(class_counts) < len(classes) and not (
                always_predict and len(classes) == 2
            ):
                classes = [
                    label
                    for label in classes
                    if always_predict and label in class_counts
                ]

            def fit_one_vs_rest(label: str, inverse_strength: float) -> Coefficients:
                num_positives = class_counts.get(label, 0)
                if num_positives in (0, num_rows):
                    return Coefficients.without_contrast(
                        num_features, num_positives < num_rows, num_positives > 0
                    )
                if not num_features:
                    return Coefficients(
                        [], math.log(num_positives / (num_rows - num_positives))
                    )
                examples = vectors.withColumn(
                    "label", (col("label") == label).cast("double")
                )
                return fit_coefficients(
                    examples, num_rows, num_features, inverse_strength, max_iterations
                )

            positive_labels = classes if len(classes) > 2 else classes[1:]
            fit_tasks = [
                partial(fit_one_vs_rest, label, strength)
                for strength in inverse_strengths
                for label in positive_labels
            ]
            regressions = iter(run_concurrently(corpus.sparkSession, fit_tasks))
        return [
            cls(
                vocabulary,
                classes,
                [next(regressions) for _ in positive_labels],
                class_counts,
            )
            for _ in inverse_strengths
        ]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a batch or streaming DataFrame.

        Both are null for null text. Multiclass models give the predicted class's one-vs-rest probability.
        """
        if not self.regressions:
            scored_df = documents
            probability = lit(1.0 if self.classes else None).cast("double")
            prediction = lit(self.classes[0] if self.classes else None).cast("string")
        elif len(self.classes) == 2:
            scored_df = self._with_margin(documents)
            probability = sigmoid(col("_margin"))
            prediction = get(lit(list(self.classes)), (probability > 0.5).cast("int"))
        else:
            scored_df = self._with_best_class(documents)
            probability = sigmoid(col("_best.margin"))
            prediction = col("_best.label")
        has_text = col("text").isNotNull()
        return scored_df.select(
            *documents.columns,
            when(has_text, probability).alias("probability"),
            when(has_text, prediction).alias("prediction"),
        )

    def label_texts(
        self, spark: SparkSession, texts: Iterable[str | None]
    ) -> DataFrame:
        """Run :meth:`predict` on in-memory texts, using each text's position as its ``doc_id``."""
        return self.predict(create_texts_df(spark, texts))

    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return a binary model's coefficient per ``term``. Positive values favor the second class."""
        if len(self.classes) > 2:
            raise ValueError("term weights are given for a model with two classes")
        regression = self.regressions[0] if self.regressions else None
        return weight_table(
            spark, regression, "term", self.vocabulary.terms, "(intercept)"
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "TextClassifier":
        payload = json.loads(text)
        regressions = [Coefficients(**params) for params in payload["regressions"]]
        return cls(
            Vocabulary(**payload["vocabulary"]),
            payload["classes"],
            regressions,
            payload["training_rows"],
        )

    def _with_margin(self, documents: DataFrame) -> DataFrame:
        """Add a binary model's ``_margin``: the dot product of weights and features plus the intercept."""
        [regression] = self.regressions
        weighted_df = scale_vectors(
            self.vocabulary.transform(documents),
            "features",
            regression.weights,
            "_products",
        )
        margin = aggregate(
            unwrap_udt("_products")["values"],
            lit(regression.intercept),
            lambda acc, x: acc + x,
        )
        return weighted_df.select(
            *documents.columns, optimizer_barrier(margin).alias("_margin")
        )

    def _with_best_class(self, documents: DataFrame) -> DataFrame:
        """Add ``_best``, the top-scoring class, by multiplying features by the term-by-class weight matrix.

        If the matrix is too large to broadcast, classes are scored in blocks, one pass per block.
        """
        classes_per_block = max(
            BROADCAST_BYTES // (8 * len(self.vocabulary.terms) + 8), 1
        )
        scored_df = self.vocabulary.sparse_rows(documents).withColumn(
            "_best", lit(None)
        )
        for offset in range(0, len(self.classes), classes_per_block):
            block = slice(offset, offset + classes_per_block)
            argmax_udf = _build_argmax_udf(
                documents.sparkSession, self.classes[block], self.regressions[block]
            )
            scored_df = (
                materialize_to_parquet(scored_df) if offset else scored_df
            ).withColumn("_rival", argmax_udf("term_indexes", "weights"))
            is_still_best = (
                col("_best.margin") >= col("_rival.margin") if offset else lit(False)
            )
            scored_df = scored_df.withColumn(
                "_best", when(is_still_best, col("_best")).otherwise(col("_rival"))
            )
        return scored_df


def _build_argmax_udf(
    spark: SparkSession, classes: Sequence[str], regressions: Sequence[Coefficients]
) -> Callable:
    """Build a UDF returning a sparse vector's highest ``margin`` and its ``label`` (the first on ties)."""
    weight_matrix = np.ascontiguousarray(
        np.array([regression.weights for regression in regressions]).T
    )
    broadcast_model = spark.sparkContext.broadcast(
        (weight_matrix, np.array([regression.intercept for regression in regressions]))
    )

    @arrow_udf("struct<margin: double, label: string>")
    def predict_best_class(indexes: pa.Array, values: pa.Array) -> pa.Array:
        weights, intercepts = broadcast_model.value
        term_indexes = indexes.flatten().to_numpy()
        features = values.flatten().to_numpy()
        predictions = []
        for start, end in pairwise([0, *np.cumsum(indexes.value_lengths())]):
            margins = (
                features[start:end] @ weights[term_indexes[start:end]] + intercepts
            )
            predictions.append(
                {"margin": margins.max(), "label": classes[margins.argmax()]}
            )
        return pa.array(
            predictions, pa.struct({"margin": pa.float64(), "label": pa.string()})
        )

    # Mark the UDF non-deterministic so the optimizer does not duplicate it in downstream filters.
    return predict_best_class.asNondeterministic()


def is_labelled(classes: Sequence[str] | None = None) -> Column:
    """Check that ``text`` and ``label`` are non-null and that the label is in ``classes``, if given."""
    has_text_and_label = col("text").isNotNull() & col("label").isNotNull()
    return (
        has_text_and_label
        if classes is None
        else has_text_and_label & col("label").isin(*classes)
    )
