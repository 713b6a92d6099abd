"""Sentiment tuning job: selects the text classifier's regularisation strength by cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, log, when

from footfall.domain import SEED, SENTIMENTS
from footfall.operators.joins import union_by_name
from footfall.operators.splits import stratified_folds
from footfall.operators.text_classifier import TextClassifier, is_labelled
from footfall.runtime.parallel import run_concurrently
from footfall.sources.files import OutputFolder
from footfall.sources.tables import create_local_df

INVERSE_STRENGTHS = (0.1, 1.0, 10.0)
FOLDS = 3

# Keeps the log loss finite when a probability has been rounded to 0 or 1.
_MIN_PROBABILITY = 1e-16
_CANDIDATES_SCHEMA = "candidate int, inverse_strength double, reviews bigint, log_loss double, accuracy double, is_best boolean"


@dataclass(frozen=True)
class TuningResult:
    candidates: DataFrame
    """Mean log loss and accuracy per candidate, computed from out-of-fold predictions for all reviews."""
    model: TextClassifier | None
    """The candidate with the lowest log loss (the first on a tie), refitted on all labelled reviews."""


def run_sentiment_tuning(
    corpus: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    inverse_strengths: Sequence[float] = INVERSE_STRENGTHS,
    folds: int = FOLDS,
    seed: int = SEED,
    classes: Sequence[str] = SENTIMENTS,
) -> TuningResult:
    """Cross-validate each candidate on the same stratified folds, and write ``candidates`` and the best ``model``.

    The model is serialised to one row with a ``json`` column for :meth:`TextClassifier.from_json`. Both
    outputs are empty if either class has fewer reviews than there are folds.
    """
    if len(classes) != 2:
        raise ValueError("tuning takes two classes")
    spark = corpus.sparkSession
    labelled_df = corpus.filter(is_labelled(classes))
    rows, model = [], None
    if labelled_df.groupBy("label").count().filter(col("count") >= folds).count() == 2:
        folds_df = stratified_folds(labelled_df, "doc_id", "label", folds, seed)
        score_fold = partial(
            _score_fold, folds_df, stop_words, classes, inverse_strengths
        )
        scored_df = union_by_name(
            run_concurrently(
                spark, [partial(score_fold, fold) for fold in range(folds)]
            )
        )
        results = sorted(
            scored_df.groupBy("candidate")
            .agg(count("*"), avg("loss"), avg("right"))
            .collect()
        )
        best_idx = min(results, key=lambda result: result[2]).candidate
        rows = [
            (idx + 1, float(inverse_strengths[idx]), *metrics, idx == best_idx)
            for idx, *metrics in results
        ]
        model = TextClassifier.fit(
            labelled_df,
            stop_words,
            classes,
            inverse_strength=inverse_strengths[best_idx],
        )

    output = OutputFolder(output_dir)
    output.parquet(
        "model",
        create_local_df(spark, [(model.to_json(),)] if model else [], "json string"),
    )
    return TuningResult(
        output.json(
            "candidates", create_local_df(spark, rows, _CANDIDATES_SCHEMA).coalesce(1)
        ),
        model,
    )


def _score_fold(
    dealt: DataFrame,
    stop_words: DataFrame,
    classes: Sequence[str],
    inverse_strengths: Sequence[float],
    fold: int,
) -> DataFrame:
    """Fit on the other folds and return ``loss`` and ``right`` (1 if correct) per ``candidate`` and held-out review."""
    models = TextClassifier.fit_each(
        dealt.filter(col("fold") != fold), stop_words, classes, inverse_strengths
    )
    true_class_prob = when(col("label") == classes[1], col("probability")).otherwise(
        1 - col("probability")
    )
    log_loss = -log(greatest(true_class_prob, lit(_MIN_PROBABILITY)))
    metric_cols = log_loss.alias("loss"), (col("label") == col("prediction")).cast(
        "int"
    ).alias("right")
    validation_df = dealt.filter(col("fold") == fold)
    return union_by_name(
        model.predict(validation_df).select(lit(idx).alias("candidate"), *metric_cols)
        for idx, model in enumerate(models)
    )
