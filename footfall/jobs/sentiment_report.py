"""Sentiment report job: fits a text classifier and evaluates it on a test set of reviews."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from footfall.domain import SEED, SENTIMENTS
from footfall.functions.numeric import total
from footfall.operators import metrics
from footfall.operators.splits import TEST, TRAIN, stratified_split, subset
from footfall.operators.text_classifier import TextClassifier, is_labelled
from footfall.runtime.parallel import run_concurrently
from footfall.runtime.workspace import materialize
from footfall.sources.corpus import english_stop_words, load_corpus
from footfall.sources.files import OutputFolder
from footfall.sources.tables import create_local_df, require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SentimentReport:
    """Fitted model and job outputs. DataFrame field names match the output subdirectories."""

    model: TextClassifier
    predictions: DataFrame
    """``label``, ``probability`` and ``prediction`` per test review."""
    set_aside: DataFrame
    """Reviews rejected for missing text or a missing or unknown label."""
    summary: DataFrame
    """Training and test row counts and metrics per label, with the overall accuracy."""
    class_report: DataFrame
    """Precision, recall, F1 and support by label, with macro and weighted averages."""
    distribution: DataFrame
    """Number of test reviews per predicted label."""
    sentences: DataFrame
    """Caller-supplied sentences and their predictions."""


def run_sentiment_report(
    spark: SparkSession,
    corpus_path: str,
    output_dir: str,
    *,
    file_format: str = "parquet",
    key: str = "review_id",
    text: str = "review",
    label: str = "sentiment",
    key_type: str = "bigint",
    label_type: str = "string",
    classes: Sequence[str] | None = SENTIMENTS,
    stop_words: DataFrame | None = None,
    test_share: float = 0.2,
    seed: int = SEED,
    sentences: Sequence[str] = (),
) -> SentimentReport:
    """Fit features and a classifier on a stratified training split, then evaluate on the test split.

    Every test review gets a prediction. If the training set has only one class, that class is always
    predicted. If the training set is empty, so is the class report.

    Args:
        classes: Allowed labels, or None to use all labels in the corpus.
        stop_words: DataFrame with a ``word`` column. Defaults to Spark's English stop words.
        sentences: Additional texts to classify with the fitted model.
    """
    corpus = load_corpus(
        spark,
        corpus_path,
        file_format,
        key=key,
        text=text,
        label=label,
        key_type=key_type,
        label_type=label_type,
    )
    require_columns(corpus.withColumnRenamed("doc_id", key).columns, [key], corpus_path)
    split_df = stratified_split(
        corpus.filter(is_labelled(classes)), "doc_id", "label", test_share, seed
    )
    stop_words = english_stop_words(spark) if stop_words is None else stop_words
    model = TextClassifier.fit(
        subset(split_df, TRAIN), stop_words, classes, always_predict=True
    )

    output = OutputFolder(output_dir)
    scored_df = model.predict(subset(split_df, TEST)).select(
        "doc_id", "label", "probability", "prediction"
    )
    predictions, rejected_df = run_concurrently(
        spark,
        [
            lambda: output.parquet("predictions", scored_df),
            lambda: output.parquet("set_aside", corpus.filter(~is_labelled(classes))),
        ],
    )
    rejected_count = rejected_df.count()
    log.info("set aside %d reviews without a text or a known label", rejected_count)

    # One row per (label, prediction) pair, coalesced so that the outputs below each read it in a single task.
    confusion_df = materialize(
        predictions.groupBy("label", "prediction").count()
    ).coalesce(1)
    valid_confusion_df = confusion_df.dropna().filter(lit(bool(model.training_rows)))
    write_tasks = [
        lambda: output.json(
            "summary", _build_summary(model, confusion_df, rejected_count)
        ),
        lambda: output.json("class_report", metrics.class_report(valid_confusion_df)),
        lambda: output.json(
            "distribution", metrics.prediction_counts(confusion_df.dropna())
        ),
        lambda: output.json("sentences", model.label_texts(spark, sentences)),
    ]
    return SentimentReport(
        model, predictions, rejected_df, *run_concurrently(spark, write_tasks)
    )


def _build_summary(
    model: TextClassifier, confusion_df: DataFrame, rejected_count: int
) -> DataFrame:
    """Build one summary row per label, including labels missing from either the training or the test set."""
    train_counts = create_local_df(
        confusion_df.sparkSession,
        model.training_rows.items(),
        "label string, train_rows bigint",
    )
    combined_df = train_counts.unionByName(
        metrics.class_scores(confusion_df).dropna(subset="label"),
        allowMissingColumns=True,
    )
    return (
        combined_df.coalesce(1)
        .groupBy("label")
        .agg(*(total(name).alias(name) for name in combined_df.columns[1:]))
        .withColumn(
            "accuracy", coalesce(metrics.accuracy(confusion_df).scalar(), lit(0.0))
        )
        .withColumn("set_aside_rows", lit(rejected_count).cast("bigint"))
    )
