"""Streaming jobs that apply a fitted model.

A job fits its model on its first run and saves it in its folder. Restarts load that model, so that
all rows of a table are scored consistently even if the training data has changed.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from footfall.operators.logistic import LogisticModel
from footfall.operators.text_classifier import TextClassifier
from footfall.runtime.filesystem import exists, publish_text, read_text
from footfall.streaming.sinks import Destination, LiveTable

Model = TypeVar("Model", LogisticModel, TextClassifier)


def _load_or_fit_model(
    spark: SparkSession,
    destination: Destination,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    path = f"{destination.folder}/model.json"
    if not exists(spark, path):
        publish_text(spark, path, fit().to_json())
    return model_cls.from_json(read_text(spark, path))


def score_prospects(
    prospects: DataFrame,
    destination: Destination,
    fit: Callable[[], LogisticModel],
    key: str = "prospect_id",
) -> LiveTable:
    """Store a ``probability`` and ``prediction`` for each prospect, deduplicated by ``key``."""
    model = _load_or_fit_model(prospects.sparkSession, destination, LogisticModel, fit)
    scores = model.predict(prospects).select(key, "probability", "prediction")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Map-side deduplication is stateless and avoids shuffling every duplicate of a key to one task.
    return destination.append(
        scores.mapInArrow(deduplicate_batches, scores.schema).dropDuplicates([key])
    )


def track_daily_sentiment(
    reviews: DataFrame, destination: Destination, fit: Callable[[], TextClassifier]
) -> LiveTable:
    """Maintain predicted sentiment aggregates per ``post_date``, counting each review once.

    ``reviews`` has ``doc_id``, ``posted_at`` and ``text``. Reviews are scored before
    deduplication, so that no text is shuffled or stored.
    """
    model = _load_or_fit_model(reviews.sparkSession, destination, TextClassifier, fit)
    positive_count = count_if(col("probability") > 0.5)
    scores = model.predict(reviews.filter(col("text").isNotNull())).select(
        col("posted_at").cast("date").alias("post_date"), "doc_id", "probability"
    )
    return destination.keep_daily_summary(
        scores,
        "post_date",
        ["doc_id"],
        count("*").alias("reviews"),
        avg("probability").alias("mean_probability"),
        positive_count.alias("positives"),
        (count("*") - positive_count).alias("negatives"),
    )
