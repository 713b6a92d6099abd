"""Queries for review feature extraction and sentiment prediction."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.domain import SENTIMENTS
from footfall.jobs.sentiment_report import SentimentReport, run_sentiment_report
from footfall.jobs.sentiment_tuning import run_sentiment_tuning
from footfall.operators import metrics
from footfall.operators.splits import TEST, TRAIN, stratified_split, subset
from footfall.operators.text_classifier import TextClassifier, is_labelled
from footfall.operators.tfidf import Vocabulary, with_terms
from footfall.runtime.parallel import ensure_min_partitions
from footfall.runtime.workspace import new_scratch_path
from footfall.sources.corpus import as_corpus
from footfall.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Sample sentences for sanity-checking a model's predictions.
SPOT_CHECKS = (
    "This movie was fantastic! Great acting and wonderful story.",
    "I hated this movie. The plot was boring and the acting was terrible.",
    "It was okay, not the best but not the worst either.",
)

_REVIEW_COLUMN_MAPPING = {"doc_id": "review_id", "label": "sentiment"}


def _load_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_corpus(read_table(spark, data_dir, "film_reviews"))


def _load_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_corpus(read_table(spark, data_dir, "new_reviews")).select(
        "doc_id", "text"
    )


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.fit(
        _load_review_corpus(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Fit the classifier on all positive and negative reviews."""
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return TextClassifier.fit(
        _load_review_corpus(spark, data_dir), stop_words_df, SENTIMENTS
    )


def review_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 80/20 train/test split of the labelled reviews, stratified by label."""
    labels_df = read_table(spark, data_dir, "film_reviews").select(
        "review_id", "sentiment"
    )
    return stratified_split(labels_df, "review_id", "sentiment")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's total token count and its tokens in order, with stop words removed."""
    terms_df = with_terms(
        ensure_min_partitions(_load_review_corpus(spark, data_dir)),
        read_table(spark, data_dir, "stop_words"),
    )
    return terms_df.select(col("doc_id").alias("review_id"), "token_count", "terms")


def _terms_sql(table_name: str) -> str:
    return rf"""
SELECT review_id, len(tokens) AS token_count,
       [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS terms
FROM (
    SELECT review_id, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list,
           regexp_extract_all(lower(coalesce(review, '')), '[\pL\pN_]{{2,}}') AS tokens
    FROM {table_name}
)"""


REVIEW_TOKENS_SQL = _terms_sql("film_reviews")


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms with their counts and inverse document frequencies."""
    return _fit_vocabulary(spark, data_dir).table(spark)


REVIEW_VOCABULARY_SQL = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, doc_count,
       ln((1 + (SELECT count(review) FROM film_reviews)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS doc_count
    FROM (SELECT review_id, unnest(terms) AS term FROM ({REVIEW_TOKENS_SQL}))
    GROUP BY term ORDER BY occurrences DESC, term LIMIT 20000
)
"""


def _weights_sql(table_name: str) -> str:
    return f"""
SELECT review_id, term, term_index, count(*) AS term_count,
       count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
FROM (SELECT review_id, unnest(terms) AS term FROM ({_terms_sql(table_name)}))
JOIN ({REVIEW_VOCABULARY_SQL}) USING (term)
GROUP BY review_id, term, term_index, idf
"""


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and L2-normalized TF-IDF weight of each vocabulary term in each review."""
    weights_df = _fit_vocabulary(spark, data_dir).long_form(
        ensure_min_partitions(_load_review_corpus(spark, data_dir))
    )
    return weights_df.withColumnsRenamed(_REVIEW_COLUMN_MAPPING)


REVIEW_TFIDF_SQL = (
    f"SELECT * EXCLUDE (term_index) FROM ({_weights_sql('film_reviews')})"
)


def new_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each new review to a sparse TF-IDF vector using the training vocabulary."""
    vectors_df = _fit_vocabulary(spark, data_dir).sparse_rows(
        _load_new_reviews(spark, data_dir).dropDuplicates(["doc_id"])
    )
    return vectors_df.drop("text").withColumnsRenamed(_REVIEW_COLUMN_MAPPING)


NEW_REVIEW_VECTORS_SQL = f"""
WITH unseen AS (SELECT DISTINCT review_id, review FROM new_reviews)
SELECT review_id,
       coalesce(list(term_index ORDER BY term_index) FILTER (weight > 0), []) AS term_indexes,
       coalesce(list(term_count ORDER BY term_index) FILTER (weight > 0), []) AS term_counts,
       coalesce(list(weight ORDER BY term_index) FILTER (weight > 0), []) AS weights
FROM unseen LEFT JOIN ({_weights_sql("unseen")}) USING (review_id)
GROUP BY review_id
"""


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's model coefficient for the positive class."""
    return fit_sentiment_model(spark, data_dir).term_weights(spark)


def sentiment_score_reviews(
    spark: SparkSession, data_dir: str, spot_checks: Sequence[str] = SPOT_CHECKS
) -> DataFrame:
    """Return each new review's positive class probability and predicted sentiment.

    Also log the same model's predictions for the ``spot_checks`` sentences.
    """
    model = fit_sentiment_model(spark, data_dir)
    for row in model.label_texts(spark, spot_checks).collect():
        log.info("spot check %r is labelled %s", row.text, row.prediction)
    # Deduplicate after scoring to avoid shuffling the review text.
    scored_df = model.predict(
        ensure_min_partitions(_load_new_reviews(spark, data_dir))
    ).drop("text")
    return scored_df.dropDuplicates(["doc_id"]).withColumnsRenamed(
        _REVIEW_COLUMN_MAPPING
    )


def sentiment_sentence_predictions(
    spark: SparkSession, data_dir: str, sentences: Sequence[str] = SPOT_CHECKS
) -> DataFrame:
    """Classify ``sentences``, numbered from 1, with a model trained on all positive and negative reviews."""
    scored_df = fit_sentiment_model(spark, data_dir).label_texts(spark, sentences)
    sentence_no = (col("doc_id") + 1).cast("int").alias("sentence_no")
    return scored_df.select(
        sentence_no, col("text").alias("sentence"), "probability", "prediction"
    )


def sentiment_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positive or negative review's train/test assignment and prediction for error analysis."""
    split_df = stratified_split(
        _load_review_corpus(spark, data_dir).filter(is_labelled(SENTIMENTS)),
        "doc_id",
        "label",
    )
    stop_words_df = read_table(spark, data_dir, "stop_words")
    model = TextClassifier.fit(
        subset(split_df, TRAIN), stop_words_df, SENTIMENTS, always_predict=True
    )
    return (
        model.predict(ensure_min_partitions(split_df))
        .drop("text", "class_test_rows")
        .withColumnsRenamed(_REVIEW_COLUMN_MAPPING)
    )


def sentiment_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test set reviews by predicted sentiment, in descending order of count."""
    test_df = subset(as_corpus(sentiment_holdout_predictions(spark, data_dir)), TEST)
    return metrics.prediction_counts(metrics.confusion_matrix(test_df)).toDF(
        "prediction", "reviews"
    )


def sentiment_multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set confusion matrix for a multiclass model trained on all labels."""
    split_df = stratified_split(
        _load_review_corpus(spark, data_dir).filter(is_labelled()), "doc_id", "label"
    )
    model = TextClassifier.fit(
        subset(split_df, TRAIN), read_table(spark, data_dir, "stop_words")
    )
    confusion_df = metrics.confusion_matrix(
        model.predict(subset(split_df, TEST))
    ).withColumnRenamed("count", "reviews")
    return confusion_df.withColumn(
        "support", F.sum("reviews").over(Window.partitionBy("label"))
    )


def _run_report(spark: SparkSession, data_dir: str) -> SentimentReport:
    return run_sentiment_report(
        spark,
        table_path(data_dir, "film_reviews"),
        new_scratch_path(spark, "sentiment-report"),
        stop_words=read_table(spark, data_dir, "stop_words"),
        sentences=SPOT_CHECKS,
    )


def review_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job and return test set metrics for each label."""
    return _run_report(spark, data_dir).summary.drop("set_aside_rows")


def sentiment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set precision, recall and F1 per sentiment, with macro and weighted averages."""
    return _run_report(spark, data_dir).class_report


def sentiment_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job and return cross-validated loss and accuracy for each regularization penalty."""
    stop_words_df = read_table(spark, data_dir, "stop_words")
    output_dir = new_scratch_path(spark, "sentiment-tuning")
    return run_sentiment_tuning(
        _load_review_corpus(spark, data_dir), stop_words_df, output_dir
    ).candidates
