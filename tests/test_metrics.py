"""Tests for classification metrics against hand-computed values and a brute-force pairwise ROC AUC."""

import random

import pytest
from pyspark.sql.functions import col

from footfall.operators import metrics
from footfall.sources.tables import create_local_df
from tests.brute_force import roc_auc
from tests.support import NAN, assert_same_rows, collect_rows

SIX_ROWS = [(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 1), (0.3, 1), (0.1, 0)]


def create_scored_df(spark, rows):
    return metrics.with_prediction(
        create_local_df(spark, rows, "score double, label int"), col("score")
    )


def test_auc_ties_get_half_credit_and_threshold_is_exclusive(spark):
    metrics_df = metrics.binary_metrics(
        create_scored_df(spark, [*SIX_ROWS, (None, 1), (NAN, 0), (0.7, None)])
    )
    assert collect_rows(metrics_df) == [(2, 1, 2, 1, 0.5, 0.6875)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(0.9, 1), (0.2, 1)], (1, 0, 1, 0, 0.5, None)), ([], (0, 0, 0, 0, None, None))],
    ids=["one class", "no rows"],
)
def test_undefined_metrics_are_null(spark, rows, expected):
    assert collect_rows(metrics.binary_metrics(create_scored_df(spark, rows))) == [
        expected
    ]


def test_roc_auc_matches_brute_force(spark, tiny_pieces):
    rng = random.Random(8)
    scores = [rng.choice([1.0, rng.randrange(200) / 200]) for _ in range(1_500)]
    labels = [int(rng.random() < 0.8 * score) for score in scores]
    actual = metrics.binary_metrics(
        create_scored_df(spark, zip(scores, labels))
    ).first()
    assert actual.roc_auc == pytest.approx(roc_auc(labels, scores), abs=1e-12)


def test_class_report_includes_macro_and_weighted_averages(spark):
    assert_same_rows(
        metrics.class_report(
            metrics.confusion_matrix(create_scored_df(spark, SIX_ROWS))
        ),
        [
            ("0", 2, 3, 1, 1 / 3, 0.5, 0.4),
            ("1", 4, 3, 2, 2 / 3, 0.5, 4 / 7),
            ("macro", 6, 6, 3, 0.5, 0.5, 17 / 35),
            ("weighted", 6, 6, 3, 5 / 9, 0.5, 18 / 35),
        ],
    )


def test_classes_missing_from_labels_or_predictions_score_zero(spark):
    pairs = [("a", "a"), ("a", "c"), ("b", "a")]
    confusion_df = metrics.confusion_matrix(
        create_local_df(spark, pairs, "label string, prediction string")
    )
    assert_same_rows(
        metrics.class_scores(confusion_df),
        [
            ("a", 2, 2, 1, 0.5, 0.5, 0.5),
            ("b", 1, 0, 0, 0.0, 0.0, 0.0),
            ("c", 0, 1, 0, 0.0, 0.0, 0.0),
        ],
    )
    assert collect_rows(metrics.accuracy(confusion_df)) == [(1 / 3,)]
    assert collect_rows(metrics.prediction_counts(confusion_df)) == [("a", 2), ("c", 1)]


def test_decile_gains_break_ties_by_key_and_skip_empty_deciles(spark):
    rows = [(4, 0, 0.1), (2, 1, 0.5), (1, 0, 0.5), (3, 1, 0.9), (5, 1, None)]
    scored_df = create_local_df(spark, rows, "id bigint, label int, probability double")
    assert_same_rows(
        metrics.decile_gains(scored_df, "id"),
        [
            (1, 1, 1, 0.9, 1.0, 2.0, 0.5),
            (3, 1, 0, 0.5, 0.0, 0.0, 0.5),
            (6, 1, 1, 0.5, 1.0, 2.0, 1.0),
            (8, 1, 0, 0.1, 0.0, 0.0, 1.0),
        ],
    )
    assert collect_rows(metrics.decile_gains(scored_df.filter("id = 4"), "id")) == [
        (1, 1, 0, 0.1, 0.0, None, None)
    ]
