"""Tests for feature scaling, logistic regression (against Newton's method) and random forests (on held-out data)."""

import logging
import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from footfall.jobs.purchase_models import run_model_comparison
from footfall.operators.features import Scaler, validate_examples
from footfall.operators.forest import ForestModel
from footfall.operators.logistic import LogisticModel
from footfall.plans import purchase
from footfall.sources.tables import create_local_df, read_table
from tests.brute_force import (
    class_report,
    fit_logistic_regression,
    probabilities,
    roc_auc,
    split_into_sessions,
    standardise,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_parquet,
    write_tables,
)

FEATURES = ["age", "income", "visits", "time_on_site", "clicked_ad"]
TOY_SCHEMA = "id bigint, x double, y int, noise int"
TOY_ROWS = [(n, n / 10, int(n % 7 + n / 10 > 9), n * 37 % 11) for n in range(120)]


def toy_examples(spark, rows=TOY_ROWS):
    return validate_examples(
        create_local_df(spark, rows, TOY_SCHEMA), "id", "y"
    ).examples


def fit_reference_model(data_dir):
    """Return the valid prospects and the reference logistic regression weights fitted to them."""
    valid_pdf = run_sql(purchase.USABLE_PROSPECTS_SQL, data_dir).to_pandas()
    return valid_pdf, fit_logistic_regression(
        standardise(valid_pdf[FEATURES], valid_pdf[FEATURES]), valid_pdf.purchase
    )


def test_validation_infers_features_and_reports_rejected_rows(spark, caplog):
    invalid_rows = [
        (2, NAN, 1, 0),
        (3, INF, 0, 0),
        (4, 1.0, -1, 0),
        (5, 1.0, None, 0),
        (6, 1.0, 1, None),
    ]
    with caplog.at_level(logging.INFO, "footfall"):
        validation = validate_examples(
            create_local_df(spark, [(1, 2.5, 1, 9), *invalid_rows], TOY_SCHEMA),
            "id",
            "y",
        )
        assert validation.report_set_aside() == 5
    assert collect_rows(validation.examples.matrix()) == [(1, [2.5, 9.0], 1.0)]
    assert_same_rows(validation.set_aside, invalid_rows)
    assert "set aside 5 rows" in caplog.text


def test_validation_accepts_boolean_features_and_rejects_strings(spark):
    df = create_local_df(
        spark,
        [(1, True, False, "North")],
        "id int, y boolean, ad boolean, region string",
    )
    assert collect_rows(
        validate_examples(df.drop("region"), "id", "y").examples.matrix()
    ) == [(1, [0.0], 1.0)]
    with pytest.raises(TypeError, match="region"):
        validate_examples(df, "id", "y")


def test_scaler_uses_population_stddev_of_training_set(spark):
    train_df = create_local_df(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x int, constant double"
    )
    test_df = create_local_df(
        spark, [(1, 0.1), (4, 2.1), (None, NAN)], "x int, constant double"
    )
    scaled_df = (
        Scaler.fit(train_df, ["x", "constant"])
        .transform(test_df)
        .select("x_z", "constant_z")
    )
    assert_same_rows(
        scaled_df, [(-math.sqrt(1.5), 0.0), (math.sqrt(6), 2.0), (None, None)]
    )
    empty_fit_df = Scaler.fit(train_df.limit(0), ["x"]).transform(test_df)
    assert collect_rows(empty_fit_df.select("x_z")) == [(None,)] * 3


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_logistic_weights_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_pdf, ref_weights = fit_reference_model(data_dir)
    expected = [
        (name, w, math.exp(w), len(valid_pdf))
        for name, w in zip([*FEATURES, "intercept"], ref_weights)
    ]
    assert_same_rows(purchase.purchase_logistic_fit(spark, data_dir), expected, 1e-5)


def test_new_prospect_scores_match_reference_or_are_null_for_invalid_features(
    spark, awkward_dir
):
    valid_pdf, ref_weights = fit_reference_model(awkward_dir)
    expected = []
    for key, *features in collect_rows(read_table(spark, awkward_dir, "new_prospects")):
        if np.isfinite(np.array(features, dtype=float)).all():
            probability = probabilities(
                standardise(valid_pdf[FEATURES], features), ref_weights
            )
            expected.append((key, probability, int(probability > 0.5)))
        else:
            expected.append((key, None, None))
    assert_same_rows(
        purchase.purchase_logistic_scores(spark, awkward_dir), expected, 1e-5
    )


@pytest.mark.parametrize("inverse_strength", [0.01, 100.0])
def test_regularisation_is_configurable_and_constant_feature_has_zero_weight(
    spark, inverse_strength
):
    rows = [(key, x, y, 4) for key, x, y, _ in TOY_ROWS]
    model = LogisticModel.fit(toy_examples(spark, rows), inverse_strength)
    features = np.array(rows)[:, [1, 3]]
    ref_weights = fit_logistic_regression(
        standardise(features, features), np.array(rows)[:, 2], inverse_strength
    )
    assert [*model.coefficients.weights, model.coefficients.intercept] == pytest.approx(
        ref_weights, abs=1e-5
    )
    assert LogisticModel.from_json(model.to_json()) == model


def test_fit_warns_only_when_max_iterations_is_reached(spark, caplog):
    LogisticModel.fit(toy_examples(spark))
    assert "iterations" not in caplog.text
    LogisticModel.fit(toy_examples(spark), max_iterations=2)
    assert "used all 2 iterations" in caplog.text


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_gives_null_logistic_and_constant_forest_predictions(spark, label):
    examples = toy_examples(spark, [row for row in TOY_ROWS if row[2] == label])
    logistic = LogisticModel.fit(examples)
    forest = ForestModel.fit(examples, trees=3)
    assert logistic.weights(spark).isEmpty()
    assert {row[-2:] for row in collect_rows(logistic.predict(examples.rows))} == {
        (None, None)
    }
    assert {row[-2:] for row in collect_rows(forest.predict(examples.rows))} == {
        (label, label)
    }
    assert collect_rows(forest.importances(spark)) == [("noise", 0.0, 1), ("x", 0.0, 2)]


def test_forest_is_independent_of_partitioning_and_skips_incomplete_rows(spark):
    examples = toy_examples(spark)
    repartitioned = examples.having(
        toy_examples(spark, TOY_ROWS[::-1]).rows.repartition(3)
    )
    scoring_df = create_local_df(
        spark, [*TOY_ROWS, (-1, NAN, 0, 1), (-2, 1.0, 0, None)], TOY_SCHEMA
    )
    first, second = (
        ForestModel.fit(dataset, trees=5).predict(scoring_df)
        for dataset in (examples, repartitioned)
    )
    assert_same_rows(first, second, 0)
    assert_same_rows(
        first.where("probability IS NULL").select("id", "prediction"),
        [(-1, None), (-2, None)],
    )


def test_forest_predicts_held_out_prospects(spark, medium_dir):
    predictions = (
        purchase.purchase_forest_predictions(spark, medium_dir).toArrow().to_pandas()
    )
    assert sorted(predictions.prospect_id) == sorted(
        fit_reference_model(medium_dir)[0].prospect_id
    )
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    test_pdf = predictions[predictions.subset == "test"]
    assert len(test_pdf) == math.ceil(len(predictions) * 3 / 10)
    assert (test_pdf.prediction == test_pdf.purchase).mean() >= 0.68
    assert 0.76 <= roc_auc(test_pdf.purchase, test_pdf.probability) <= 0.9


def test_feature_importance_ranks_income_first_and_age_second(spark, medium_dir):
    ranked = (
        purchase.purchase_feature_importance(spark, medium_dir)
        .orderBy("place")
        .collect()
    )
    assert [row.feature for row in ranked[:2]] == ["income", "age"]
    assert ranked[0].importance >= 0.35
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_forest_learns_synthetic_rule_despite_invalid_rows(spark, tmp_path):
    valid_rows = [
        (n, 20 + n * 7 % 41, 5e4, n % 20, n * 13 % 17 / 2, 1, int(n % 20 > 9))
        for n in range(300)
    ]
    invalid_rows = [
        (-1, None, 5e4, 3, 1.0, 1, 1),
        (-2, 30, NAN, 3, INF, 1, 1),
        (-3, 30, 5e4, 3, 1.0, 1, -1),
    ]
    data_dir = write_tables(
        tmp_path, prospects=[*invalid_rows, *valid_rows, (300, *valid_rows[0][1:])]
    )

    actual = {
        row[0]: row[1:]
        for row in collect_rows(purchase.purchase_forest_predictions(spark, data_dir))
    }
    assert sorted(actual) == list(range(301))
    assert actual[0][2] == actual[300][2]
    is_correct = [
        label == prediction
        for label, subset, _, prediction in actual.values()
        if subset == "test"
    ]
    assert len(is_correct) == 91 and sum(is_correct) >= 87

    first, *_, second_last, last = collect_rows(
        purchase.purchase_feature_importance(spark, data_dir)
    )
    assert first[0] == "visits"
    assert (second_last, last) == (("clicked_ad", 0.0, 4, 301), ("income", 0.0, 5, 301))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_both_models_use_same_train_test_split(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    row_count = run_sql(purchase.USABLE_PROSPECTS_SQL, data_dir).num_rows
    logistic, forest = (
        purchase.purchase_model_comparison(spark, data_dir).orderBy("model").collect()
    )
    for row in (logistic, forest):
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.test_rows
            == math.ceil(row_count * 3 / 10)
        )
        assert row.train_rows == row_count - row.test_rows
    assert logistic.tp + logistic.fn == forest.tp + forest.fn


@pytest.mark.parametrize(
    ("people", "counts", "report_rows"),
    [(20, (14, 6, 6, 0, 0, 0), 6), (1, (0, 1, 0, 0, 1, 0), 0)],
)
def test_confusion_matrix_sums_to_test_size_when_training_lacks_a_class(
    spark, tmp_path, people, counts, report_rows
):
    path = write_parquet(
        tmp_path / "buyers.parquet",
        TOY_SCHEMA,
        [(n, n / 10, 1, 0) for n in range(people)],
    )
    comparison = run_model_comparison(
        spark, path, str(tmp_path / "out"), key="id", label="y", trees=3
    )
    assert (
        collect_rows(
            comparison.summary.select("train_rows", "test_rows", "tp", "fp", "fn", "tn")
        )
        == [counts] * 2
    )
    assert comparison.class_report.count() == report_rows


def test_forest_trained_on_sample_scores_every_row(spark):
    examples = toy_examples(spark)
    forest = ForestModel.fit(examples, trees=5, max_train_rows=40, cache_node_ids=False)
    predictions = forest.predict(examples.rows).toArrow().to_pandas()
    assert (forest.rows, predictions.prediction.count()) == (40, 120)
    assert (predictions.y == predictions.prediction).mean() > 0.7


def test_top_deciles_capture_most_buyers(spark, medium_dir):
    gains = (
        purchase.purchase_model_gains(spark, medium_dir)
        .orderBy("decile")
        .toArrow()
        .to_pandas()
    )
    assert gains.people.sum() == math.ceil(
        len(fit_reference_model(medium_dir)[0]) * 3 / 10
    )
    assert list(gains.decile) == list(range(1, 11)) and np.ptp(gains.people) <= 1
    assert (
        gains.mean_probability.is_monotonic_decreasing and 0.7 <= gains.gain[4] <= 0.86
    )
    assert (gains.mean_probability - gains.purchase_rate).abs().max() < 0.2


def test_comparison_job_metrics_match_predictions_without_test_set_leakage(
    spark, tmp_path
):
    def run_comparison(rows):
        path = write_parquet(
            tmp_path / "toy.parquet", TOY_SCHEMA, [*rows, (-1, None, 1, 1)]
        )
        output_dir = str(tmp_path / "out")
        return run_model_comparison(
            spark, path, output_dir, key="id", label="y", test_share=0.25, seed=3
        )

    baseline = run_comparison(TOY_ROWS)
    predictions = baseline.predictions.toArrow().to_pandas()
    for row in baseline.summary.collect():
        model_preds = predictions[predictions.model == row.model]
        assert (
            row.train_rows,
            row.test_rows,
            row.set_aside_rows,
            len(model_preds),
        ) == (90, 30, 1, 30)
        assert row.accuracy == pytest.approx(
            (model_preds.label == model_preds.prediction).mean()
        )
        assert row.roc_auc == pytest.approx(
            roc_auc(model_preds.label, model_preds.probability)
        )
    for model, model_preds in predictions.groupby("model"):
        report = baseline.class_report.where(baseline.class_report.model == model).drop(
            "model"
        )
        assert_same_rows(
            report, class_report(model_preds.label, model_preds.prediction)
        )
    assert baseline.importances.first().feature == "x"
    assert collect_rows(baseline.set_aside) == [(-1, None, 1, 1)]

    test_ids = set(predictions.id)
    perturbed = run_comparison(
        [
            (row[0], 1e6, 1 - row[2], 0) if row[0] in test_ids else row
            for row in TOY_ROWS
        ]
    )
    assert perturbed.predictions.count() == 60
    assert perturbed.logistic.scaler.means == pytest.approx(
        baseline.logistic.scaler.means
    )
    assert perturbed.logistic.coefficients.weights == pytest.approx(
        baseline.logistic.coefficients.weights
    )
    assert_same_rows(perturbed.importances, baseline.forest.importances(spark))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_clickstream_model_builds_features_only_from_sessions_before_cutoff(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cutoff = datetime(2025, 1, 24)
    events = [
        row for row in collect_rows(read_table(spark, data_dir, "web_events")) if row[2]
    ]
    buyers = {row[1] for row in events if row[2] >= cutoff and row[4] == "purchase"}
    user_totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for session in split_into_sessions(row for row in events if row[2] < cutoff):
        seconds = int((session[-1][2] - session[0][2]).total_seconds())
        user_totals[session[0][1]] += (
            1,
            seconds,
            sum(row[4] == "purchase" for row in session),
        )

    actual = purchase.clickstream_purchase_model(spark, data_dir).toArrow()
    expected = [
        (user_id, *totals, int(user_id in buyers))
        for user_id, totals in user_totals.items()
    ]
    assert_same_rows(actual.drop_columns(["subset", "probability"]), expected)

    users = actual.to_pandas()
    features = np.log1p(users[["visits", "seconds_on_site", "purchases"]])
    train_mask = users.subset == "train"
    assert (~train_mask).sum() == math.ceil(len(users) * 3 / 10)
    if users.label[train_mask].nunique() < 2:
        assert users.probability.isna().all()
    else:
        scaled = standardise(features[train_mask], features)
        ref_weights = fit_logistic_regression(
            scaled[train_mask], users.label[train_mask]
        )
        assert users.probability.to_numpy() == pytest.approx(
            probabilities(scaled, ref_weights), rel=1e-5
        )
