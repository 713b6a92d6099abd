"""Queries for prospect feature preparation, purchase prediction and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from footfall.functions import purchase_rule
from footfall.jobs.purchase_models import run_model_comparison, run_targeting
from footfall.operators import metrics
from footfall.operators.drift import feature_drift
from footfall.operators.features import (
    Examples,
    Scaler,
    ValidationResult,
    all_finite,
    validate_examples,
)
from footfall.operators.forest import ForestModel
from footfall.operators.joins import union_by_name
from footfall.operators.later_purchases import predict_future_purchases
from footfall.operators.logistic import LogisticModel
from footfall.operators.ordered import preview_rows
from footfall.operators.splits import TRAIN, subset, train_test_split
from footfall.runtime.workspace import new_scratch_path
from footfall.sources.tables import create_local_df, read_table, table_path

RULE_SCORERS = {
    "default": purchase_rule.INTERCEPT,
    "balanced": purchase_rule.BALANCED_INTERCEPT,
}

USABLE_PROSPECTS_SQL = """
SELECT * FROM prospects
WHERE purchase IN (0, 1) AND age IS NOT NULL AND isfinite(income) AND visits IS NOT NULL
      AND isfinite(time_on_site) AND clicked_ad IS NOT NULL
"""


def _screen_prospects(spark: SparkSession, data_dir: str) -> ValidationResult:
    return validate_examples(
        read_table(spark, data_dir, "prospects"), "prospect_id", "purchase"
    )


def load_usable_prospects(spark: SparkSession, data_dir: str) -> Examples:
    """Load the prospects that are valid training examples."""
    return _screen_prospects(spark, data_dir).examples


def prospect_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five prospects with the lowest IDs."""
    return preview_rows(read_table(spark, data_dir, "prospects"), "prospect_id")


PROSPECT_PREVIEW_SQL = "SELECT * FROM prospects ORDER BY prospect_id LIMIT 5"


def purchase_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature array and label for each valid prospect, and log the rejected row count."""
    validation_result = _screen_prospects(spark, data_dir)
    validation_result.report_set_aside()
    return validation_result.examples.matrix()


FEATURE_MATRIX_SQL = f"""
SELECT prospect_id, [age, income, visits, time_on_site, clicked_ad]::DOUBLE[] AS features,
       purchase::DOUBLE AS label
FROM ({USABLE_PROSPECTS_SQL})
"""


def prospect_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded, exact-size 70/30 train/test split of all prospects."""
    prospects_df = read_table(spark, data_dir, "prospects").select(
        "prospect_id", "purchase"
    )
    return train_test_split(prospects_df, "prospect_id")


def prospect_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for valid training prospects and new prospects, using the training statistics."""
    train_examples = load_usable_prospects(spark, data_dir)
    scaler = Scaler.fit(train_examples.rows, train_examples.features)
    new_prospects_df = read_table(spark, data_dir, "new_prospects").dropDuplicates(
        ["prospect_id"]
    )
    return union_by_name(
        scaler.transform(
            df.select(
                lit(subset_name).alias("subset"),
                "prospect_id",
                *train_examples.features,
            )
        )
        for subset_name, df in [
            ("train", train_examples.rows),
            ("new", new_prospects_df),
        ]
    ).drop(*train_examples.features)


_Z_SCORES_SQL = ",\n".join(
    f"""(if(isfinite({name}), {name}, NULL) - (SELECT avg({name}) FROM usable))
    / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM usable) AS {name}_z"""
    for name in ("age", "income", "visits", "time_on_site", "clicked_ad")
)
STANDARDISED_PROSPECTS_SQL = f"""
WITH usable AS ({USABLE_PROSPECTS_SQL})
SELECT subset, prospect_id, {_Z_SCORES_SQL}
FROM (
    SELECT 'train' AS subset, * EXCLUDE (purchase) FROM usable
    UNION ALL SELECT DISTINCT 'new', * FROM new_prospects
)
"""


def prospect_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and new prospects."""
    train_examples = load_usable_prospects(spark, data_dir)
    new_prospects_df = read_table(spark, data_dir, "new_prospects").dropDuplicates(
        ["prospect_id"]
    )
    return feature_drift(train_examples.rows, new_prospects_df, train_examples.features)


FEATURE_DRIFT_SQL = f"""
WITH names AS (SELECT ['age', 'income', 'visits', 'time_on_site', 'clicked_ad'] AS features),
people AS (
    SELECT false AS is_new, * EXCLUDE (purchase) FROM ({USABLE_PROSPECTS_SQL})
    UNION ALL SELECT DISTINCT true, * FROM new_prospects
), cells AS (
    SELECT is_new, feature, if(isfinite(x), x, NULL) AS x FROM (
        SELECT is_new, unnest(features) AS feature,
               unnest([age, income, visits, time_on_site, clicked_ad]::DOUBLE[]) AS x
        FROM people, names)
), shares AS (
    SELECT *, count(x) FILTER (is_new) OVER below / nullif(count(x) FILTER (is_new) OVER whole, 0)
            - count(x) FILTER (NOT is_new) OVER below / nullif(count(x) FILTER (NOT is_new) OVER whole, 0) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (NOT is_new) AS train_values, count(x) FILTER (is_new) AS new_values,
       count(*) FILTER (is_new AND x IS NULL) AS new_missing, avg(x) FILTER (NOT is_new) AS train_mean,
       avg(x) FILTER (is_new) AS new_mean, max(abs(gap)) AS ks_distance
FROM (SELECT unnest(features) AS feature FROM names) LEFT JOIN shares USING (feature) GROUP BY feature
"""


def purchase_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's raw score and clipped probability from the fixed purchase rule."""
    return read_table(spark, data_dir, "prospects").select(
        "prospect_id",
        purchase_rule.rule_score().alias("raw_score"),
        purchase_rule.rule_probability().alias("probability"),
    )


_RULE_TERMS_SQL = """0.01 * (age::DOUBLE - 30) + 0.00002 * if(isfinite(income), income, NULL)
       + 0.03 * clicked_ad::DOUBLE + 0.01 * visits::DOUBLE"""
RULE_SCORE_SQL = f"""
SELECT prospect_id, 0.2 + {_RULE_TERMS_SQL} AS raw_score,
       CASE WHEN raw_score < 0 THEN 0 WHEN raw_score > 1 THEN 1 ELSE raw_score END AS probability
FROM prospects
"""


def _score_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores and predictions for both rules in one scan.

    Scores are rounded to seven decimal places so floating-point error does not break ties.
    """
    prospects_df = read_table(spark, data_dir, "prospects")
    valid_df = prospects_df.filter(
        col("purchase").isin(0, 1) & all_finite(list(purchase_rule.WEIGHTS))
    )
    score_exprs = (
        F.round(purchase_rule.rule_probability(intercept), 7)
        for intercept in RULE_SCORERS.values()
    )
    exploded_scores = explode(
        map_from_arrays(lit(list(RULE_SCORERS)), array(*score_exprs))
    )
    scored_df = valid_df.select(
        col("purchase").alias("label"), exploded_scores.alias("scorer", "score")
    )
    return metrics.with_prediction(scored_df, col("score"))


_SCORED_BY_RULES_SQL = f"""
WITH scorers(scorer, intercept) AS (VALUES ('default', 0.2), ('balanced', -0.72)),
scored AS (
    SELECT scorer, purchase AS label,
           round(least(1, greatest(0, intercept + {_RULE_TERMS_SQL})), 7) AS score,
           (score > 0.5)::INT AS prediction
    FROM scorers, prospects
    WHERE purchase IN (0, 1) AND {_RULE_TERMS_SQL} IS NOT NULL
)"""


def rule_accuracy_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase rule's confusion matrix counts, accuracy and exact ROC AUC for both intercepts."""
    scorers_df = create_local_df(spark, zip(RULE_SCORERS), "scorer string")
    return metrics.with_binary_metrics(
        scorers_df, _score_with_rules(spark, data_dir), "scorer"
    )


RULE_ACCURACY_AUC_SQL = f"""{_SCORED_BY_RULES_SQL}, ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM scored WINDOW by_score AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       avg((label = prediction)::INT) AS accuracy,
       (avg(midrank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc
FROM scorers LEFT JOIN ranked USING (scorer) GROUP BY scorer
"""


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase rule's per-class and average precision, recall and F1 for both intercepts."""
    confusion_df = metrics.confusion_matrix(
        _score_with_rules(spark, data_dir), ["scorer"]
    )
    return metrics.class_report(confusion_df, ["scorer"]).drop("correct")


RULE_CLASS_REPORT_SQL = f"""{_SCORED_BY_RULES_SQL}, classes AS (
    SELECT scorer, class::VARCHAR AS item,
           count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = prediction) AS correct,
           if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM scored JOIN (VALUES (0), (1)) known(class) ON class IN (label, prediction)
    GROUP BY scorer, class
)
SELECT scorer, item, support, predicted, p AS precision_score, r AS recall_score, f AS f1_score
FROM classes
UNION ALL
SELECT scorer, 'macro', sum(support)::BIGINT, sum(predicted)::BIGINT, avg(p), avg(r), avg(f)
FROM classes GROUP BY scorer
UNION ALL
SELECT scorer, 'weighted', sum(support)::BIGINT, sum(predicted)::BIGINT,
       weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support)
FROM classes GROUP BY scorer
"""


def purchase_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all valid prospects and return its coefficients and odds ratios."""
    model = LogisticModel.fit(load_usable_prospects(spark, data_dir))
    return model.weights(spark).withColumn(
        "train_rows", lit(model.scaler.rows).cast("bigint")
    )


def purchase_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new prospect's purchase probability and class with logistic regression."""
    model = LogisticModel.fit(load_usable_prospects(spark, data_dir))
    scored_df = model.predict(read_table(spark, data_dir, "new_prospects"))
    return scored_df.select("prospect_id", "probability", "prediction")


def purchase_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid prospect's probability and class with a random forest trained on a 70% split."""
    examples = load_usable_prospects(spark, data_dir)
    split_df = train_test_split(examples.rows, examples.key)
    model = ForestModel.fit(examples.having(subset(split_df, TRAIN)))
    return model.predict(split_df).drop(*examples.features)


def purchase_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in a random forest trained on all valid prospects."""
    model = ForestModel.fit(load_usable_prospects(spark, data_dir))
    return model.importances(spark).withColumn(
        "train_rows", lit(model.rows).cast("bigint")
    )


def purchase_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purchase prediction job and return test set metrics for both models."""
    output_dir = new_scratch_path(spark, "purchase-models")
    comparison = run_model_comparison(
        spark, table_path(data_dir, "prospects"), output_dir
    )
    return comparison.summary.drop("set_aside_rows")


def purchase_model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' test set precision, recall and F1 per class, with macro and weighted averages."""
    output_dir = new_scratch_path(spark, "purchase-models")
    return run_model_comparison(
        spark, table_path(data_dir, "prospects"), output_dir
    ).class_report


def purchase_model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the targeting job and return buyers, lift and gain per test set decile, highest scores first."""
    return run_targeting(
        spark, table_path(data_dir, "prospects"), new_scratch_path(spark, "targeting")
    )


def clickstream_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-24"
) -> DataFrame:
    """Predict each user's probability of purchasing on or after the cutoff from their earlier sessions."""
    return predict_future_purchases(read_table(spark, data_dir, "web_events"), cutoff)
