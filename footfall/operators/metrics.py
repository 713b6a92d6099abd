"""Exact evaluation metrics for classifiers.

A scored DataFrame has a ``label``, a ``prediction`` and, for binary classifiers, the class 1
``probability``. To evaluate several models in one pass, include the column that identifies the
model in ``by``. Rows with a missing label or score are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from footfall.functions.numeric import ratio_or_zero, total
from footfall.operators.ordered import (
    sort_by_measure_desc,
    with_global_row_number,
    with_running_total,
)
from footfall.runtime.workspace import materialize_to_parquet

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 only if it exceeds 0.5."""
    scored_df = df.withColumn("probability", probability)
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def binary_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and ``roc_auc`` for 0/1 labels.

    ROC AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half. It uses a running total of negatives over the distinct scores, which
    avoids both a cross join and score binning. It is null if either class is missing.
    """
    positives = col("positives")
    negatives = col("negatives")
    score_counts_df = (
        scored_df.dropna(subset=["label", "probability"])
        .groupBy(*by, "probability")
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            count_if((col("label") == 1) & (col("prediction") == 1)).alias("tp"),
            count_if((col("label") == 0) & (col("prediction") == 0)).alias("tn"),
        )
    )
    cumulative_df = with_running_total(
        materialize_to_parquet(score_counts_df),
        by,
        ["probability"],
        negatives,
        "negatives_so_far",
    )
    concordant_pairs = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_df.groupBy(*by).agg(
        total("tp").alias("tp"),
        total(negatives - col("tn")).alias("fp"),
        total(positives - col("tp")).alias("fn"),
        total("tn").alias("tn"),
        try_divide(total("tp") + total("tn"), total(positives + negatives)).alias(
            "accuracy"
        ),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
    )


def with_binary_metrics(
    models_df: DataFrame, scored_df: DataFrame, key: str
) -> DataFrame:
    """Join :func:`binary_metrics` onto a table of models, keeping models with no scored rows."""
    metrics_df = models_df.join(binary_metrics(scored_df, [key]), key, "left")
    return metrics_df.fillna(0, ["tp", "fp", "fn", "tn"])


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each observed (label, prediction) pair."""
    return (
        scored_df.groupBy(*by, "label", "prediction")
        .count()
        .dropna(subset=["label", "prediction"])
    )


def accuracy(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy from a :func:`confusion_matrix`. It is null if there are no rows."""
    correct_count = total(when(col("label") == col("prediction"), col("count")))
    return confusion_df.groupBy(*by).agg(
        (correct_count / F.sum("count")).alias("accuracy")
    )


def prediction_counts(confusion_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each prediction in a :func:`confusion_matrix`, in descending order."""
    counts_df = confusion_df.groupBy("prediction").agg(F.sum("count").alias("count"))
    return sort_by_measure_desc(counts_df, "count", "prediction")


def class_scores(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for every actual or predicted class in a :func:`confusion_matrix`.

    Each row has the class ``label``, its ``support``, its ``predicted`` and ``correct`` counts,
    and its precision, recall and F1, with 0/0 treated as 0.
    """
    label = col("label")
    prediction = col("prediction")
    class_label = col("_class")

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    counts_df = (
        confusion_df.withColumn(
            "_class", explode(array_distinct(array(label, prediction)))
        )
        .groupBy(*by, "_class")
        .agg(
            count_where(label == class_label).alias("support"),
            count_where(prediction == class_label).alias("predicted"),
            count_where(label == prediction).alias("correct"),
        )
    )
    return counts_df.withColumnRenamed("_class", "label").withColumns(
        {
            "precision_score": ratio_or_zero("correct", "predicted"),
            "recall_score": ratio_or_zero("correct", "support"),
            "f1_score": ratio_or_zero(
                2 * col("correct"), col("support") + col("predicted")
            ),
        }
    )


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`class_scores` with one ``item`` per class, plus ``macro`` and ``weighted`` rows.

    These two hold the unweighted and support-weighted average scores, along with the total counts.
    """

    def build_item(item: Column, weight: Column, is_mean: bool) -> Column:
        return struct(
            item.alias("item"), weight.alias("weight"), lit(is_mean).alias("is_mean")
        )

    unit_weight = lit(1).cast("bigint")
    items = array(
        build_item(col("label").cast("string"), unit_weight, False),
        build_item(lit("macro"), unit_weight, True),
        build_item(lit("weighted"), col("support"), True),
    )
    means = (
        ratio_or_zero(F.sum(col(score) * col("weight")), F.sum("weight")).alias(score)
        for score in SCORE_COLUMNS
    )
    return (
        class_scores(confusion_df, by)
        .select("*", inline(items))
        .groupBy(*by, "is_mean", "item")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("support", "predicted", "correct")
            ),
            *means
        )
        .drop("is_mean")
    )


def decile_gains(scored_df: DataFrame, key: str) -> DataFrame:
    """Summarise each non-empty decile, ranking by descending ``probability`` and then by ``key``.

    ``lift`` is the decile's purchase rate divided by the overall rate, and ``gain`` is the
    cumulative fraction of buyers. Both are null if there are no buyers.
    """
    valid_df = scored_df.select(key, "label", "probability").dropna()
    ranked_df = with_global_row_number(valid_df, -col("probability"), col(key))
    decile_index = call_function("div", 10 * (col("place") - 1), lit(valid_df.count()))
    deciles_df = ranked_df.groupBy((decile_index + 1).cast("int").alias("decile")).agg(
        count("*").alias("people"),
        count_if(col("label") == 1).alias("buyers"),
        # Clamp the mean to [min, max] so rounding error cannot make tied deciles appear to increase.
        greatest(
            F.min("probability"), least(avg("probability"), F.max("probability"))
        ).alias("mean_probability"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = col("buyers") / col("people")
    total_buyers = F.sum("buyers").over(full_window)
    return deciles_df.withColumns(
        {
            "purchase_rate": rate,
            "lift": try_divide(rate, total_buyers / F.sum("people").over(full_window)),
            "gain": try_divide(F.sum("buyers").over(cumulative_window), total_buyers),
        }
    )
