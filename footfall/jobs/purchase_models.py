"""Purchase prediction jobs: compare two models on a test set and rank prospects for targeting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.domain import SEED
from footfall.operators import metrics
from footfall.operators.features import Examples, validate_examples
from footfall.operators.forest import ForestModel
from footfall.operators.joins import union_by_name
from footfall.operators.logistic import LogisticModel
from footfall.operators.splits import TEST, TRAIN, subset, train_test_split
from footfall.runtime.parallel import run_concurrently
from footfall.sources.files import OutputFolder
from footfall.sources.tables import create_local_df


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models and job outputs. DataFrame field names match the output subdirectories."""

    logistic: LogisticModel
    forest: ForestModel
    predictions: DataFrame
    """``label``, ``probability`` and ``prediction`` per test row and ``model``."""
    summary: DataFrame
    """Per model: training, test and rejected row counts, confusion matrix counts, accuracy and ROC AUC."""
    class_report: DataFrame
    """Per model: precision, recall, F1 and support by class, with macro and weighted averages."""
    importances: DataFrame
    """Random forest feature importances."""
    set_aside: DataFrame
    """Rows rejected for a missing or non-finite feature, or a label other than 0 or 1."""


def run_model_comparison(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    *,
    key: str = "prospect_id",
    label: str = "purchase",
    test_share: float = 0.3,
    seed: int = SEED,
    **forest_params,
) -> ModelComparison:
    """Fit and evaluate both models on the same train/test split of a Parquet table.

    All columns except ``key`` and ``label`` are features. Test rows are excluded from fitting the
    scaler and the models, and all of them are scored. If the training set has only one class, both
    models predict it. If it is empty, all probabilities are 0.5 and the class report is empty.
    ``forest_params`` are passed to :meth:`ForestModel.fit`.
    """
    validation = validate_examples(spark.read.parquet(table_path), key, label)
    train, test = _split_examples(validation.examples, test_share, seed)
    logistic, forest, rejected_count = run_concurrently(
        spark,
        [
            lambda: LogisticModel.fit(train, always_predict=True),
            lambda: ForestModel.fit(train, seed=seed, **forest_params),
            validation.report_set_aside,
        ],
    )

    models = {"logistic_regression": logistic, "random_forest": forest}
    scored_df = union_by_name(
        _predict_test_set(model, test).select(lit(name).alias("model"), "*")
        for name, model in models.items()
    ).fillna({"probability": 0.5, "prediction": 0})
    output = OutputFolder(output_dir)
    predictions = output.parquet("predictions", scored_df)

    def build_summary() -> DataFrame:
        model_names = create_local_df(spark, zip(models), "model string")
        metrics_df = metrics.with_binary_metrics(model_names, predictions, "model")
        return metrics_df.select(
            "model",
            lit(logistic.scaler.rows).cast("bigint").alias("train_rows"),
            sum(map(col, ("tp", "fp", "fn", "tn"))).alias("test_rows"),
            lit(rejected_count).cast("bigint").alias("set_aside_rows"),
            *metrics_df.columns[1:],
        )

    # At most eight rows, so coalesce to one partition to avoid another shuffle.
    confusion_df = (
        metrics.confusion_matrix(predictions, ["model"])
        .filter(lit(logistic.scaler.rows > 0))
        .coalesce(1)
    )
    report = metrics.class_report(confusion_df, ["model"])
    write_tasks = [
        lambda: output.json("summary", build_summary()),
        lambda: output.json("class_report", report),
        lambda: output.json("importances", forest.importances(spark).coalesce(1)),
        lambda: output.parquet("set_aside", validation.set_aside),
    ]
    return ModelComparison(
        logistic, forest, predictions, *run_concurrently(spark, write_tasks)
    )


def run_targeting(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    *,
    key: str = "prospect_id",
    label: str = "purchase",
    test_share: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Write and return the ``gains`` table: lift and gain per decile of the logistic regression score.

    Only test rows are ranked. The table is empty if either class is missing from the training set.
    """
    train, test = _split_examples(
        validate_examples(spark.read.parquet(table_path), key, label).examples,
        test_share,
        seed,
    )
    return OutputFolder(output_dir).json(
        "gains",
        metrics.decile_gains(_predict_test_set(LogisticModel.fit(train), test), key),
    )


def _split_examples(
    examples: Examples, test_share: float, seed: int
) -> tuple[Examples, Examples]:
    split_df = train_test_split(examples.rows, examples.key, test_share, seed)
    return examples.having(subset(split_df, TRAIN)), examples.having(
        subset(split_df, TEST)
    )


def _predict_test_set(model: LogisticModel | ForestModel, test: Examples) -> DataFrame:
    label = col(test.label).cast("int").alias("label")
    return model.predict(test.rows).select(test.key, label, "probability", "prediction")
