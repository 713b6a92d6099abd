"""Measure feature drift between a model's training data and new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from footfall.functions.numeric import finite, total
from footfall.operators.joins import union_by_name
from footfall.operators.ordered import with_running_total
from footfall.runtime.workspace import materialize, materialize_to_parquet
from footfall.sources.tables import create_local_df


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each dataset's finite value count and mean, and the exact ``ks_distance``, per ``feature``.

    The Kolmogorov-Smirnov distance is the maximum absolute difference between the two empirical CDFs.
    It is computed from an integer running total over the distinct values, so nothing is binned or
    rounded. It is null if either dataset has no finite values.
    """
    feature_cols = [finite(col(name).cast("double")).alias(name) for name in features]
    tagged_dfs = (
        df.select(lit(is_new).alias("_new"), *feature_cols)
        for df, is_new in [(train_df, False), (new_df, True)]
    )
    value_counts = materialize_to_parquet(
        union_by_name(tagged_dfs)
        .unpivot("_new", None, "feature", "value")
        .groupBy("feature", "value")
        .agg(count_if(~col("_new")).alias("train"), count_if("_new").alias("new"))
    )
    has_value = col("value").isNotNull()

    def count_values(dataset: str) -> Column:
        return total(when(has_value, col(dataset)))

    feature_names = create_local_df(
        train_df.sparkSession, zip(features), "feature string"
    )
    totals = materialize(
        value_counts.unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                count_values(dataset).alias(f"{dataset}_values")
                for dataset in ("train", "new")
            ),
            total(when(~has_value, col("new"))).alias("new_missing"),
            try_divide(F.sum(col("value") * col("train")), count_values("train")).alias(
                "train_mean"
            ),
            try_divide(F.sum(col("value") * col("new")), count_values("new")).alias(
                "new_mean"
            ),
        )
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # The totals have one row per feature, so they are small enough to broadcast.
    counts_with_totals = value_counts.filter(has_value).join(
        broadcast(totals), "feature"
    )
    increment = multiply_exact("train", "new_values") - multiply_exact(
        "new", "train_values"
    )
    cdf_gaps = with_running_total(
        counts_with_totals, ["feature"], ["value"], increment, "gap"
    )
    max_gaps = cdf_gaps.groupBy("feature").agg(
        F.max(F.abs("gap")).cast("double").alias("gap")
    )
    ks_distance = try_divide(
        "gap", multiply_exact("train_values", "new_values").cast("double")
    )
    return totals.join(max_gaps, "feature", "left").select(
        *totals.columns, ks_distance.alias("ks_distance")
    )
