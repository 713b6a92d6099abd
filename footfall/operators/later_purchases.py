"""Purchase propensity model with features and labels derived from the clickstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from footfall.domain import PURCHASE, SEED
from footfall.functions.times import utc_time
from footfall.operators.features import Examples
from footfall.operators.logistic import LogisticModel
from footfall.operators.sessions import user_activity
from footfall.operators.splits import TRAIN, subset, train_test_split
from footfall.runtime.workspace import materialize_to_parquet

FEATURE_COLUMNS = ("visits", "seconds_on_site", "purchases")


def predict_future_purchases(
    events_df: DataFrame, cutoff: str, test_fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Predict whether each user purchases at or after ``cutoff`` from their earlier activity.

    Returns one row per user with prior activity: the features, ``label``, ``subset`` and
    ``probability``. The model uses ``ln(1 + x)`` of each feature to dampen shared-account outliers.
    """
    is_before_cutoff = col("ts") < utc_time(cutoff)
    future_purchases_df = events_df.filter(
        ~is_before_cutoff & (col("event") == PURCHASE)
    )
    buyers_df = future_purchases_df.select("user_id", lit(1).alias("label")).distinct()
    history_df = user_activity(events_df.filter(is_before_cutoff)).select(
        "user_id", *FEATURE_COLUMNS
    )
    users_df = materialize_to_parquet(
        history_df.join(buyers_df, "user_id", "left").fillna(0, ["label"])
    )

    features = {f"log_{name}": log1p(name) for name in FEATURE_COLUMNS}
    split_df = train_test_split(users_df, "user_id", test_fraction, seed).withColumns(
        features
    )
    model = LogisticModel.fit(
        Examples(subset(split_df, TRAIN), "user_id", "label", tuple(features))
    )
    return model.predict(split_df).select(
        "user_id", *FEATURE_COLUMNS, "label", "subset", "probability"
    )
