"""A fixed linear scoring rule for a prospect's purchase probability."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from footfall.functions.numeric import clip, finite

# Rule parameters: the intercept, the offset used to centre age, and the feature weights.
INTERCEPT = 0.2
CENTRE_AGE = 30
WEIGHTS = {"age": 0.01, "income": 0.00002, "clicked_ad": 0.03, "visits": 0.01}

# The default intercept saturates nearly all probabilities at 1. This one centres typical prospects on 0.5.
BALANCED_INTERCEPT = -0.72


def rule_score(intercept: float = INTERCEPT) -> Column:
    """Return the unclipped score, or null if any feature is null or non-finite."""
    features = {name: finite(col(name).cast("double")) for name in WEIGHTS}
    features["age"] -= CENTRE_AGE
    return sum(
        (weight * features[name] for name, weight in WEIGHTS.items()), lit(intercept)
    )


def rule_probability(intercept: float = INTERCEPT) -> Column:
    """Return the score clipped to [0, 1]."""
    return clip(rule_score(intercept), 0.0, 1.0)
