"""Logistic regression on categorical features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stowline.scratch import checkpointed

# L2 regularization strength, measured in training examples. Prevents overfitting to rare feature values.
_PRIOR_WEIGHT = 2.0


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_features: int = 2**14,
) -> Callable[[DataFrame], DataFrame]:
    """Train on a boolean label and return a function that adds ``probability`` to a DataFrame with the same features.

    Each feature value is hashed into one of ``num_features`` buckets; nulls are treated as average. Examples with
    identical features and label are aggregated into one weighted row, so iterations have no per-example cost. If
    the training data has fewer than two classes, the probability is the Laplace-smoothed base rate.
    """
    string_features = {f"_{name}": col(name).cast("string") for name in feature_cols}
    label = col(label_col).cast("double").alias("label")
    weighted_df = checkpointed(
        train_df.withColumns(string_features).groupBy(*string_features, label).count()
    )
    total_count, positive_count = (
        value or 0
        for value in weighted_df.agg(
            F.sum("count"), F.sum(weighted_df["count"] * weighted_df.label)
        ).first()
    )
    if positive_count in (0, total_count):
        return lambda df: df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(string_features), outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_WEIGHT / total_count,
        standardization=False,
        maxIter=30,
    )
    model = estimator.fit(hasher.transform(weighted_df))

    def with_probability(df: DataFrame) -> DataFrame:
        scored_df = model.transform(hasher.transform(df.withColumns(string_features)))
        return scored_df.select(
            *df.columns,
            F.round(vector_to_array(col("probability"))[1], 6).alias("probability"),
        )

    return with_probability
