"""Cluster organisations by size, growth and account churn."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log1p

from stowline.models.accounts import ADDED, REMOVED
from stowline.scratch import checkpointed
from stowline.session import run_concurrently

FEATURES = ("log_events", "log_accounts", "added_share", "removed_share")
# k-means converges to a local optimum, so fit it with several seeds and keep the lowest-cost model.
_KMEANS_RUNS = 3


def build_organization_features(events: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` for each organisation."""
    event_count = count("*")
    return (
        events.where(col("organization_name").isNotNull())
        .groupBy("organization_name")
        .agg(
            log1p(event_count).alias("log_events"),
            log1p(count_distinct("id")).alias("log_accounts"),
            (count_if(col("event_type") == ADDED) / event_count).alias("added_share"),
            (count_if(col("event_type") == REMOVED) / event_count).alias(
                "removed_share"
            ),
        )
    )


def segment_organizations(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each organisation's features and its ``segment``, assigned by k-means on the standardised features."""
    organizations = checkpointed(build_organization_features(events))
    if len(organizations.select(*FEATURES).distinct().take(2)) < 2:
        return organizations.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        organizations
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    # Most small organisations have identical features, so train on distinct points weighted by their counts.
    points = checkpointed(scaler.transform(vectors.groupBy("raw").count()))
    estimators = (
        KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=15,
            tol=0.01,
            seed=seed,
        )
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        events.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaler.transform(vectors)).select(
        *organizations.columns, "segment"
    )
