"""Cluster providers into peer groups."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import DENIED
from claimgate.operators.quantiles import median, rank_values, value_count
from claimgate.plans.claims.events import clean_events, has_status
from claimgate.plans.models.features import billing_delay_days
from claimgate.scratch import materialize_with_metrics
from claimgate.session import run_in_parallel
from claimgate.sources.extract import Extract

SEGMENT_FEATURES = ("mean_log_amount", "denied_share", "median_lag_days")

# A standard deviation this small is floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_provider_features(stored: DataFrame, min_events: int = 20) -> DataFrame:
    """Compute mean log amount, denial rate and exact median billing delay for providers with at least `min_events`."""
    events = clean_events(
        stored,
        "provider_id",
        "claim_status",
        "claim_amount",
        "service_date",
        "event_ts",
    )
    ranked = rank_values(
        events.withColumn("lag", billing_delay_days()),
        ["provider_id"],
        "lag",
        log_amount=F.sum(F.ln("claim_amount")),
        denied=F.count_if(has_status(DENIED)),
    )
    providers = ranked.groupBy("provider_id").agg(
        value_count().alias("events"),
        (F.sum("log_amount") / value_count()).alias("mean_log_amount"),
        (F.sum("denied") / value_count()).alias("denied_share"),
        median("lag").alias("median_lag_days"),
    )
    return providers.filter(F.col("events") >= min_events).drop("events")


def segment_providers(
    providers: DataFrame, num_segments: int = 4, num_runs: int = 6
) -> DataFrame:
    """Add a `segment` column by running k-means on the standardised `SEGMENT_FEATURES`.

    One run can converge to a poor local optimum, so several seeds run in parallel and the lowest-cost model is kept.
    """
    providers, stddevs = materialize_with_metrics(
        providers, **{name: F.stddev_pop(name) for name in SEGMENT_FEATURES}
    )
    # Distances don't depend on the mean, so the features only need scaling, not centring.
    scaled = [
        F.col(name) / stddevs[name]
        for name in SEGMENT_FEATURES
        if (stddevs[name] or 0) > _MIN_STDDEV
    ]
    if not scaled:
        return providers.withColumn("segment", F.lit(0))
    points = providers.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = (
        KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=0.01)
        for seed in range(num_runs)
    )
    models = run_in_parallel(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into four peer segments by price level, denial rate and billing delay."""
    return segment_providers(build_provider_features(Extract(spark, data_dir).stored))
