"""Model of the probability that a newly submitted claim is denied."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import DECISION_STATUSES, DENIED, EVENT_ORDER, SUBMITTED
from claimgate.functions.times import to_timestamp_column
from claimgate.plans.claims.events import clean_events, has_status
from claimgate.plans.models.features import (
    CATEGORICAL_FEATURES,
    CUTOFF,
    PRIOR_CLAIMS,
    SOURCE_COLUMNS,
    add_effect,
    with_features,
)
from claimgate.scratch import materialize, materialize_with_metrics
from claimgate.sources.extract import Extract

# The L2 penalty is equivalent to a normal prior with this standard deviation on each effect, in log odds.
_PRIOR_STDDEV = 0.35
_SCORE_BINS = 10_000
_NUMERIC_FEATURES = ["log_amount", "log_delay", "price_level"]

log = logging.getLogger(__name__)


def predict_denials(stored: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Predict `denial_probability` for each claim submitted at or after `cutoff`, with its `denied` label if known.

    Trains on claims both submitted and decided before the cutoff: first a logistic regression on amount, billing
    delay and provider price level, then one Newton step per diagnosis and provider effect. In small samples, amounts
    are more informative than decisions, so price level lets low-volume providers borrow strength from similar ones.
    """
    submission = F.min(
        F.when(has_status(SUBMITTED), F.struct(*EVENT_ORDER, *SOURCE_COLUMNS))
    )
    decision = F.min(
        F.when(has_status(*DECISION_STATUSES), F.struct(*EVENT_ORDER, "claim_status"))
    )
    claims = (
        clean_events(stored, "claim_id", "event_ts", "claim_status", *SOURCE_COLUMNS)
        .groupBy("claim_id")
        .agg(
            *(submission[name].alias(name) for name in ("event_ts", *SOURCE_COLUMNS)),
            decision["event_ts"].alias("decided_at"),
            (decision["claim_status"] == DENIED).cast("int").alias("denied"),
        )
    )
    is_training = (F.col("event_ts") < to_timestamp_column(cutoff)) & (
        F.col("decided_at") < to_timestamp_column(cutoff)
    )
    claims, train_stats = materialize_with_metrics(
        with_features(claims),
        claims=F.count_if(is_training),
        denied=F.count_if(is_training & (F.col("denied") == 1)),
        mean=F.avg(F.when(is_training, F.col("log_amount"))),
    )
    is_holdout = F.col("event_ts") >= to_timestamp_column(cutoff)
    if 0 < train_stats["denied"] < train_stats["claims"]:
        claims = claims.withColumn("price_level", F.lit(0.0))
        amount_residual = F.col("log_amount") - train_stats["mean"]
        claims = add_effect(
            claims,
            "price_level",
            "provider_id",
            is_training,
            amount_residual,
            F.lit(1),
            PRIOR_CLAIMS,
        )
        claims = claims.withColumn(
            "log_odds", _fit_log_odds(claims.filter(is_training), train_stats["claims"])
        )
        probability = 1 / (1 + F.exp(-F.col("log_odds")))
        residual = F.col("denied") - probability
        variance = probability * (1 - probability)
        for key in CATEGORICAL_FEATURES:
            claims = add_effect(
                claims,
                "log_odds",
                key,
                is_training,
                residual,
                variance,
                _PRIOR_STDDEV**-2,
            )
    else:
        # A classifier needs both classes in the training data, so fall back to the smoothed base rate.
        probability = F.lit((train_stats["denied"] + 1) / (train_stats["claims"] + 2))
    return claims.filter(is_holdout).select(
        "claim_id", "provider_id", probability.alias("denial_probability"), "denied"
    )


def _fit_log_odds(training: DataFrame, row_count: int) -> Column:
    penalty = 1 / (_PRIOR_STDDEV**2 * row_count)
    estimator = LogisticRegression(
        labelCol="denied", regParam=penalty, standardization=False, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        VectorAssembler(inputCols=_NUMERIC_FEATURES, outputCol="features").transform(
            training
        )
    )
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(
            _NUMERIC_FEATURES, model.coefficients.toArray(), strict=True
        )
    )
    return sum(terms, F.lit(model.intercept))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the count, denial rate, mean predicted probability and ROC AUC of the decided claims.

    Probabilities are grouped into narrow bins, so the ranking window processes a bounded number of rows.
    """
    bins = (
        predictions.filter(F.isnotnull("denied"))
        .groupBy(F.floor(F.col("denial_probability") * _SCORE_BINS).alias("step"))
        .agg(
            F.count("*").alias("claims"),
            F.sum("denied").alias("denied"),
            F.sum("denial_probability").alias("expected"),
        )
    )
    denied = F.col("denied")
    approved = F.col("claims") - F.col("denied")
    approved_below = F.sum(approved).over(Window.orderBy("step")) - approved / 2
    return bins.withColumn("outranked", approved_below).agg(
        F.sum("claims").alias("decided_claims"),
        (F.sum(denied) / F.sum("claims")).alias("denial_rate"),
        (F.sum("expected") / F.sum("claims")).alias("mean_probability"),
        F.try_divide(
            F.sum(denied * F.col("outranked")), F.sum(denied * 1.0) * F.sum(approved)
        ).alias("roc_area"),
    )


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the denial probability of each claim submitted at or after the cutoff, and log the holdout metrics."""
    predictions = materialize(predict_denials(Extract(spark, data_dir).stored, cutoff))
    log.info(
        "denial risk on later claims: %s",
        evaluate_predictions(predictions).first().asDict(),
    )
    return predictions.drop("denied")
