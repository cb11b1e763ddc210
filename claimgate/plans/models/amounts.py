"""Model of expected claim amounts."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions.times import to_timestamp_column
from claimgate.plans.claims.events import submissions
from claimgate.plans.models.features import (
    CATEGORICAL_FEATURES,
    CUTOFF,
    PRIOR_CLAIMS,
    SOURCE_COLUMNS,
    add_effect,
    with_features,
)
from claimgate.scratch import materialize_with_metrics
from claimgate.sources.extract import Extract

log = logging.getLogger(__name__)


def predict_amounts(stored: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return the `expected_amount` and `excess_ratio` (actual / expected) of each submission at or after `cutoff`.

    Price effects are multiplicative, so the log amount is modelled as a sum of diagnosis letter, diagnosis code and
    provider effects. Each is fitted to the residuals of the previous ones, using submissions before the cutoff.
    """
    is_training = F.col("event_ts") < to_timestamp_column(cutoff)
    claims, train_stats = materialize_with_metrics(
        with_features(submissions(stored, *SOURCE_COLUMNS)),
        mean=F.avg(F.when(is_training, F.col("log_amount"))),
    )
    claims = claims.withColumn("score", F.lit(train_stats["mean"] or 0.0))
    for key in CATEGORICAL_FEATURES:
        claims = add_effect(
            claims,
            "score",
            key,
            is_training,
            F.col("log_amount") - F.col("score"),
            F.lit(1),
            PRIOR_CLAIMS,
        )
    holdout = claims.filter(~is_training)
    expected = F.exp("score")
    excess = F.col("claim_amount") / expected
    return holdout.select(
        "claim_id",
        "claim_amount",
        expected.alias("expected_amount"),
        excess.alias("excess_ratio"),
    )


def claim_amount_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare actual and expected amounts for submissions at or after the cutoff, and log the holdout error."""
    predictions, metrics = materialize_with_metrics(
        predict_amounts(Extract(spark, data_dir).stored, cutoff),
        submissions=F.count("*"),
        rms_log_error=F.sqrt(F.avg(F.ln("excess_ratio") ** 2)),
    )
    log.info("expected amounts on later submissions: %s", metrics)
    return predictions
