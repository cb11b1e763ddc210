"""Feature engineering for claim submissions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions.times import utc_date
from claimgate.operators.joins import lookup_join
from claimgate.plans.claims.events import diagnosis_letter
from claimgate.scratch import materialize

CUTOFF = datetime(2026, 2, 23, tzinfo=UTC)
"""Default train/holdout split: models are trained on events before this time and evaluated on the rest."""

SOURCE_COLUMNS = ("provider_id", "diagnosis_code", "service_date", "claim_amount")
CATEGORICAL_FEATURES = ("diagnosis_letter", "diagnosis_code", "provider_id")

PRIOR_CLAIMS = 3
"""Pseudo-count that shrinks each price effect towards zero, as if this many zero-residual claims were also observed."""


def billing_delay_days() -> Column:
    """Return the number of days from the service date to the UTC date of the event."""
    return F.datediff(utc_date("event_ts"), "service_date")


def with_features(submissions: DataFrame) -> DataFrame:
    """Add `diagnosis_letter`, `log_amount` and `log_delay` (negative for a claim billed before its service date)."""
    delay = billing_delay_days()
    log_delay = F.signum(delay) * F.log1p(F.abs(delay))
    return submissions.withColumns(
        {
            "diagnosis_letter": diagnosis_letter(),
            "log_amount": F.ln("claim_amount"),
            "log_delay": log_delay,
        }
    )


def add_effect(
    claims: DataFrame,
    score_col: str,
    key: str,
    is_training: Column,
    residual: Column,
    weight: Column,
    prior: float,
) -> DataFrame:
    """Add a shrunken per-key effect to `score_col`: sum(residual) / (sum(weight) + prior) over the training rows.

    Each provider or code gets its own effect, regardless of cardinality. Keys unseen in training get an effect of zero.
    """
    effect = F.sum(residual) / (F.sum(weight) + prior)
    joined = lookup_join(
        claims,
        claims.filter(is_training).groupBy(key).agg(effect.alias("effect")),
        [key],
        ["claim_id"],
    )
    return materialize(
        joined.withColumn(
            score_col, F.col(score_col) + F.nvl("effect", F.lit(0.0))
        ).drop("effect")
    )
