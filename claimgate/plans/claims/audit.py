"""Claim audit reports: stratified sampling and event sequence consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    APPROVED,
    DECISION_STATUSES,
    EVENT_ID,
    SUBMITTED,
    Rules,
)
from claimgate.functions.columns import uniform
from claimgate.functions.times import utc_date
from claimgate.operators.summaries import top_per_group
from claimgate.operators.validation import failed_rule_codes, is_rejected
from claimgate.plans.claims.events import clean_events, diagnosis_letter, has_status
from claimgate.sources.extract import Extract

STRATUM_COLUMNS = ("claim_status", "diagnosis_letter")


def sample_decisions(
    stored_events: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample decisions uniformly within each stratum. `weight` is the number of events a sampled row represents.

    Events are ordered by a hash of the seed and event id, so the sample is independent of the table's physical layout.
    """
    decisions = (
        clean_events(stored_events, "claim_status", "diagnosis_code", "claim_amount")
        .filter(has_status(*DECISION_STATUSES))
        .select(
            "claim_status",
            diagnosis_letter().alias("diagnosis_letter"),
            EVENT_ID,
            "claim_amount",
        )
    )
    random_order = [uniform(seed, EVENT_ID), EVENT_ID]
    sample = top_per_group(
        decisions, STRATUM_COLUMNS, random_order, per_stratum, stratum_size=F.count("*")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample.select(
        *STRATUM_COLUMNS,
        F.col("place").alias("draw_no"),
        EVENT_ID,
        "claim_amount",
        "stratum_size",
        weight.alias("weight"),
    )


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified random sample of decisions, with weights for estimating totals."""
    return sample_decisions(Extract(spark, data_dir).stored, per_stratum, seed)


def sequence_rules() -> Rules:
    """Return aggregate rules over all events of a claim. A comparison passes if the events it needs are missing."""

    def value_if_status(statuses: tuple[str, ...], column_name: str) -> Column:
        return F.when(has_status(*statuses), F.col(column_name))

    def is_not_true(violation: Column) -> Column:
        return ~violation.eqNullSafe(True)

    def has_multiple_values(column_name: str) -> Column:
        return F.min(column_name) != F.max(column_name)

    submitted_at = F.min(value_if_status((SUBMITTED,), "event_ts"))
    decided_at = F.min(value_if_status(DECISION_STATUSES, "event_ts"))
    max_billed = F.max(value_if_status((SUBMITTED,), "claim_amount"))
    max_approved = F.max(value_if_status((APPROVED,), "claim_amount"))
    return {
        "never_submitted": submitted_at.isNotNull(),
        "decided_before_submission": is_not_true(decided_at < submitted_at),
        "submitted_before_service": is_not_true(
            utc_date(submitted_at) < F.min("service_date")
        ),
        "approved_above_billed": is_not_true(max_approved > max_billed),
        "provider_changed": is_not_true(has_multiple_values("provider_id")),
        "service_changed": is_not_true(
            has_multiple_values("service_date") | has_multiple_values("diagnosis_code")
        ),
    }


def check_sequences(stored_events: DataFrame) -> DataFrame:
    """Return claims that fail any of the `sequence_rules`, with the failed rule codes in `errors`."""
    columns = (
        "claim_id",
        "provider_id",
        "claim_status",
        "claim_amount",
        "diagnosis_code",
        "service_date",
        "event_ts",
    )
    claims = clean_events(stored_events, *columns).groupBy("claim_id")
    return claims.agg(
        F.count("*").alias("events"),
        failed_rule_codes(sequence_rules()).alias("errors"),
    ).filter(is_rejected())


def claim_sequence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with individually valid but inconsistent events, which row-level validation can't detect."""
    return check_sequences(Extract(spark, data_dir).stored)
