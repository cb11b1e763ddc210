"""Remediation options for rejected records: normalising their values or adjusting a validation threshold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    EVENT_ID,
    KAFKA_POSITION_COLUMNS,
    Rules,
    claim_rules,
)
from claimgate.functions.columns import all_of
from claimgate.operators.validation import (
    is_rejected,
    filter_valid_records,
    with_errors,
)
from claimgate.sources.extract import AS_OF, Extract

AMOUNT_LIMITS = (10_000, 100_000, 1_000_000, 10_000_000)
SKEW_LIMITS = (0, 60, 300, 3_600, 86_400)

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def propose_fixes(records: DataFrame, rules: Rules) -> DataFrame:
    """Return rejected records, one per Kafka position, that pass once their status and diagnosis code are normalised.

    Normalisation trims whitespace, uppercases ASCII letters, converts full-width digits to ASCII, replaces spaces with
    underscores and restores the dot in a diagnosis code. It never imputes a missing value or guesses a different one.
    """

    def clean_text(name: str) -> Column:
        stripped = F.btrim(name, F.lit(" \t\r\n"))
        return F.translate(
            stripped,
            f"{ascii_lowercase}{_FULL_WIDTH_DIGITS} ",
            f"{ascii_uppercase}{digits}_",
        )

    normalised = (
        with_errors(records, rules)
        .filter(is_rejected())
        .withColumns(
            {
                "sent_status": F.col("claim_status"),
                "sent_code": F.col("diagnosis_code"),
                "claim_status": clean_text("claim_status"),
                "diagnosis_code": F.regexp_replace(
                    clean_text("diagnosis_code"),
                    r"\A([A-Z][0-9]{2})([0-9A-Z])",
                    "$1.$2",
                ),
            }
        )
    )
    columns = (
        *KAFKA_POSITION_COLUMNS,
        EVENT_ID,
        "errors",
        "sent_status",
        "claim_status",
        "sent_code",
        "diagnosis_code",
    )
    return filter_valid_records(normalised, rules).select(*columns).distinct()


def repairable_records(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return records rejected only for the formatting of their status or diagnosis code, with the corrected values."""
    return propose_fixes(Extract(spark, data_dir).intake, claim_rules(clock))


def simulate_limits(
    records: DataFrame, clock: datetime, amounts: Sequence[int], skews: Sequence[int]
) -> DataFrame:
    """Vary one limit at a time, and count the records that would be accepted, newly accepted and newly rejected."""
    scenarios = [("max_amount", limit) for limit in amounts] + [
        ("max_skew_seconds", limit) for limit in skews
    ]

    def is_valid(**limits: int) -> Column:
        return all_of(claim_rules(clock, **limits).values()).eqNullSafe(True)

    def summarise_scenario(index: int, setting: str, limit: int) -> Column:
        passes_baseline = F.col("passes")
        passes_scenario = F.col("would_pass")[index]
        return F.struct(
            F.lit(setting).alias("setting"),
            F.lit(limit).cast("bigint").alias("limit_value"),
            F.count_if(passes_scenario).alias("accepted"),
            F.count_if(passes_scenario & ~passes_baseline).alias("newly_accepted"),
            F.count_if(passes_baseline & ~passes_scenario).alias("newly_rejected"),
        )

    would_pass = F.array(
        *(is_valid(**{setting: limit}) for setting, limit in scenarios)
    )
    evaluated = records.select(
        *KAFKA_POSITION_COLUMNS,
        is_valid().alias("passes"),
        would_pass.alias("would_pass"),
    ).distinct()
    summaries = F.array(
        *(
            summarise_scenario(index, *scenario)
            for index, scenario in enumerate(scenarios)
        )
    )
    return evaluated.agg(summaries.alias("rows")).select(F.inline("rows"))


def rule_limit_impact(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    amounts: Sequence[int] = AMOUNT_LIMITS,
    skews: Sequence[int] = SKEW_LIMITS,
) -> DataFrame:
    """Report how many intake records would be accepted or rejected under alternative amount or clock skew limits."""
    return simulate_limits(Extract(spark, data_dir).intake, clock, amounts, skews)
