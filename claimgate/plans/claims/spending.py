"""Spending and billing reports by diagnosis, provider and member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import SUBMITTED
from claimgate.functions.times import hours_between
from claimgate.operators.groups import GroupedWindow, group_min
from claimgate.operators.summaries import top_per_group
from claimgate.plans.claims.events import (
    approved_claims,
    clean_events,
    diagnosis_letter,
    has_status,
    submissions,
)
from claimgate.sources.extract import Extract

SERVICE_KEY = ("member_id", "provider_id", "service_date", "diagnosis_code")
"""Composite key of a service: claims that match on these columns bill the same service."""

PRICE_PERCENTILES = (25, 50, 75, 99)


def roll_up_approved(stored_events: DataFrame) -> DataFrame:
    """Roll up approved claims by service month, diagnosis letter and code. `detail` counts a row's grouping columns."""
    dimensions = {
        "service_month": F.trunc("service_date", "month"),
        "diagnosis_letter": diagnosis_letter(),
    }
    totals = (
        approved_claims(stored_events, "member_id", "service_date", "diagnosis_code")
        .withColumns(dimensions)
        .rollup(*dimensions, "diagnosis_code")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("detail"),
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            F.sum("claim_amount").alias("approved_amount"),
        )
    )
    return totals.select(
        "detail", *dimensions, "diagnosis_code", "claims", "members", "approved_amount"
    )


def approved_amount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approved amounts by service month and diagnosis, with subtotals, counting each claim once."""
    return roll_up_approved(Extract(spark, data_dir).stored)


def rank_providers(stored_events: DataFrame, top: int = 5) -> DataFrame:
    """Return the top providers per diagnosis code by approved claim count, with their share of its approved amount."""
    provider_totals = (
        approved_claims(stored_events, "diagnosis_code", "provider_id")
        .groupBy("diagnosis_code", "provider_id")
        .agg(
            F.count("*").alias("claims"), F.sum("claim_amount").alias("approved_amount")
        )
    )
    top_providers = top_per_group(
        provider_totals,
        ["diagnosis_code"],
        [F.desc("claims"), "provider_id"],
        top,
        code_amount=F.sum("approved_amount"),
    )
    return top_providers.select(
        "diagnosis_code",
        F.col("place").alias("provider_rank"),
        "provider_id",
        "claims",
        "approved_amount",
        (F.col("approved_amount") / F.col("code_amount")).alias("amount_share"),
    )


def top_providers_by_diagnosis(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Report the providers with the most approved claims for each diagnosis code."""
    return rank_providers(Extract(spark, data_dir).stored, top)


def track_member_spending(stored_events: DataFrame) -> DataFrame:
    """Compute daily, rolling 30-day and year-to-date approved amounts per member and service date."""
    # Pre-aggregate by day so even a skewed key, such as a catch-all account, adds only one row per day to the windows.
    daily_totals = (
        approved_claims(stored_events, "member_id", "service_date")
        .groupBy("member_id", "service_date")
        .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("day_amount"))
    )
    rolling_30d_window = (
        Window.partitionBy("member_id")
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(-29, 0)
    )
    ytd_window = Window.partitionBy("member_id", F.year("service_date")).orderBy(
        "service_date"
    )
    return daily_totals.select(
        "member_id",
        "service_date",
        "day_amount",
        F.sum("claims").over(rolling_30d_window).alias("claims_30d"),
        F.sum("day_amount").over(rolling_30d_window).alias("amount_30d"),
        F.sum("day_amount").over(ytd_window).alias("year_to_date"),
    )


def member_rolling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each member's rolling 30-day and year-to-date approved amounts by service date."""
    return track_member_spending(Extract(spark, data_dir).stored)


def find_duplicate_billing(stored_events: DataFrame) -> DataFrame:
    """Return claims for an already billed service, comparing each only with the first claim for that service."""
    claims = submissions(stored_events, *SERVICE_KEY, "claim_amount")
    window = GroupedWindow.by_sample(
        claims, SERVICE_KEY, ["event_ts", "claim_id"], like=stored_events
    )
    with_original = window.with_columns(
        original=group_min(F.struct("event_ts", "claim_id", "claim_amount"))
    ).rows
    original = F.col("original")
    return with_original.filter(F.col("claim_id") != original["claim_id"]).select(
        "claim_id",
        original["claim_id"].alias("original_claim_id"),
        "claim_amount",
        (F.col("claim_amount") == original["claim_amount"]).alias("same_amount"),
        hours_between(original["event_ts"], "event_ts").alias("hours_after"),
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims that rebill a service under a new claim id, which deduplication by event id can't detect."""
    return find_duplicate_billing(Extract(spark, data_dir).stored)


def estimate_price_ranges(stored_events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of submitted amounts per diagnosis code, with relative rank error at most 1 / `accuracy`."""
    events = clean_events(
        stored_events, "claim_status", "diagnosis_code", "claim_amount"
    ).filter(has_status(SUBMITTED))
    estimates = F.percentile_approx(
        "claim_amount", [percentile / 100 for percentile in PRICE_PERCENTILES], accuracy
    )
    return events.groupBy("diagnosis_code").agg(
        F.count("*").alias("events"),
        F.min("claim_amount").alias("min_amount"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(PRICE_PERCENTILES)
        ),
        F.max("claim_amount").alias("max_amount"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of billed amounts for each diagnosis code, as a price benchmark."""
    return estimate_price_ranges(Extract(spark, data_dir).stored)
