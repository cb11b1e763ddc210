"""Reports on the claim lifecycle, from submission to decision."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import (
    APPROVED,
    DECISION_STATUSES,
    DENIED,
    EVENT_ORDER,
    PENDING_REVIEW,
    SUBMITTED,
)
from claimgate.functions.columns import bucketize
from claimgate.functions.times import (
    hours_between,
    to_timestamp_column,
    week_start,
    utc_date,
    utc_today,
)
from claimgate.operators.dedupe import first_per_key, last_per_key
from claimgate.operators.groups import following, group_min, previous, running_sum
from claimgate.operators.quantiles import median, rank_values, value_count
from claimgate.operators.summaries import share_of
from claimgate.plans.claims.events import claim_timelines, clean_events, has_status
from claimgate.scratch import scratch
from claimgate.sources.extract import AS_OF, Extract
from claimgate.storage import save_table

# Maps each age band to its exclusive upper bound in days.
AGE_BANDS = {"0-7": 8, "8-14": 15, "15-30": 31}


def build_status_periods(stored_events: DataFrame) -> DataFrame:
    """Collapse each claim's consecutive events with the same status into validity periods (SCD Type 2).

    `valid_to` is exclusive, and null for the current period.
    """
    change_flag = (~F.col("claim_status").eqNullSafe(F.col("status_before"))).cast(
        "int"
    )
    events = (
        claim_timelines(stored_events, "claim_amount")
        .with_columns(
            status_before=previous("claim_status"), next_ts=following("event_ts")
        )
        .with_columns(period_no=running_sum(change_flag))
        .rows
    )
    last_event = F.max_by(F.struct("next_ts", "claim_amount"), F.struct(*EVENT_ORDER))
    periods = events.groupBy("claim_id", "period_no", "claim_status").agg(
        F.min("event_ts").alias("valid_from"),
        last_event["next_ts"].alias("valid_to"),
        F.count("*").alias("events"),
        last_event["claim_amount"].alias("claim_amount"),
    )
    return periods.withColumn("period_no", F.col("period_no").cast("int"))


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each claim's status validity periods to support point-in-time lookups."""
    return save_table(
        build_status_periods(Extract(spark, data_dir).stored),
        scratch(spark, "status-history"),
    )


def count_transitions(stored_events: DataFrame) -> DataFrame:
    """Count status transitions, with their share and mean duration. A claim's first event transitions from 'START'."""
    events = (
        claim_timelines(stored_events)
        .with_columns(before=previous("claim_status"), since=previous("event_ts"))
        .rows
    )
    return (
        events.groupBy(
            F.nvl("before", F.lit("START")).alias("from_status"),
            F.col("claim_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours_between("since", "event_ts")).alias("mean_hours"),
        )
        .withColumn("share", share_of("transitions", "from_status"))
        .select("from_status", "to_status", "transitions", "share", "mean_hours")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean duration of each claim status transition."""
    return count_transitions(Extract(spark, data_dir).stored)


def report_decisions(stored_events: DataFrame) -> DataFrame:
    """Aggregate claims, first-decision outcomes and exact median time to decision per submitting provider."""
    is_submitted = has_status(SUBMITTED)
    timelines = claim_timelines(
        stored_events, "provider_id", "claim_amount"
    ).with_columns(submitted_at=group_min(F.when(is_submitted, F.col("event_ts"))))
    event = F.struct(*EVENT_ORDER, "claim_status")
    submission = F.min(
        F.when(is_submitted, F.struct(*EVENT_ORDER, "provider_id", "claim_amount"))
    )
    first_decision = F.min(
        F.when(
            has_status(*DECISION_STATUSES)
            & (F.col("event_ts") >= F.col("submitted_at")),
            event,
        )
    )
    claims = (
        timelines.rows.filter(F.isnotnull("submitted_at"))
        .groupBy("claim_id")
        .agg(
            submission["provider_id"].alias("provider_id"),
            submission["claim_amount"].alias("amount"),
            hours_between(submission["event_ts"], first_decision["event_ts"]).alias(
                "hours"
            ),
            (first_decision["claim_status"] == DENIED).alias("is_denied"),
            (F.max(F.when(has_status(APPROVED), event)) > first_decision).alias(
                "approved_later"
            ),
        )
    )
    ranked_durations = rank_values(
        claims,
        ["provider_id"],
        "hours",
        claims=F.count("*"),
        amount=F.sum("amount"),
        denied=F.count_if("is_denied"),
        overturned=F.count_if(F.col("is_denied") & F.col("approved_later")),
    )
    return ranked_durations.groupBy("provider_id").agg(
        F.sum("claims").alias("claims"),
        F.sum("amount").alias("submitted_amount"),
        value_count().alias("decided"),
        F.sum("denied").alias("denied"),
        F.try_divide(F.sum("denied"), value_count()).alias("denial_rate"),
        F.sum("overturned").alias("overturned"),
        median("hours").alias("median_hours"),
    )


def provider_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's submitted claims, denial rate, overturned denials and median time to decision."""
    return report_decisions(Extract(spark, data_dir).stored)


def age_open_claims(stored_events: DataFrame, report_time: datetime) -> DataFrame:
    """Aggregate claims open as of `report_time` by provider and age band. Age is measured from the first event."""
    events = clean_events(
        stored_events,
        "claim_id",
        "event_ts",
        "claim_status",
        "provider_id",
        "claim_amount",
    )
    events_as_of = events.filter(F.col("event_ts") <= to_timestamp_column(report_time))
    age_days = F.datediff(F.lit(utc_today(report_time)), utc_date(F.min("event_ts")))
    return (
        last_per_key(events_as_of, ["claim_id"], EVENT_ORDER, age=age_days)
        .filter(has_status(SUBMITTED, PENDING_REVIEW))
        .groupBy(
            "provider_id", bucketize(F.col("age"), AGE_BANDS, "31+").alias("age_band")
        )
        .agg(
            F.count("*").alias("open_claims"),
            F.sum("claim_amount").alias("open_amount"),
            F.max("age").alias("oldest_days"),
        )
    )


def open_claim_aging(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report the backlog of open claims and their total amount by provider and age band."""
    return age_open_claims(Extract(spark, data_dir).stored, clock)


def build_lag_triangle(stored_events: DataFrame) -> DataFrame:
    """Aggregate claims by service week and lag to first ingestion in whole weeks, with cumulative amounts."""
    events = clean_events(
        stored_events,
        "claim_id",
        "event_ts",
        "ingested_at",
        "service_date",
        "claim_amount",
    )
    lag_weeks = F.greatest(
        F.lit(0), F.floor(F.datediff(utc_date("ingested_at"), "service_date") / 7)
    ).cast("int")
    lag_totals = (
        first_per_key(events, ["claim_id"], ["ingested_at", *EVENT_ORDER])
        .groupBy(
            week_start("service_date").alias("service_week"),
            lag_weeks.alias("lag_weeks"),
        )
        .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    )
    window = Window.partitionBy("service_week")
    cumulative = lag_totals.withColumn(
        "cumulative_amount", F.sum("amount").over(window.orderBy("lag_weeks"))
    )
    return cumulative.withColumn(
        "reported_share",
        F.col("cumulative_amount") / F.max("cumulative_amount").over(window),
    )


def reporting_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim development by service week and reporting lag, to estimate the completeness of recent weeks."""
    return build_lag_triangle(Extract(spark, data_dir).stored)
