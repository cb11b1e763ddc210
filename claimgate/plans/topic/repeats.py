"""Duplicate and late event analysis over accepted messages, used to size the deduplication horizon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import ARRIVAL_ORDER, EVENT_ID, KAFKA_POSITION_COLUMNS
from claimgate.functions.columns import bucketize
from claimgate.functions.times import utc_date, whole_seconds_between
from claimgate.operators.dedupe import first_per_key
from claimgate.operators.groups import GroupedWindow, running_max
from claimgate.operators.summaries import share_of
from claimgate.plans.gate.checks import accepted_messages
from claimgate.scratch import materialize_with_count
from claimgate.sources.extract import AS_OF, Extract

# Exclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {
    "early": 0,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "three_days": 259200,
}


def find_conflicts(accepted: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find event ids whose duplicates differ in any of `fields`, with the Kafka position of the retained record."""

    def name_if_conflicting(name: str) -> Column:
        return F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )

    variants = accepted.groupBy(EVENT_ID, *fields).agg(
        F.count("*").alias("copies"), F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
    )
    return (
        variants.groupBy(EVENT_ID)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.concat_ws(",", *map(name_if_conflicting, fields)).alias(
                "differing_fields"
            ),
            *(F.min("arrival")[name].alias(name) for name in KAFKA_POSITION_COLUMNS),
        )
        .filter(F.col("variants") > 1)
    )


def conflicting_duplicates(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report events resent with different content, which an insert-only table silently drops."""
    extract = Extract(spark, data_dir)
    fields = [
        name for name in extract.registry.latest().field_names if name != EVENT_ID
    ]
    return find_conflicts(accepted_messages(extract, clock), fields)


def measure_out_of_order_events(accepted: DataFrame) -> DataFrame:
    """Count events per delay band, and how many of them arrived after a newer event for the same claim."""
    messages = accepted.select(EVENT_ID, "claim_id", "event_ts", *ARRIVAL_ORDER)
    events, count = materialize_with_count(
        first_per_key(messages, [EVENT_ID], ARRIVAL_ORDER).drop(EVENT_ID)
    )
    claim_window = GroupedWindow.by_sample(
        events, ["claim_id"], ARRIVAL_ORDER, count=count
    )
    return (
        claim_window.with_columns(newest=running_max("event_ts"))
        .rows.groupBy(
            bucketize(
                whole_seconds_between("event_ts", "kafka_ts"), DELAY_BANDS, "older"
            ).alias("delay_band")
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("newest") > F.col("event_ts")).alias("overtaken"),
        )
        .withColumn("share", share_of("events"))
    )


def event_disorder(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report late and out-of-order event arrivals on the topic."""
    return measure_out_of_order_events(
        accepted_messages(Extract(spark, data_dir), clock)
    )


def evaluate_dedup_horizons(accepted: DataFrame) -> DataFrame:
    """Count duplicates by the shortest horizon that would detect them on arrival, and how many each horizon misses."""
    # Pre-aggregate by arrival day so each window partition has at most one row per day of retention.
    daily_counts = accepted.groupBy(
        EVENT_ID, utc_date("kafka_ts").alias("arrival_day")
    ).agg(
        F.count("*").alias("copies"),
        F.min_by(utc_date("event_ts"), F.struct(*ARRIVAL_ORDER)).alias("event_day"),
    )
    event_window = Window.partitionBy(EVENT_ID).orderBy("arrival_day")
    duplicates = daily_counts.select(
        F.greatest(
            F.lit(0), F.datediff("arrival_day", F.first("event_day").over(event_window))
        ).alias("horizon_days"),
        (F.col("copies") - (F.row_number().over(event_window) == 1).cast("int")).alias(
            "repeats"
        ),
    )
    horizons = (
        duplicates.filter(F.col("repeats") > 0)
        .groupBy("horizon_days")
        .agg(F.sum("repeats").alias("repeats"))
    )
    detected, total = (
        F.sum("repeats").over(spec)
        for spec in (Window.orderBy("horizon_days"), Window.partitionBy())
    )
    return horizons.withColumns(
        {"missed": total - detected, "caught_share": detected / total}
    )


def horizon_sizing(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report the deduplication lookback, in days, needed to detect a given share of duplicate events."""
    return evaluate_dedup_horizons(accepted_messages(Extract(spark, data_dir), clock))
