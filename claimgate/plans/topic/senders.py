"""Producer diagnostics: contract version adoption, clock skew and message keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import MAX_CLOCK_SKEW_SECONDS
from claimgate.functions.columns import has_text
from claimgate.functions.times import latency_seconds
from claimgate.operators.quantiles import median, rank_values, value_count
from claimgate.plans.gate.checks import accepted_messages, decoded_messages
from claimgate.sources.extract import AS_OF, Extract


def track_upgrades(decoded: DataFrame, latest_version: int) -> DataFrame:
    """Count each provider's messages on the latest and older contract versions, and derive its upgrade status.

    `standing` is 'not_started' if no message uses the latest version, 'upgraded' if no older-version message arrived
    at or after the first one that does, and otherwise 'mixed' (e.g. only some of its systems have migrated).
    """
    is_current = F.col("schema_version") == latest_version
    provider_stats = (
        decoded.filter(has_text("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count_if(~is_current).alias("old_messages"),
            F.count_if(is_current).alias("current_messages"),
            F.max(F.when(~is_current, F.col("kafka_ts"))).alias("last_old_at"),
            F.min(F.when(is_current, F.col("kafka_ts"))).alias("first_current_at"),
        )
    )
    upgrade_status = (
        F.when(F.isnull("first_current_at"), "not_started")
        .when(F.col("last_old_at") >= F.col("first_current_at"), "mixed")
        .otherwise("upgraded")
    )
    return provider_stats.withColumn("standing", upgrade_status)


def provider_upgrade_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which providers still use an old contract version and must migrate before it can be retired."""
    extract = Extract(spark, data_dir)
    return track_upgrades(decoded_messages(extract), extract.registry.latest().version)


def measure_clock_skew(decoded: DataFrame) -> DataFrame:
    """Measure clock skew, in seconds, for providers with event timestamps ahead of the Kafka timestamp.

    `beyond_tolerance` counts the messages that would be rejected for clock skew if validated on arrival.
    """
    skew = latency_seconds("kafka_ts", "event_ts")
    skew_df = decoded.filter(has_text("provider_id")).select(
        "provider_id", F.when(skew > 0, skew).alias("lead")
    )
    provider_stats = (
        rank_values(skew_df, ["provider_id"], "lead", messages=F.count("*"))
        .groupBy("provider_id")
        .agg(
            F.sum("messages").alias("messages"),
            value_count().alias("ahead"),
            value_count(F.col("lead") > MAX_CLOCK_SKEW_SECONDS).alias(
                "beyond_tolerance"
            ),
            median("lead").alias("median_lead_s"),
            F.max("lead").alias("max_lead_s"),
        )
    )
    return provider_stats.filter(F.col("ahead") > 0)


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report providers whose clocks run ahead of Kafka's, which can get their events rejected as future-dated."""
    return measure_clock_skew(decoded_messages(Extract(spark, data_dir)))


def find_split_claims(accepted: DataFrame) -> DataFrame:
    """Find claims whose messages span multiple Kafka partitions, with the first matching `cause`.

    'member_changed': the claim has multiple member ids. 'wrong_key': a message key differs from its member id.
    'partitioner': one key maps to multiple partitions, e.g. after adding partitions or with a different client.
    """
    per_partition = accepted.groupBy("claim_id", "kafka_partition").agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("msg_key").eqNullSafe(F.col("member_id"))).alias(
            "wrongly_keyed"
        ),
        F.min("member_id").alias("lowest_member"),
        F.max("member_id").alias("highest_member"),
    )
    cause = (
        F.when(F.min("lowest_member") != F.max("highest_member"), "member_changed")
        .when(F.sum("wrongly_keyed") > 0, "wrong_key")
        .otherwise("partitioner")
    )
    claim_stats = per_partition.groupBy("claim_id").agg(
        F.count("*").alias("partitions"),
        F.sum("messages").alias("messages"),
        F.sum("wrongly_keyed").alias("wrongly_keyed"),
        cause.alias("cause"),
    )
    return claim_stats.filter(F.col("partitions") > 1)


def split_claims(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report claims at risk of out-of-order delivery, since Kafka only guarantees order within a partition."""
    return find_split_claims(accepted_messages(Extract(spark, data_dir), clock))
