"""Dead-letter queue (DLQ) reports: error trends, repeated payloads and resolution status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, KAFKA_POSITION_COLUMNS, TOPIC
from claimgate.contracts.schema import Contract
from claimgate.functions.columns import has_text
from claimgate.functions.times import utc_date, whole_seconds_between
from claimgate.operators import gate
from claimgate.operators.joins import lookup_join, narrow_to
from claimgate.operators.letters import (
    SOURCE_KEY_COLUMNS,
    deduplicate_dead_letters,
    parse_dead_letters,
)
from claimgate.scratch import materialize_with_count
from claimgate.sources.extract import Extract


def peek(dlq_records: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` raw DLQ records, with parsed fields where readable. Applies the limit before parsing."""
    parsed = parse_dead_letters(dlq_records.orderBy("dlq_offset").limit(count))
    errors = F.array_join("codes", ",").alias("errors")
    return parsed.select(
        "dlq_offset", "letter", "readable", errors, *SOURCE_KEY_COLUMNS, "failed_at"
    )


def dead_letter_peek(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first records of the dead-letter topic, with their error codes."""
    return peek(Extract(spark, data_dir).dead_letters, count)


def count_codes_by_day(dlq_records: DataFrame) -> DataFrame:
    """Count dead letters per day, source topic and error code, with daily share and day-over-day change."""
    # Also count every record under a null code, so the same aggregation produces the daily total.
    codes = F.array_append(F.array_distinct("codes"), F.lit(None).cast("string"))
    counts = (
        deduplicate_dead_letters(parse_dead_letters(dlq_records), "codes", "failed_at")
        .select(
            utc_date("failed_at").alias("failed_day"),
            "source_topic",
            F.explode(codes).alias("code"),
        )
        .groupBy("failed_day", "source_topic", "code")
        .agg(F.count("*").alias("letters"))
    )
    dlq_count = F.col("letters")
    prev_day_window = (
        Window.partitionBy("source_topic", "code")
        .orderBy(F.unix_date("failed_day"))
        .rangeBetween(-1, -1)
    )
    return (
        counts.withColumn(
            "share",
            dlq_count
            / F.max(dlq_count).over(Window.partitionBy("failed_day", "source_topic")),
        )
        .filter(F.isnotnull("code"))
        .withColumn(
            "day_change",
            dlq_count - F.coalesce(F.sum(dlq_count).over(prev_day_window), F.lit(0)),
        )
    )


def dead_letter_daily_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dead letters by day, topic and error code, to show when a data quality issue started."""
    return count_codes_by_day(Extract(spark, data_dir).dead_letters)


def find_repeated_payloads(dlq_records: DataFrame) -> DataFrame:
    """Find payloads rejected at two or more Kafka positions. Shuffles digests instead of the raw payloads."""
    digest_cols = {
        "payload_sha256": F.sha2("raw_value", 256),
        "payload_bytes": F.length("raw_value").cast("bigint"),
    }
    dead_letters = deduplicate_dead_letters(
        parse_dead_letters(dlq_records).withColumns(digest_cols),
        *digest_cols,
        "codes",
        "failed_at",
    )
    return (
        dead_letters.filter(F.isnotnull("payload_sha256"))
        .select(
            *digest_cols,
            "failed_at",
            F.posexplode_outer("codes").alias("place", "code"),
        )
        .groupBy(*digest_cols)
        .agg(
            F.count_if(F.nvl("place", F.lit(0)) == 0).alias("letters"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.array_join(F.sort_array(F.collect_set("code")), ",").alias("codes"),
        )
        .filter(F.col("letters") > 1)
    )


def poison_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identical invalid payloads that producers send repeatedly."""
    return find_repeated_payloads(Extract(spark, data_dir).dead_letters)


def resolve_dead_letters(
    dlq_records: DataFrame,
    stored_events: DataFrame,
    versions: Sequence[Contract],
    topic: str = TOPIC,
) -> DataFrame:
    """Match rejected messages to stored events by event id, returning each one's resolution status and time to fix."""
    decoded = gate.decode(
        parse_dead_letters(dlq_records).filter(F.col("source_topic") == topic), versions
    )
    normalized = decoded.withColumn(
        EVENT_ID, F.when(has_text(EVENT_ID), F.col(EVENT_ID))
    )
    dead_letters, row_count = materialize_with_count(
        deduplicate_dead_letters(normalized, EVENT_ID, "failed_at")
    )
    candidate_events = narrow_to(stored_events, dead_letters, [EVENT_ID], row_count)
    first_writes = candidate_events.groupBy(EVENT_ID).agg(
        F.min("ingested_at").alias("stored_at")
    )
    is_corrected = F.col("stored_at") > F.col("failed_at")
    resolution = (
        F.when(F.isnull(EVENT_ID), "unidentified")
        .when(F.isnull("stored_at"), "open")
        .when(is_corrected, "corrected")
        .otherwise("already_stored")
    )
    return lookup_join(
        dead_letters, first_writes, [EVENT_ID], KAFKA_POSITION_COLUMNS
    ).select(
        *KAFKA_POSITION_COLUMNS,
        EVENT_ID,
        resolution.alias("resolution"),
        "stored_at",
        F.when(is_corrected, whole_seconds_between("failed_at", "stored_at")).alias(
            "seconds_to_fix"
        ),
    )


def dead_letter_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a valid copy of each dead-lettered event was stored, and how long the correction took."""
    extract = Extract(spark, data_dir)
    return resolve_dead_letters(
        extract.dead_letters, extract.stored, extract.registry.versions()
    )
