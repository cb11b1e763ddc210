"""Kafka topic completeness checks: offset gaps, consumer lag and source-to-sink reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, KAFKA_POSITION_COLUMNS, TOPIC
from claimgate.contracts.schema import Contract
from claimgate.functions.columns import total
from claimgate.functions.times import (
    to_timestamp_column,
    to_micros,
    utc_hour,
    whole_seconds_between,
)
from claimgate.operators import gate
from claimgate.operators.groups import GroupedWindow, previous
from claimgate.operators.joins import lookup_join, narrow_to
from claimgate.operators.letters import parse_dead_letters
from claimgate.scratch import materialize, materialize_with_metrics, scratch_scope
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.storage import collect_settings


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the messages before and after each gap."""
    offset_window = GroupedWindow.by_range(
        messages.select(*KAFKA_POSITION_COLUMNS, "kafka_ts"),
        ["kafka_partition"],
        "kafka_offset",
    )
    lagged = offset_window.with_columns(
        before=previous("kafka_offset"), before_ts=previous("kafka_ts")
    ).rows
    prev_offset = F.col("before")
    offset = F.col("kafka_offset")
    return lagged.filter(offset - prev_offset > 1).select(
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        "before_ts",
        F.col("kafka_ts").alias("after_ts"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from the topic, which a job that tolerates data loss would silently skip."""
    return find_offset_gaps(Extract(spark, data_dir).messages)


def _dead_letter_positions(dead_letters: DataFrame, topic: str) -> DataFrame:
    return (
        parse_dead_letters(dead_letters)
        .filter(F.col("source_topic") == topic)
        .select(*KAFKA_POSITION_COLUMNS)
    )


def _sink_positions(stored: DataFrame, dlq_positions: DataFrame) -> DataFrame:
    """Return the Kafka partition and offset of every stored row and dead letter."""
    return stored.select(*KAFKA_POSITION_COLUMNS, F.lit(True).alias("in_table")).union(
        dlq_positions.select("*", F.lit(False))
    )


def _with_read_offset(messages: DataFrame, sink_positions: DataFrame) -> DataFrame:
    read_offsets = sink_positions.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("read_offset")
    )
    return lookup_join(messages, read_offsets, ["kafka_partition"], ["kafka_offset"])


def _is_pending() -> Column:
    return F.isnull("read_offset") | (F.col("kafka_offset") > F.col("read_offset"))


@scratch_scope()
def resume_offsets(
    messages: DataFrame, stored: DataFrame, dead_letters: DataFrame, topic: str = TOPIC
) -> dict[int, int]:
    """Return each partition's starting offset after checkpoint loss: one past the highest offset in either sink."""
    earliest_offsets = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("kafka_offset")
    )
    offsets = _with_read_offset(
        earliest_offsets,
        _sink_positions(stored, _dead_letter_positions(dead_letters, topic)),
    )
    starting_offsets = offsets.select(
        "kafka_partition", F.coalesce(F.col("read_offset") + 1, "kafka_offset")
    )
    return dict(collect_settings(starting_offsets, "topic partitions"))


def measure_lag(
    messages: DataFrame,
    stored: DataFrame,
    dead_letters: DataFrame,
    clock: datetime,
    topic: str = TOPIC,
) -> DataFrame:
    """Return the count, size and maximum age of messages past the highest offset in either sink, per partition."""
    is_pending = _is_pending()
    return (
        _with_read_offset(
            messages,
            _sink_positions(stored, _dead_letter_positions(dead_letters, topic)),
        )
        .groupBy("kafka_partition", "read_offset")
        .agg(
            F.max("kafka_offset").alias("end_offset"),
            F.count_if(is_pending).alias("pending_messages"),
            total(F.when(is_pending, F.length("raw_value"))).alias("pending_bytes"),
            whole_seconds_between(
                F.min(F.when(is_pending, F.col("kafka_ts"))), to_timestamp_column(clock)
            ).alias("lag_seconds"),
        )
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report the ingest job's consumer lag per partition, in messages, bytes and seconds."""
    extract = Extract(spark, data_dir)
    return measure_lag(extract.messages, extract.stored, extract.dead_letters, clock)


def forecast_expiry(
    messages: DataFrame,
    stored: DataFrame,
    dead_letters: DataFrame,
    clock: datetime,
    retention: timedelta,
    topic: str = TOPIC,
) -> DataFrame:
    """Count pending messages by retention expiry hour, with the throughput required to consume them in time.

    `needed_rate` is the rate, in messages per second, at which a job starting at `clock` and reading oldest first
    finishes an hour's messages before the first of them expires. It is null if that deadline has passed.
    """
    expires_at = F.timestamp_micros(F.unix_micros("kafka_ts") + to_micros(retention))
    hourly_backlog = (
        _with_read_offset(
            messages,
            _sink_positions(stored, _dead_letter_positions(dead_letters, topic)),
        )
        .filter(_is_pending())
        .groupBy(utc_hour(expires_at).alias("expiry_hour"))
        .agg(F.count("*").alias("messages"), F.min(expires_at).alias("first_expiry"))
    )
    # An unpartitioned window is safe here: there is only one row per hour of retention.
    cumulative_count = F.sum("messages").over(Window.orderBy("expiry_hour"))
    seconds_left = whole_seconds_between(to_timestamp_column(clock), "first_expiry")
    return hourly_backlog.select(
        "expiry_hour",
        "messages",
        cumulative_count.alias("messages_by_then"),
        seconds_left.alias("seconds_left"),
        F.when(seconds_left > 0, cumulative_count / seconds_left).alias("needed_rate"),
    )


def backlog_expiry(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    retention_days: float = 7,
) -> DataFrame:
    """Report when pending messages will expire from the topic, and the throughput required to avoid data loss."""
    extract = Extract(spark, data_dir)
    return forecast_expiry(
        extract.messages,
        extract.stored,
        extract.dead_letters,
        clock,
        timedelta(retention_days),
    )


def reconcile(
    messages: DataFrame,
    stored: DataFrame,
    dead_letters: DataFrame,
    versions: Sequence[Contract],
    topic: str = TOPIC,
) -> DataFrame:
    """Classify each message's `outcome` as 'stored', 'dead_lettered', 'pending', 'repeat' or 'lost'.

    Pending messages are classified by offset alone and are never shuffled. The rest are joined on partition and
    offset, without their payloads. Only the few missing from both sinks are decoded, to check whether they
    duplicate a stored event.
    """
    sink_positions = _sink_positions(
        stored, materialize(_dead_letter_positions(dead_letters, topic))
    )
    positions = _with_read_offset(
        messages.select(*KAFKA_POSITION_COLUMNS), sink_positions
    )
    stored_counts = sink_positions.groupBy(*KAFKA_POSITION_COLUMNS).agg(
        F.count_if("in_table").alias("stored_rows")
    )
    consumed, metrics = materialize_with_metrics(
        positions.filter(~_is_pending())
        .join(stored_counts, list(KAFKA_POSITION_COLUMNS), "left")
        .drop("read_offset"),
        unsunk=F.count_if(F.isnull("stored_rows")),
    )

    unmatched = consumed.filter(F.isnull("stored_rows"))
    unmatched_count = metrics["unsunk"]
    unmatched_messages = narrow_to(
        messages, unmatched, KAFKA_POSITION_COLUMNS, unmatched_count
    ).join(unmatched, list(KAFKA_POSITION_COLUMNS), "left_semi")
    events = materialize(
        gate.decode(unmatched_messages, versions).select(
            *KAFKA_POSITION_COLUMNS, EVENT_ID
        )
    )
    stored_ids = narrow_to(stored, events, [EVENT_ID], unmatched_count).select(
        EVENT_ID, F.lit("repeat").alias("outcome")
    )
    dropped = lookup_join(
        events, stored_ids.distinct(), [EVENT_ID], KAFKA_POSITION_COLUMNS
    )

    sink_outcome = F.when(F.col("stored_rows") > 0, "stored").otherwise("dead_lettered")
    return (
        consumed.filter(F.isnotnull("stored_rows"))
        .select(*KAFKA_POSITION_COLUMNS, sink_outcome.alias("outcome"), "stored_rows")
        .union(
            positions.filter(_is_pending()).select(
                *KAFKA_POSITION_COLUMNS, F.lit("pending"), F.lit(0)
            )
        )
        .union(
            dropped.select(
                *KAFKA_POSITION_COLUMNS, F.nvl("outcome", F.lit("lost")), F.lit(0)
            )
        )
    )


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every retained message: stored, dead-lettered, dropped as a duplicate, pending or lost."""
    extract = Extract(spark, data_dir)
    return reconcile(
        extract.messages,
        extract.stored,
        extract.dead_letters,
        extract.registry.versions(),
    )


def compare_with_messages(
    stored: DataFrame, messages: DataFrame, versions: Sequence[Contract]
) -> DataFrame:
    """Compare stored rows with source messages still in the topic, and count the rows by partition and `finding`.

    A row is 'faithful' if it matches the message, 'altered' if it has `differing_fields`, and 'undecodable' if the
    message fails to decode and should never have been stored. Messages past the last stored offset are not decoded.
    """
    fields = schemas.CLAIM.names
    consumed = _with_read_offset(messages, stored).filter(~_is_pending())
    decoded = gate.decode(consumed, versions).select(
        *KAFKA_POSITION_COLUMNS, "decode_error", F.struct(*fields).alias("sent")
    )
    earliest_offsets = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("oldest")
    )
    retained = lookup_join(
        stored, earliest_offsets, ["kafka_partition"], ["kafka_offset"]
    ).filter("kafka_offset >= oldest")

    mismatches = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("sent")[name]), name)
            for name in fields
        ),
    )
    finding = (
        F.when(F.isnotnull("decode_error"), "undecodable")
        .when(mismatches == "", "faithful")
        .otherwise("altered")
    )
    return (
        retained.groupBy(*KAFKA_POSITION_COLUMNS, *fields)
        .count()
        .join(decoded, list(KAFKA_POSITION_COLUMNS))
        .withColumn("finding", finding)
        .withColumn(
            "differing_fields", F.when(F.col("finding") == "altered", mismatches)
        )
        .groupBy("kafka_partition", "finding", "differing_fields")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("kafka_offset").alias("first_offset"),
        )
    )


def stored_row_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that stored values match their source messages, which matching offsets alone doesn't prove."""
    extract = Extract(spark, data_dir)
    return compare_with_messages(
        extract.stored, extract.messages, extract.registry.versions()
    )
