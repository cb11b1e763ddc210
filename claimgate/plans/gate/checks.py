"""Validate typed records and framed messages, and report the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, KAFKA_POSITION_COLUMNS, claim_rules
from claimgate.functions.columns import total
from claimgate.operators import gate
from claimgate.operators.validation import (
    has_error,
    is_rejected,
    filter_valid_records,
    with_errors,
)
from claimgate.sources.extract import AS_OF, Extract


def validate_intake(extract: Extract, clock: datetime) -> DataFrame:
    """Return all intake records with an `errors` column."""
    return with_errors(extract.intake, claim_rules(clock))


def valid_intake(extract: Extract, clock: datetime) -> DataFrame:
    """Return intake records that pass every rule, including duplicates."""
    return filter_valid_records(extract.intake, claim_rules(clock))


def decoded_messages(extract: Extract) -> DataFrame:
    """Decode each message with its writer's contract version. Undecodable messages have null fields."""
    return gate.decode(extract.messages_to_decode, extract.registry.versions())


def validate_messages(extract: Extract, clock: datetime) -> DataFrame:
    """Decode and validate messages as the ingest job does, pinned to the latest contract."""
    return gate.check(
        extract.messages_to_decode, [extract.registry.latest()], claim_rules(clock)
    )


def accepted_messages(extract: Extract, clock: datetime) -> DataFrame:
    """Return the decoded messages that the ingest job accepts, including duplicates."""
    return validate_messages(extract, clock).filter(~is_rejected())


def validate_claims(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report all failed business rules for each typed record."""
    return validate_intake(Extract(spark, data_dir), clock).select(
        *KAFKA_POSITION_COLUMNS, EVENT_ID, "errors"
    )


def check_messages(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report each message's frame header and any envelope error or failed rules under the latest contract."""
    validated_messages = gate.with_frame_header(
        validate_messages(Extract(spark, data_dir), clock)
    )
    return validated_messages.select(
        *KAFKA_POSITION_COLUMNS, "magic_ok", "schema_id", "errors"
    )


def decode_multi_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message with its writer schema and convert it to the latest schema, without applying rules."""
    extract = Extract(spark, data_dir)
    fields = extract.registry.latest().field_names
    return decoded_messages(extract).select(
        *KAFKA_POSITION_COLUMNS, "schema_version", "decode_error", *fields
    )


def count_rejections(validated_records: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the rejected count, single-error count and rejection rate per error code and overall ('any')."""
    has_single_error = is_rejected() & ~F.col("errors").contains(",")

    def build_metrics(code: str, condition: Column) -> Column:
        record_count = total(F.when(condition, F.col("count")))
        return F.struct(
            F.lit(code).alias("code"),
            record_count.alias("records"),
            total(F.when(condition & has_single_error, F.col("count"))).alias(
                "sole_reason"
            ),
            F.try_divide(record_count, F.sum("count")).alias("share"),
        )

    metrics = [build_metrics(code, has_error(code)) for code in codes] + [
        build_metrics("any", is_rejected())
    ]
    return (
        validated_records.groupBy("errors")
        .count()
        .agg(F.array(*metrics).alias("rows"))
        .select(F.inline("rows"))
    )


def rejection_share(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report the topic's rejection rate, overall and per error code."""
    validated_messages = validate_messages(Extract(spark, data_dir), clock)
    return count_rejections(
        validated_messages, [*gate.ENVELOPE_ERROR_CODES, *claim_rules(clock)]
    )
