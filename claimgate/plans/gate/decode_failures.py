"""Diagnose decode failures for messages with a known schema id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.schema import Contract
from claimgate.functions import wire
from claimgate.functions.columns import with_columns_once
from claimgate.operators import gate
from claimgate.operators.summaries import share_of
from claimgate.sources.extract import Extract


def count_decode_failures(
    messages: DataFrame, versions: Sequence[Contract]
) -> DataFrame:
    """Count undecodable messages by contract version, first failing field and error type."""
    decode_error = F.coalesce(
        *(wire.first_decode_error(F.col("raw_value"), version) for version in versions)
    )
    return (
        with_columns_once(messages, found=decode_error)
        .filter(F.isnotnull("found"))
        .groupBy(
            gate.writer_schema_version(versions).alias("schema_version"),
            "found.field_name",
            "found.flaw",
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_ts").alias("first_at"),
            F.max("kafka_ts").alias("last_at"),
        )
        .withColumn("share", share_of("messages"))
    )


def decode_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report causes of `avro_decode_failed`, to distinguish proxy truncation from a producer using the wrong schema."""
    extract = Extract(spark, data_dir)
    return count_decode_failures(
        extract.messages_to_decode, extract.registry.versions()
    )
