"""Streaming ingestion of an extract's topic."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from claimgate.functions.columns import total, translate
from claimgate.functions.times import to_timestamp_column
from claimgate.operators.letters import extract_dead_letter_fields
from claimgate.plans.ingestion.sandbox import Sandbox, drain
from claimgate.plans.topic.completeness import resume_offsets
from claimgate.scratch import scratch_scope
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.progress_log import parse_progress, read_progress_lines
from claimgate.streaming.replay import BACKLOG_BATCH_ROWS, Replay

UPGRADE_AT = datetime(2026, 3, 5, tzinfo=UTC)


def stream_ingest_claims(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Stream the topic into an empty claims table using the latest contract, and return the table's rows."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark)
    sandbox.ingest(extract.messages, [extract.registry.latest()], clock, batch_limit)
    return sandbox.table.read()


def stream_ingest_dead_letters(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Run the ingestion job and return its parsed dead letters."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark)
    sandbox.ingest(extract.messages, [extract.registry.latest()], clock, batch_limit)
    return extract_dead_letter_fields(sandbox.dead_letters.stored())


def stream_ingest_all_versions(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Ingest every registered contract version in one stream, so that producers can upgrade independently."""
    extract = Extract(spark, data_dir)
    versions = extract.registry.versions()
    table_schema = schemas.struct_of(
        versions[-1].spark_schema, schemas.LINEAGE, schema_version=IntegerType()
    )
    sandbox = Sandbox(spark, schema=table_schema)
    sandbox.ingest(extract.messages, versions, clock, batch_limit)
    return sandbox.table.read()


def stream_progress_log(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Ingest at most a third of the topic per micro-batch, and summarise the job's progress log."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark)
    batch_limit = math.ceil(extract.messages.count() / 3)
    settings = sandbox.ingest(
        extract.messages, [extract.registry.latest()], clock, batch_limit
    )
    return parse_progress(
        read_progress_lines(spark, settings.progress_log), strict=True
    ).agg(
        F.lit(batch_limit).cast("bigint").alias("batch_limit"),
        total("num_input_rows").alias("total_rows"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count("*").alias("batches"),
        F.max("num_input_rows").alias("largest_batch"),
    )


def stream_contract_upgrade(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    upgrade_at: datetime = UPGRADE_AT,
) -> DataFrame:
    """Drain the topic on version 1, stop, evolve the table schema, and resume from the same checkpoint on version 2."""
    extract = Extract(spark, data_dir)
    v1 = extract.registry.version(1)
    v2 = extract.registry.version(2)
    sandbox = Sandbox(spark, schema=schemas.struct_of(v1.spark_schema, schemas.LINEAGE))
    before_upgrade = F.col("kafka_ts") < to_timestamp_column(upgrade_at)

    with scratch_scope():
        replay = Replay(sandbox.folder)
        drain(
            sandbox.ingestion([v1], clock),
            replay.add(extract.messages.filter(before_upgrade)),
        )
        sandbox.table.evolve(v1, v2)
        drain(
            sandbox.ingestion([v2], clock),
            replay.add(extract.messages.filter(~before_upgrade)),
        )
    return sandbox.table.read()


def stream_resume_from_sinks(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    batch_limit: int = BACKLOG_BATCH_ROWS,
) -> DataFrame:
    """Recover from a lost checkpoint using the offsets in the sinks, and reconcile each partition's backlog."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark, holding=extract.stored)
    offsets = resume_offsets(
        extract.messages, sandbox.table.read(), extract.dead_letters
    )
    sandbox.ingest(
        extract.messages, [extract.registry.latest()], clock, batch_limit, start=offsets
    )

    start_offset = translate(F.col("kafka_partition"), offsets).cast("bigint")

    def tag_backlog(df: DataFrame, kind: str, amount: Column) -> DataFrame:
        backlog_kind = F.when(F.col("kafka_offset") >= start_offset, kind)
        return df.select(
            "kafka_partition", backlog_kind.alias("kind"), amount.alias("amount")
        )

    messages, inserted, rejected = (
        F.count_if(F.col("kind") == kind) for kind in ("message", "row", "letter")
    )
    return (
        tag_backlog(extract.messages, "message", F.lit(None))
        .union(tag_backlog(sandbox.table.read(), "row", F.col("claim_amount")))
        .union(tag_backlog(sandbox.dead_letters.stored(), "letter", F.lit(None)))
        .groupBy("kafka_partition")
        .agg(
            start_offset.alias("start_offset"),
            messages.alias("messages"),
            inserted.alias("inserted"),
            (messages - inserted - rejected).alias("repeats"),
            rejected.alias("rejected"),
            total(F.when(F.col("kind") == "row", F.col("amount"))).alias(
                "inserted_amount"
            ),
        )
        .filter(F.isnotnull("start_offset"))
    )
