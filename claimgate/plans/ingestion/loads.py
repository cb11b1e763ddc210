"""Batch loads into the claims table."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS, claim_rules
from claimgate.contracts.schema import Contract, ContractError
from claimgate.operators.validation import split_by_validity, with_errors
from claimgate.plans.gate.checks import valid_intake
from claimgate.plans.ingestion.sandbox import Sandbox
from claimgate.sources import schemas
from claimgate.sources.claims_table import ClaimsTable, DedupHorizon
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.stores import store_once
from claimgate.storage import Location

log = logging.getLogger(__name__)


def load_records(
    records: DataFrame,
    table: ClaimsTable,
    quarantine: Location,
    clock: datetime,
    horizon: DedupHorizon | None = None,
) -> tuple[int, DataFrame]:
    """Validate typed records, insert the new valid events, and quarantine invalid records with their errors.

    Returns the inserted row count and the full quarantine table. The load is idempotent.
    """
    accepted, rejected = split_by_validity(with_errors(records, claim_rules(clock)))
    inserted_count = table.insert_absent(
        accepted, clock, horizon, batch_rows=records.count()
    )
    return inserted_count, store_once(rejected, quarantine, KAFKA_POSITION_COLUMNS)


def load_intake_with_quarantine(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Load the intake into an empty table, and reconcile every record as stored, duplicate, or rejected."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark)
    _, quarantined = load_records(
        extract.intake, sandbox.table, sandbox.folder / "quarantine", clock
    )

    def tag_outcome(df: DataFrame, outcome: str, sign: int) -> DataFrame:
        return df.select(
            F.lit(outcome).alias("outcome"),
            "claim_status",
            "claim_amount",
            F.lit(sign).alias("copies"),
        )

    stored = sandbox.table.read()
    rejected = quarantined.withColumns(
        {"claim_status": F.lit("ANY"), "claim_amount": F.lit(None)}
    )
    # Duplicates are valid records minus stored records. Net the counts per amount first to avoid precision loss.
    return (
        tag_outcome(valid_intake(extract, clock), "repeat", 1)
        .union(tag_outcome(stored, "repeat", -1))
        .union(tag_outcome(stored, "stored", 1))
        .union(tag_outcome(rejected, "rejected", 1))
        .groupBy("outcome", "claim_status", "claim_amount")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") != 0)
        .groupBy("outcome", "claim_status")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.col("copies") * F.col("claim_amount")).alias("total_amount"),
        )
    )


def merge_with_horizon(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF, days: int = 3
) -> DataFrame:
    """Merge the intake, deduplicating against only the last `days` days of events, and return the inserted rows."""
    extract = Extract(spark, data_dir)
    table = Sandbox(spark, holding=extract.stored).table
    table.insert_absent(
        valid_intake(extract, clock),
        clock,
        DedupHorizon(days, batch_days=False),
        extract.intake.count(),
    )
    return table.added_by(table.last_snapshot_id)


def batch_backfill_claims(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Run an idempotent backfill of the whole topic in one batch, and return the inserted rows."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark, holding=extract.stored)
    sandbox.ingestion([extract.registry.latest()], clock).load(
        extract.messages_to_decode
    )
    return sandbox.table.added_by(sandbox.table.last_snapshot_id)


def with_field_type(contract: Contract, field_name: str, avro_type: str) -> Contract:
    """Return a draft of the next contract version with one field's type changed."""
    schema = json.loads(contract.schema_text)
    schema["fields"] = [
        {**f, "type": avro_type} if f["name"] == field_name else f
        for f in schema["fields"]
    ]
    return replace(
        contract, version=contract.version + 1, schema_text=json.dumps(schema)
    )


def evolve_claims_table(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Verify that a breaking schema change is rejected, evolve to version 2, load the intake, and return all rows."""
    extract = Extract(spark, data_dir)
    v1 = extract.registry.version(1)
    v2 = extract.registry.version(2)
    table = Sandbox(
        spark, extract.stored, schemas.struct_of(v1.spark_schema, schemas.LINEAGE)
    ).table
    try:
        table.evolve(v1, with_field_type(v1, "claim_amount", "string"))
    except ContractError as error:
        log.info("refused: %s", error)
    else:
        raise RuntimeError("the table accepted amounts as text")
    table.evolve(v1, v2)
    table.insert_absent(
        valid_intake(extract, clock), clock, batch_rows=extract.intake.count()
    )
    return table.read()
