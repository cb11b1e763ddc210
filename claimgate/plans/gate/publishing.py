"""Publish claim records as messages, with optional fault injection."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS, SUBJECT
from claimgate.contracts.schema import Contract
from claimgate.functions.wire import conforms_to_contract
from claimgate.operators.publishing import Faults, rate_limit, to_messages
from claimgate.plans.gate.checks import valid_intake
from claimgate.scratch import scratch
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.topics import FileTopic, Topic
from claimgate.storage import Location, append_parquet
from claimgate.streaming.runner import BATCH_LIMIT

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Published and quarantined record counts, elapsed time and throughput."""

    produced: int
    failed: int
    seconds: float
    events_per_sec: float


def publish(
    records: DataFrame,
    contract: Contract,
    topic: Topic,
    quarantine_location: Location,
    faults: Faults | None = None,
    rate: float | None = None,
) -> PublishResult:
    """Publish contract-conforming records, at most `rate` per second, and write the rest to `quarantine_location`.

    Business rules are enforced by the consumer, so records that fail them are still published.
    """
    start_time = time.monotonic()
    conforming = records.filter(conforms_to_contract(contract))
    messages = (
        faults.to_messages(conforming, contract, datetime.now(UTC))
        if faults
        else to_messages(conforming, contract)
    )
    produced_count = topic.publish(rate_limit(messages, rate) if rate else messages)
    failed_count = append_parquet(
        records.filter(~conforms_to_contract(contract)).hint("rebalance"),
        quarantine_location,
    )
    elapsed = time.monotonic() - start_time
    result = PublishResult(
        produced_count,
        failed_count,
        round(elapsed, 1),
        round(produced_count / elapsed, 1),
    )
    log.info("%s", result)
    return result


def publish_claims(
    spark: SparkSession, data_dir: str, subject: str = SUBJECT
) -> DataFrame:
    """Publish intake records under the latest contract, keyed by member, and read the messages back."""
    extract = Extract(spark, data_dir)
    scratch_dir = scratch(spark, "publish")
    topic = FileTopic(spark, scratch_dir / "topic").create(segment_rows=BATCH_LIMIT)
    publish(
        extract.intake,
        extract.registry.latest(subject),
        topic,
        scratch_dir / "set-aside",
    )
    return topic.read().select("msg_key", F.hex("raw_value").alias("value_hex"))


def build_faulty_messages(
    extract: Extract, faults: Faults, clock: datetime
) -> DataFrame:
    """Build one message per valid intake record, so any error in the output comes from fault injection."""
    records = valid_intake(extract, clock).dropDuplicates(list(KAFKA_POSITION_COLUMNS))
    return faults.to_messages(records, extract.registry.latest(), clock)


def inject_faults(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    faults: Faults = Faults(ratio=0.02),
) -> DataFrame:
    """Encode the valid intake records, corrupting a reproducible random sample of them."""
    messages = build_faulty_messages(Extract(spark, data_dir), faults, clock)
    return messages.select(
        *KAFKA_POSITION_COLUMNS,
        "fault_kind",
        "msg_key",
        F.hex("raw_value").alias("value_hex"),
    )
