"""Fault-injection drills that run the ingestion job with crashes and bad data, and report the results."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import EVENT_ID, KAFKA_POSITION_COLUMNS
from claimgate.operators.letters import extract_dead_letter_fields
from claimgate.operators.publishing import NO_FAULT, Faults
from claimgate.plans.gate.publishing import build_faulty_messages
from claimgate.plans.ingestion.sandbox import Sandbox, drain
from claimgate.scratch import scratch_scope
from claimgate.sources import schemas
from claimgate.sources.dead_letters import DeadLetters
from claimgate.sources.extract import AS_OF, Extract
from claimgate.storage import Location, constant_frame, save_table
from claimgate.streaming.ingest import Ingestion
from claimgate.streaming.replay import BACKLOG_BATCH_ROWS, Replay

log = logging.getLogger(__name__)


class PlannedCrash(RuntimeError):
    """Raised to simulate a job failure."""


class CrashingLetters:
    """A dead-letter sink that crashes the job in its n-th micro-batch, just after the claims table write."""

    def __init__(self, letters: DeadLetters, crash_batch: int, after_write: bool):
        self.read = letters.read
        self._letters = letters
        self._batches_left = crash_batch
        self._after_write = after_write

    def send(self, rejected: DataFrame, source_topic: str, clock: datetime) -> int:
        self._batches_left -= 1
        if self._batches_left:
            return self._letters.send(rejected, source_topic, clock)
        if self._after_write:
            self._letters.send(rejected, source_topic, clock)
        raise PlannedCrash("stopped for a restart drill")


@scratch_scope()
def crash_and_recover(job: Ingestion, messages: DataFrame, folder: Location) -> None:
    """Ingest the messages with two injected crashes, then replay them from a new checkpoint under `folder`.

    The first crash occurs between a batch's table and dead-letter writes. The job then retries that batch and
    crashes in the next one, after both writes but before the checkpoint commit.
    """
    message_count, crash_count = messages.count(), 0
    # Limit each micro-batch to less than half of the topic, since the drill needs at least three batches.
    replay = Replay(folder, min(BACKLOG_BATCH_ROWS, (message_count - 1) // 2)).add(
        messages
    )
    for crash_batch, after_write in ((1, False), (2, True)):
        try:
            drain(
                replace(
                    job,
                    dead_letters=CrashingLetters(
                        job.dead_letters, crash_batch, after_write
                    ),
                ),
                replay,
            )
        except StreamingQueryException as error:
            if PlannedCrash.__name__ not in str(error):
                raise
            crash_count += 1
    if crash_count != min(2, message_count):
        raise RuntimeError(
            f"only {crash_count} of the planned crashes happened, so the drill proves nothing"
        )
    drain(job, replay)
    drain(job, replay.rewind(folder / "second-run"))


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return the rows in both sinks after two mid-batch crashes and a full replay. None may be lost or duplicated."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark, holding=extract.stored)
    crash_and_recover(
        sandbox.ingestion([extract.registry.latest()], clock),
        extract.messages,
        sandbox.folder,
    )
    rows = sandbox.table.read().select(
        F.lit("table").alias("sink"), *KAFKA_POSITION_COLUMNS, EVENT_ID
    )
    return rows.union(
        sandbox.dead_letters.stored().select(
            F.lit("dead_letter"), *KAFKA_POSITION_COLUMNS, F.lit(None)
        )
    )


def bad_data_drill(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = AS_OF,
    faults: Faults = Faults(ratio=0.05),
) -> DataFrame:
    """Ingest messages with injected faults, and count dead-lettered and misrouted messages per fault kind."""
    extract = Extract(spark, data_dir)
    sandbox = Sandbox(spark)
    messages = build_faulty_messages(extract, faults, clock).select(
        *schemas.MESSAGES.names, "fault_kind"
    )
    sent = save_table(messages, sandbox.folder / "sent")
    sandbox.ingest(sent.drop("fault_kind"), [extract.registry.latest()], clock)
    dead_letters = sandbox.dead_letters.stored()
    sent_count = sent.count()
    log.info(
        "dead-letter share: %.4f of %d messages",
        dead_letters.count() / max(1, sent_count),
        sent_count,
    )

    # Force a sort-merge join: dead letters grow with the topic, but compress so well that Spark would broadcast them.
    outcomes = sent.join(
        extract_dead_letter_fields(dead_letters).hint("merge"),
        list(KAFKA_POSITION_COLUMNS),
        "left",
    ).select(
        "fault_kind",
        "errors",
        (F.isnull("errors") != (F.col("fault_kind") == NO_FAULT)).alias("is_misrouted"),
    )
    return (
        outcomes.unionByName(
            constant_frame(spark, "fault_kind", [*faults.kinds, NO_FAULT]),
            allowMissingColumns=True,
        )
        .groupBy("fault_kind")
        .agg(
            F.count("is_misrouted").alias("messages"),
            F.count("errors").alias("dead_lettered"),
            F.count_if("is_misrouted").alias("misrouted"),
            F.nullif(
                F.array_join(F.sort_array(F.collect_set("errors")), ";"), F.lit("")
            ).alias("errors"),
        )
    )
