"""Isolated sinks in shared scratch space, so that jobs run on an extract never modify existing data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimgate.contracts.schema import Contract
from claimgate.scratch import scratch, scratch_scope
from claimgate.sources import schemas
from claimgate.sources.dead_letters import FileDeadLetterSink
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.sources.topics import StartingOffsets
from claimgate.streaming.ingest import Ingestion
from claimgate.streaming.replay import BACKLOG_BATCH_ROWS, Replay
from claimgate.streaming.runner import StreamSettings


def drain(job: Ingestion, replay: Replay, start: StartingOffsets = "earliest") -> None:
    """Run the job from the replay's checkpoint until all messages are processed."""
    with job.streaming(replay, replace(replay.settings, start=start)) as query:
        replay.feed(query)


class Sandbox:
    """A temporary claims table, optionally seeded with the rows in `holding`, and an empty dead-letter sink."""

    def __init__(
        self,
        spark: SparkSession,
        holding: DataFrame | None = None,
        schema: StructType = schemas.CLAIMS_TABLE,
    ):
        self.folder = scratch(spark, "sandbox")
        self.table = ParquetClaimsTable(spark, self.folder / "claims").create(schema)
        self.dead_letters = FileDeadLetterSink(spark, self.folder / "dead-letters")
        if holding is not None:
            self.table.append(holding, holding.count())

    def ingestion(
        self, contracts: Sequence[Contract], clock: datetime | None
    ) -> Ingestion:
        return Ingestion(contracts, self.table, self.dead_letters, clock=clock)

    @scratch_scope()
    def ingest(
        self,
        messages: DataFrame,
        contracts: Sequence[Contract],
        clock: datetime,
        batch_limit: int = BACKLOG_BATCH_ROWS,
        start: StartingOffsets = "earliest",
    ) -> StreamSettings:
        """Stream messages into the sinks in arrival order until drained, and return the stream settings."""
        replay = Replay(self.folder, batch_limit).add(messages)
        drain(self.ingestion(contracts, clock), replay, start)
        return replay.settings
