"""Expose a deployment's topics, table, logs and registry to jobs through a single extract directory."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS
from claimgate.session import repartition_small_scan
from claimgate.sources import schemas
from claimgate.sources.addresses import (
    open_dead_letters,
    open_registry,
    open_table,
    open_topic,
)
from claimgate.sources.progress_log import read_progress_lines
from claimgate.sources.registry import Registry
from claimgate.storage import Location

AS_OF = datetime(2026, 3, 10, 15, tzinfo=UTC)
"""Default reference time for jobs that run on an extract. It is fixed so that results are reproducible."""

ADDRESS_FILE = "addresses.json"


@dataclass(frozen=True)
class Addresses:
    """Addresses of the inputs to read from a live deployment, in the format the CLI accepts."""

    registry: str | None = None
    topic: str | None = None
    table: str | None = None
    dead_letters: str | None = None
    progress_logs: str | None = None


class Extract:
    """Reads each input from `<folder>/<name>.parquet` (a file or directory), unless `ADDRESS_FILE` overrides it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        address_file = self.folder / ADDRESS_FILE
        self.addresses = (
            Addresses(**json.loads(address_file.read_text()))
            if address_file.exists()
            else Addresses()
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def registry(self) -> Registry:
        return open_registry(
            self.spark,
            self.addresses.registry or f"{self.folder}/contract_registry.parquet",
        )

    @cached_property
    def messages(self) -> DataFrame:
        """The wire-format messages retained in the claims topic."""
        if self.addresses.topic:
            return open_topic(self.spark, self.addresses.topic).snapshot()
        return self._table("claim_messages", schemas.MESSAGES)

    @cached_property
    def messages_to_decode(self) -> DataFrame:
        """`messages`, repartitioned as needed so that decoding uses all cores."""
        return repartition_small_scan(self.messages, KAFKA_POSITION_COLUMNS)

    @cached_property
    def intake(self) -> DataFrame:
        """Typed but unvalidated claim records from a second topic."""
        return self._table("claim_intake", schemas.INTAKE)

    @cached_property
    def stored(self) -> DataFrame:
        """The rows of the claims table, including any duplicates and nulls written by earlier runs."""
        if self.addresses.table:
            return (
                open_table(self.spark, self.addresses.table)
                .read()
                .select(*schemas.CLAIMS_TABLE.names)
            )
        return self._table("claim_events", schemas.CLAIMS_TABLE)

    @cached_property
    def history(self) -> DataFrame | None:
        """The commit history of the claims table, or None if the table does not track one."""
        if self.addresses.table:
            return open_table(self.spark, self.addresses.table).commits()
        return self._table("table_commits", schemas.COMMITS)

    @property
    def commits(self) -> DataFrame:
        """`history`, for jobs that require it. Raises `FileNotFoundError` if there is none."""
        if self.history is None:
            raise FileNotFoundError(f"{self.addresses.table} keeps no commit history")
        return self.history

    @cached_property
    def dead_letters(self) -> DataFrame:
        """The dead-letter records, repartitioned as needed so that parsing uses all cores."""
        if self.addresses.dead_letters:
            return open_dead_letters(self.spark, self.addresses.dead_letters).read()
        return repartition_small_scan(
            self._table("dead_letters", schemas.DEAD_LETTERS), ["dlq_offset"]
        )

    @cached_property
    def progress_lines(self) -> DataFrame:
        """The progress log lines, repartitioned as needed so that parsing uses all cores."""
        if self.addresses.progress_logs:
            return read_progress_lines(self.spark, self.addresses.progress_logs)
        return repartition_small_scan(
            self._table("progress_lines", schemas.PROGRESS_LINES),
            ["log_name", "line_no"],
        )

    @cached_property
    def proposals(self) -> DataFrame:
        """Proposed schemas for the next version of the claims contract."""
        return self._table("contract_proposals", schemas.PROPOSALS)
