"""The ingest job: validate messages, insert new events into the claims table, and dead-letter rejected messages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimgate.contracts.claims import (
    ARRIVAL_ORDER,
    EVENT_ID,
    TOPIC,
    Rules,
    claim_rules,
)
from claimgate.contracts.schema import Contract
from claimgate.functions.times import from_unix_micros, to_timestamp_column
from claimgate.operators import gate
from claimgate.operators.validation import is_rejected, split_by_validity
from claimgate.scratch import materialize_with_metrics, scratch_scope
from claimgate.session import cached
from claimgate.sources import schemas
from claimgate.sources.claims_table import ClaimsTable, DedupHorizon
from claimgate.sources.dead_letters import DeadLetters
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.sources.topics import Source
from claimgate.streaming.known_ids import EventIdState
from claimgate.streaming.runner import StreamSettings, running, get_batch_parallelism

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Read and write counts for one batch. The remaining messages were duplicates or had already been written."""

    messages: int
    inserted: int
    dead_lettered: int


@dataclass(frozen=True)
class Ingestion:
    """Ingestion logic shared by streaming micro-batches and batch loads of a whole topic.

    Checkpointing gives at-least-once delivery, and the two sinks are not written in one transaction. Both writes are
    idempotent, so after any crash, retry or replay the sinks match those of an uninterrupted run.
    """

    contracts: Sequence[Contract]
    """The contract versions to accept, oldest first. Messages with any other schema id are rejected."""
    table: ClaimsTable
    dead_letters: DeadLetters
    source_topic: str = TOPIC
    clock: datetime | None = None
    """The timestamp used for validation rules, `ingested_at` and `failed_at`. Defaults to each batch's start time,
    which is stored in the checkpoint so that a retry accepts and rejects the same messages."""
    horizon: DedupHorizon | None = None
    rules: Callable[[Column], Rules] = claim_rules

    @classmethod
    def start_up(
        cls,
        contracts: Sequence[Contract],
        table: ClaimsTable,
        dead_letters: DeadLetters,
        **settings,
    ) -> Self:
        """Pin the contracts, and create the table or evolve its schema to the latest contract."""
        table.create(
            schemas.struct_of(contracts[-1].spark_schema, schemas.LINEAGE)
        ).adopt(contracts[-1])
        return cls(contracts, table, dead_letters, **settings)

    def check(self, messages: DataFrame) -> DataFrame:
        """Validate a batch or stream of messages and select the columns the sinks need. This step is stateless."""
        now = to_timestamp_column(self.clock) if self.clock else F.current_timestamp()
        return gate.check(messages, self.contracts, self.rules(now)).select(
            *self.contracts[-1].field_names,
            *ARRIVAL_ORDER,
            "schema_version",
            "errors",
            F.when(is_rejected(), F.col("raw_value")).alias("raw_value"),
            F.unix_micros(now).alias("checked_at"),
        )

    @scratch_scope()
    def load(self, messages: DataFrame) -> LoadResult:
        """Ingest any number of messages in one batch, with a single scan of the table."""
        validated_df, metrics = materialize_with_metrics(
            self.check(messages), count=F.count("*"), at=F.max("checked_at")
        )
        return self._store(
            validated_df, metrics["count"], metrics["at"], self._insert_absent
        )

    @contextmanager
    def streaming(
        self, topic: Source, settings: StreamSettings
    ) -> Iterator[StreamingQuery]:
        """Ingest the topic in the background for the duration of a `with` block.

        Parquet tables are deduplicated with `EventIdState` unless a horizon is set. Otherwise the table is scanned.
        """
        log.info(
            "accepting schema ids %s",
            [contract.schema_id for contract in self.contracts],
        )
        stream = self.check(settings.read(topic))
        id_state = None
        if isinstance(self.table, ParquetClaimsTable) and not self.horizon:
            id_state = EventIdState(self.table, settings)
            stream = stream.unionByName(
                id_state.seen_before(split_by_validity(stream)[0]),
                allowMissingColumns=True,
            )
        with running(
            stream, partial(self._store_micro_batch, id_state), settings
        ) as query:
            yield query

    def run(self, topic: Source, settings: StreamSettings) -> None:
        """Ingest the topic until the job is stopped or, with `settings.drain`, until the topic is drained."""
        with self.streaming(topic, settings) as query:
            query.awaitTermination()

    def _store_micro_batch(
        self, id_state: EventIdState | None, batch_df: DataFrame, batch_id: int
    ) -> int:
        """Write and count a micro-batch's validated messages. Rows with null `errors` carry previously seen ids."""
        # The batch has both source and state store partitions, and every task that reads one reports the metrics of
        # the whole stream. Coalesce so that only the pass that populates the cache runs one task per partition.
        df = batch_df.coalesce(get_batch_parallelism(batch_df))
        validated_df = df.filter(F.isnotnull("errors"))
        seen_ids = df.filter(F.isnull("errors")).select(EVENT_ID)

        def insert_new_events(
            valid_df: DataFrame, now: datetime, row_count: int
        ) -> int:
            with self.table.writing():
                stored_ids = id_state.stored_among(
                    batch_id, valid_df, seen_ids, row_count
                )
                inserted = self.table.insert(
                    self.table.new_rows(valid_df, stored_ids, now),
                    row_count,
                    like=valid_df,
                )
                id_state.note_commits()
            return inserted

        with cached(batch_df):
            agg_exprs = (
                F.count("errors"),
                F.count_if(is_rejected()),
                F.max("checked_at"),
            )
            message_count, rejected_count, checked_at = batch_df.agg(*agg_exprs).first()
            insert_fn = insert_new_events if id_state else self._insert_absent
            return self._store(
                validated_df, message_count, checked_at, insert_fn, rejected_count
            ).messages

    def _insert_absent(self, valid_df: DataFrame, now: datetime, row_count: int) -> int:
        return self.table.insert_absent(valid_df, now, self.horizon, row_count)

    def _store(
        self,
        validated_df: DataFrame,
        message_count: int,
        checked_at: int | None,
        insert_fn: Callable[[DataFrame, datetime, int], int],
        rejected_count: int = 0,
    ) -> LoadResult:
        """Write `message_count` validated messages, of which at least `rejected_count` are rejected, to the two sinks.

        The table is written first so that the dead-letter sink is never ahead of it. A starting offset derived from
        the dead letters therefore can't skip a valid event.
        """
        if not message_count:
            return LoadResult(0, 0, 0)
        valid_df, rejected_df = split_by_validity(validated_df)
        now = from_unix_micros(checked_at)
        inserted = insert_fn(valid_df, now, message_count - rejected_count)
        result = LoadResult(
            message_count,
            inserted,
            self.dead_letters.send(rejected_df, self.source_topic, now),
        )
        log.info("%s", result)
        return result
