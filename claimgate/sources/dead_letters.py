"""Dead-letter sinks for rejected messages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS
from claimgate.functions.columns import all_of, total, translate
from claimgate.functions.times import utc_date
from claimgate.operators.dedupe import last_per_key
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.operators.joins import narrow_to
from claimgate.operators.letters import SOURCE_KEY_COLUMNS, with_dead_letters
from claimgate.sources import schemas
from claimgate.sources.day_folders import (
    DayPartitionedStore,
    DayFilter,
    repartition_by_day,
)
from claimgate.sources.locks import exclusively
from claimgate.sources.topics import Topic
from claimgate.storage import Location, append_parquet

_ARRIVAL_DAY = "arrival_day"
_STORAGE_SCHEMA = schemas.struct_of(
    schemas.POSITION,
    source_topic=StringType(),
    errors=StringType(),
    dlq_ts=TimestampType(),
    letter=StringType(),
)

_MAX_SHUFFLED_PER_LETTER = 20
"""Maximum ratio of stored to new dead letters for a plain shuffle. Above it, a broadcast pre-filters the stored ones."""


class DeadLetters(Protocol):
    """A readable sink for rejected messages."""

    def send(self, rejected: DataFrame, source_topic: str, clock: datetime) -> int:
        """Write a dead letter for each rejected message and return the number written."""

    def read(self) -> DataFrame:
        """Return all dead letters with the `schemas.DEAD_LETTERS` schema."""


class FileDeadLetterSink:
    """An idempotent Parquet dead-letter sink. A retried message is written again only if its errors change.

    Dead letters are partitioned by message arrival day, so deduplication skips partitions older than the batch.
    The join is skipped when the batch's offsets are past all those stored there, as is typical in streaming.
    """

    def __init__(self, spark: SparkSession, location: str | Location):
        self.days = DayPartitionedStore(
            Location(spark, location), _STORAGE_SCHEMA, _ARRIVAL_DAY
        )

    def send(self, rejected: DataFrame, source_topic: str, clock: datetime) -> int:
        batch_rows, first_day, day_span, min_offsets = _batch_stats(rejected)
        if not batch_rows:
            return 0
        dead_letters = with_dead_letters(rejected, source_topic, clock).withColumn(
            "dlq_ts", F.current_timestamp()
        )
        may_overlap = F.col("kafka_offset") >= translate(
            F.col("kafka_partition"), min_offsets
        )
        with exclusively(self.days.location, on_entry=self.days.finish_replacements):
            existing = (
                self.stored(DayFilter(first_day)).drop("letter").filter(may_overlap)
            )
            if existing_count := existing.count():
                broadcast_rows = (
                    batch_rows
                    if existing_count > _MAX_SHUFFLED_PER_LETTER * batch_rows
                    else None
                )
                latest = last_per_key(
                    narrow_to(
                        existing, dead_letters, SOURCE_KEY_COLUMNS, broadcast_rows
                    ),
                    SOURCE_KEY_COLUMNS,
                    ["dlq_ts"],
                )
                # Force a sort-merge join: dead letters compress so well that Spark would broadcast even a large set.
                dead_letters = dead_letters.join(
                    latest.hint("merge"), [*SOURCE_KEY_COLUMNS, "errors"], "left_anti"
                )
            output_df = repartition_by_day(
                dead_letters, _ARRIVAL_DAY, "kafka_ts", batch_rows, rejected, day_span
            )
            return append_parquet(
                output_df.select(*_STORAGE_SCHEMA.names, _ARRIVAL_DAY),
                self.days.location,
                [_ARRIVAL_DAY],
            )

    def stored(self, days: DayFilter | None = None) -> DataFrame:
        """Return every stored `letter` with its source position, unordered. This is cheaper than `read`."""
        return self.days.read(days).drop(_ARRIVAL_DAY)

    def read(self) -> DataFrame:
        """Return the latest dead letter for each source message."""
        stored = self.stored()
        window = GroupedWindow.by_sample(
            last_per_key(stored, SOURCE_KEY_COLUMNS, ["dlq_ts"]),
            [],
            ["dlq_ts", *SOURCE_KEY_COLUMNS],
            like=stored,
        )
        numbered = window.with_columns(place=row_number()).rows
        return numbered.select(
            (F.col("place") - 1).alias("dlq_offset"), "dlq_ts", "letter"
        )


def _batch_stats(
    messages: DataFrame,
) -> tuple[int, int | None, int | None, dict[int, int]]:
    """Return the message count, first arrival day, number of days spanned, and minimum offset per partition."""
    partition_stats = messages.groupBy("kafka_partition").agg(
        F.count("*").alias("count"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
        F.min("kafka_offset").alias("kafka_offset"),
    )
    start_position = F.when(
        all_of(map(F.isnotnull, KAFKA_POSITION_COLUMNS)),
        F.struct(*KAFKA_POSITION_COLUMNS),
    )
    first_day = F.unix_date(utc_date(F.min("first_ts")))
    last_day = F.unix_date(utc_date(F.max("last_ts")))
    min_offsets = F.map_from_entries(F.collect_list(start_position))
    return (
        partition_stats.coalesce(1)
        .agg(total("count"), first_day, last_day - first_day + 1, min_offsets)
        .first()
    )


@dataclass(frozen=True)
class TopicDeadLetterSink:
    """A sink that publishes dead letters as unkeyed messages to a single-partition topic.

    Topics don't support lookups, so a retried batch publishes duplicates; `deduplicate_dead_letters` removes them.
    """

    topic: Topic

    def send(self, rejected: DataFrame, source_topic: str, clock: datetime) -> int:
        messages = with_dead_letters(rejected, source_topic, clock).withColumns(
            {
                "msg_key": F.lit(None).cast("string"),
                "raw_value": F.col("letter").cast("binary"),
            }
        )
        return self.topic.publish(messages)

    def read(self) -> DataFrame:
        records = self.topic.read().select(
            "kafka_offset", "kafka_ts", F.col("raw_value").cast("string")
        )
        return records.toDF(*schemas.DEAD_LETTERS.names)
