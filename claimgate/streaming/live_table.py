"""Base class for tables that are updated incrementally from a stream, with no cutoff for late records."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimgate.contracts.claims import ARRIVAL_ORDER
from claimgate.sources.stores import UpdateSink
from claimgate.storage import Location
from claimgate.streaming.runner import CheckpointMismatch, StreamSettings, running


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, keeping the first record to arrive.

    `dropDuplicates` alone would keep an arbitrary duplicate within a micro-batch, and a stream can't be sorted or
    aggregated twice. So each task first picks the earliest row per key in its partition, whose size is bounded by
    the batch limit. This runs once before the shuffle, to reduce skew from hot keys, and once after it.
    """
    sort_keys = [(name, "ascending") for name in ARRIVAL_ORDER]

    def deduplicate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches).sort_by(sort_keys)
            yield from table.take(
                pc.index_in(table[key].unique(), table[key])
            ).to_batches()

    repartitioned_df = df.mapInArrow(deduplicate_partition, df.schema).repartition(key)
    return repartitioned_df.mapInArrow(deduplicate_partition, df.schema).dropDuplicates(
        [key]
    )


class LiveTable(ABC):
    """A table of running aggregates per key, held in Spark's state store. Each micro-batch appends its updated rows.

    The aggregates are stored in the checkpoint, so a table accepts only the checkpoint that created it. If that is
    lost, rebuild the table from the topic in a new directory.
    """

    COLUMNS: ClassVar[str]
    KEYS: ClassVar[Sequence[str]]

    def __init__(self, location: Location):
        self.location = location
        self.sink = UpdateSink(
            location / "table", StructType.fromDDL(self.COLUMNS), self.KEYS
        )

    @abstractmethod
    def changes(self, validated_df: DataFrame) -> DataFrame:
        """Return an update-mode stream of the rows changed by each micro-batch of validated records."""

    def read(self) -> DataFrame:
        return self.sink.read().drop("batch")

    def following(
        self, validated_df: DataFrame, settings: StreamSettings
    ) -> AbstractContextManager[StreamingQuery]:
        """Update the table from a stream with an `errors` column for the duration of a `with` block."""
        saved_metadata = self.location / "stream.json"
        metadata = settings.checkpoint / "metadata"
        if saved_metadata.exists() and not (
            metadata.exists() and metadata.read_text() == saved_metadata.read_text()
        ):
            raise CheckpointMismatch(
                f"{self.location} was built with another checkpoint; rebuild it in a new folder"
            )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id + 1 in self.sink:
                raise CheckpointMismatch(
                    f"{settings.checkpoint} is older than {self.location}"
                )
            if not saved_metadata.exists():
                saved_metadata.create_text(metadata.read_text())
            self.sink.append(batch_id, batch_df)

        return running(self.changes(validated_df), append_batch, settings)

    def follow(self, validated_df: DataFrame, settings: StreamSettings) -> None:
        """Run `following` until the query is stopped or, with `settings.drain`, until the stream is drained."""
        with self.following(validated_df, settings) as query:
            query.awaitTermination()
