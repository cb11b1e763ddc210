"""Replay stored records as a stream, in their original arrival order."""

from __future__ import annotations

import math
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimgate.contracts.claims import ARRIVAL_ORDER
from claimgate.functions.times import floor_div
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.scratch import scratch
from claimgate.sources import schemas
from claimgate.sources.topics import StartingOffsets, filter_from_start_offsets
from claimgate.storage import Location, append_uncounted, read_parquet
from claimgate.streaming.runner import StreamSettings

BACKLOG_BATCH_ROWS = 500_000
"""Batches of this size drain a backlog much faster than those for live traffic, and are still small enough to cache."""

_ROWS_PER_FILE = 20_000


def with_arrival_index(df: DataFrame, row_count: int) -> DataFrame:
    """Add a `place` column with each record's zero-based index in arrival order. `row_count` is the size of `df`."""
    indexed_df = (
        GroupedWindow.by_sample(df, [], ARRIVAL_ORDER, count=row_count)
        .with_columns(place=row_number())
        .rows
    )
    return indexed_df.withColumn("place", F.col("place") - 1)


class Replay:
    """A streaming source that sorts records on the executors into one scratch directory per micro-batch.

    Spark's file source orders files only by modification time, so the directories are exposed to it one at a time.
    """

    def __init__(
        self,
        folder: Location,
        batch_limit: int = BACKLOG_BATCH_ROWS,
        schema: StructType = schemas.MESSAGES,
    ):
        """Create a replay whose `settings` store the checkpoint and progress log under `folder`."""
        self.settings = _settings(folder, max(1, batch_limit))
        self._schema = schema
        self._space = scratch(folder.spark, "replay")
        self._arriving = self._space / "arriving"
        self._arriving.make_folder()
        self._batches = self._played = 0

    def add(self, df: DataFrame) -> Self:
        """Enqueue records after those already added."""
        row_count = df.count()
        limit = self.settings.batch_limit
        indexed_df = with_arrival_index(df.select(*self._schema.names), row_count)
        batched_df = indexed_df.withColumn(
            "batch", self._batches + floor_div(F.col("place"), limit)
        ).drop("place")
        append_uncounted(
            batched_df,
            self._space / "sorted",
            ["batch"],
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
        self._batches += math.ceil(row_count / limit)
        self._show_next()
        return self

    def read(self) -> DataFrame:
        return read_parquet(self._space, self._schema, recursiveFileLookup="true")

    def stream(
        self, starting_offsets: StartingOffsets, batch_limit: int, checkpoint: Location
    ) -> DataFrame:
        if batch_limit < self.settings.batch_limit:
            raise ValueError(
                f"the records were sorted into batches of {self.settings.batch_limit}"
            )
        df = self._space.spark.readStream.schema(self._schema).parquet(
            f"{self._arriving}/*"
        )
        return filter_from_start_offsets(df, self, starting_offsets, checkpoint)

    def feed(self, query: StreamingQuery) -> None:
        """Feed all remaining batches to a running query. After a failure, resume from the unfinished batch."""
        while self._played < self._batches:
            query.processAllAvailable()
            (self._arriving / str(self._played)).move_to(
                self._space / f"sorted/batch={self._played}"
            )
            self._played += 1
            self._show_next()

    def rewind(self, folder: Location) -> Self:
        """Restart a completed replay with a new checkpoint under `folder`."""
        self.settings, self._played = _settings(folder, self.settings.batch_limit), 0
        self._show_next()
        return self

    def _show_next(self) -> None:
        next_batch_dir = self._space / f"sorted/batch={self._played}"
        if next_batch_dir.exists():
            next_batch_dir.move_to(self._arriving / str(self._played))


def _settings(folder: Location, batch_limit: int) -> StreamSettings:
    return StreamSettings(
        folder / "checkpoint",
        folder / "progress.jsonl",
        trigger_seconds=0,
        batch_limit=batch_limit,
    )
