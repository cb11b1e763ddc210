"""Start, monitor and stop a checkpointed streaming query."""

from __future__ import annotations

import logging
import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimgate.scratch import scratch_scope
from claimgate.session import changed_settings, default_settings
from claimgate.sources.progress_log import ProgressRecorder
from claimgate.sources.topics import Source, StartingOffsets
from claimgate.storage import Location

TRIGGER_SECONDS = 5
BATCH_LIMIT = 50_000

_LISTENER_TIMEOUT_SECONDS = 120
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 100_000

# State keys never expire, so use RocksDB to keep the state off the JVM heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on start. The config is temporarily overridden for that, so starts are serialized.
_start_lock = threading.Lock()

log = logging.getLogger(__name__)


class CheckpointMismatch(RuntimeError):
    """A checkpoint's state is inconsistent with its target table. Continuing would lose records."""


@dataclass(frozen=True)
class StreamSettings:
    """A stream's checkpoint and progress log locations, starting offsets, trigger and rate limit."""

    checkpoint: Location
    progress_log: Location | None = None
    start: StartingOffsets = "earliest"
    trigger_seconds: float = TRIGGER_SECONDS
    batch_limit: int = BATCH_LIMIT
    drain: bool = False
    """Use the availableNow trigger: process the topic's current data without pausing between batches, then stop."""
    partitions: int | None = None
    """Overrides `shuffle_width`, for a cluster that will grow. A checkpoint keeps its initial state partition count."""

    def read(self, source: Source) -> DataFrame:
        return source.stream(self.start, self.batch_limit, self.checkpoint)

    def shuffle_width(self, spark: SparkSession) -> int:
        """Return the partition count for micro-batches and state: one per core, or more if the batch limit needs it.

        The session's shuffle partition count is only an upper bound, as it is sized for whole tables. Spark never
        coalesces a stateful stream's partitions, so each one costs several tasks and a state commit per micro-batch.
        """
        required = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.batch_limit / _ROWS_PER_PARTITION),
        )
        return self.partitions or min(
            required, int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )


def get_batch_parallelism(batch_df: DataFrame) -> int:
    """Return the task count for a micro-batch: the stream's shuffle partition count, or the core count if larger."""
    spark = batch_df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


@contextmanager
def running(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], int | None],
    settings: StreamSettings,
) -> Iterator[StreamingQuery]:
    """Run the stream for the duration of a `with` block. On exit, stop it and wait for its progress log to complete.

    `handle_batch` receives each micro-batch and its id, and returns the input row count if it computed one.
    """
    spark = stream.sparkSession
    query_name = f"claimgate-{uuid.uuid4().hex}"
    recorder = (
        ProgressRecorder(settings.progress_log, query_name)
        if settings.progress_log
        else None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            row_count = handle_batch(batch_df, batch_id)
        if recorder and row_count is not None:
            recorder.note_count(batch_id, row_count)

    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": f"{settings.trigger_seconds:.3f} seconds"}
    )
    writer = (
        stream.writeStream.queryName(query_name)
        .outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with ExitStack() as cleanup:
        if recorder:
            spark.streams.addListener(recorder)
            cleanup.callback(spark.streams.removeListener, recorder)
        with (
            _start_lock,
            default_settings(spark, _ROCKSDB_SETTINGS),
            changed_settings(
                spark, {_SHUFFLE_PARTITIONS: str(settings.shuffle_width(spark))}
            ),
        ):
            query = writer.start(checkpointLocation=settings.checkpoint.path)
        try:
            yield query
        finally:
            query.stop()
            if recorder and not recorder.finished.wait(_LISTENER_TIMEOUT_SECONDS):
                log.warning("%s may lack its last lines", settings.progress_log)
