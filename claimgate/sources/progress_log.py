"""Write, read and parse the streaming progress log, which has one JSON line per micro-batch.

On storage without append support, the log is a directory of single-line files.
"""

from __future__ import annotations

import json
import math
import threading
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    VariantType,
)
from pyspark.sql.streaming import StreamingQueryListener

from claimgate.functions.strict_text import parse_json_integer, with_json_object
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.sources import schemas
from claimgate.storage import Location

TOTAL_PHASE = "triggerExecution"
"""The phase that spans a whole micro-batch."""

_LINE_FILE_SUFFIX = ".line"
_LINE_SCHEMA = schemas.struct_of(
    ts=DoubleType(),
    batch_id=LongType(),
    num_input_rows=LongType(),
    input_rows_per_sec=DoubleType(),
    processed_rows_per_sec=DoubleType(),
    duration_ms=MapType(StringType(), VariantType()),
)


class ProgressRecorder(StreamingQueryListener):
    """Appends one log line per micro-batch of the named query, ignoring all other progress events."""

    def __init__(self, log_location: Location, query_name: str):
        self._log = log_location
        self._query_name = query_name
        self._run_id = None
        self._counts: dict[int, int] = {}
        self.finished = threading.Event()
        """Set when the query terminates. Events are delivered in order, so the last line has been written by then."""

    def note_count(self, batch_id: int, row_count: int) -> None:
        """Override the row count logged for a batch. Spark double-counts rows that are reread after executor loss."""
        self._counts[batch_id] = row_count

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId
            if not self._log.can_append:
                self._log.make_folder()
            elif not self._log.exists():
                self._log.create_text("")

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self._run_id and "addBatch" in progress.durationMs:
            row_count = self._counts.pop(progress.batchId, progress.numInputRows)
            rates = (
                (
                    rate * row_count / max(1, progress.numInputRows)
                    if math.isfinite(rate)
                    else None
                )
                for rate in (
                    progress.inputRowsPerSecond,
                    progress.processedRowsPerSecond,
                )
            )
            values = (
                time.time(),
                progress.batchId,
                row_count,
                *rates,
                progress.durationMs,
            )
            line = json.dumps(dict(zip(_LINE_SCHEMA.names, values, strict=True))) + "\n"
            if self._log.can_append:
                self._log.append_text(line)
            else:
                (self._log / f"{time.time_ns()}{_LINE_FILE_SUFFIX}").write_text(line)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.finished.set()


def read_progress_lines(spark: SparkSession, location: str | Location) -> DataFrame:
    """Read a log file, or every log in a directory, as numbered lines with the `schemas.PROGRESS_LINES` columns."""
    file_name = F.col("_metadata.file_name")
    dir_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    lines_df = spark.read.text(
        str(location), lineSep="\n", recursiveFileLookup=True
    ).select(
        F.when(file_name.endswith(_LINE_FILE_SUFFIX), dir_name)
        .otherwise(file_name)
        .alias("log_name"),
        file_name,
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place_in_split"),
        F.col("value").alias("line_text"),
    )
    log_window = GroupedWindow.by_sample(
        lines_df, ["log_name"], ["file_name", "split_start", "place_in_split"]
    )
    return log_window.with_columns(line_no=row_number()).rows.select(
        *schemas.PROGRESS_LINES.names
    )


def parse_progress(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each log line into a typed row.

    A line is flagged `is_batch` if it is exactly one JSON object; any other non-blank line is flagged `malformed`.
    Missing, wrongly typed and non-finite fields become null, and `duration_ms` keeps only its integer entries.
    With `strict`, a malformed line fails the job instead of being flagged.
    """
    body = F.col("_body")
    is_malformed = body.isNull() & F.col("line_text").rlike(r"\S")
    parsed_df = with_json_object(
        lines_df, "_body", "line_text", _LINE_SCHEMA, allow_nan=True
    )
    if strict:
        error_message = F.format_string(
            "line %d of %s is not a JSON object", "line_no", "log_name"
        )
        parsed_df = parsed_df.filter(
            F.assert_true(~is_malformed, error_message).isNull()
        )
    return parsed_df.select(
        "log_name",
        "line_no",
        body.isNotNull().alias("is_batch"),
        is_malformed.alias("malformed"),
        *(
            _clean_value(body[field.name], field.dataType).alias(field.name)
            for field in _LINE_SCHEMA
        ),
    )


def _clean_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return F.when(F.abs(value) < math.inf, value)
    if isinstance(data_type, MapType):
        return F.map_filter(
            F.transform_values(value, lambda _, ms: parse_json_integer(ms)),
            lambda _, ms: ms.isNotNull(),
        )
    return value
