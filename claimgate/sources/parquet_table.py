"""A claims table stored as plain Parquet files, partitioned by day."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from claimgate.contracts.claims import EVENT_ID
from claimgate.contracts.schema import Field
from claimgate.functions.times import utc_date
from claimgate.sources import schemas
from claimgate.sources.claims_table import EVENT_DAY, ClaimsTable
from claimgate.sources.day_folders import (
    DayPartitionedStore,
    DayFilter,
    repartition_by_day,
)
from claimgate.sources.locks import exclusively
from claimgate.storage import Location, append_parquet, empty_frame, read_parquet

ROW_ADDRESS = ("file_id", "row_index")
"""Columns that identify a row even among exact duplicates: a hash identifying its file, and its index in that file."""

_HIGH_CARDINALITY_COLUMNS = (
    EVENT_ID,
    "claim_id",
    "member_id",
    "claim_amount",
    "event_ts",
    "kafka_offset",
)
_FILE_LISTING_SCHEMA = schemas.with_day(schemas.BINARY_FILES, EVENT_DAY)
_MAX_COMMITS_TO_TRACE = 1000


def with_event_day(df: DataFrame) -> DataFrame:
    """Add the table's partition column."""
    return df.withColumn(EVENT_DAY, utc_date("event_ts"))


class ParquetClaimsTable(ClaimsTable):
    """A claims table readable by any Parquet reader. The hidden `_table` directory holds its schema and commit log.

    Appends are not atomic: Spark moves files into place one by one, so a reader may see a partial append and a crash
    may leave one. The next writer logs it as a commit, and retrying `insert_absent` adds only the missing rows.
    """

    def __init__(self, spark: SparkSession, location: str | Location):
        self.spark = spark
        self.location = Location(spark, location)
        self._notes = self.location / "_table"
        self._known_commits = 0

    @contextmanager
    def writing(self) -> Iterator[None]:
        with exclusively(self.days.location, on_entry=self._recover):
            yield

    def _recover(self) -> None:
        """Log any append interrupted by a crash, then complete and log any pending partition overwrites."""
        append_marker = self._notes / "begun"
        next_snapshot_id = self.last_snapshot_id + 1
        if append_marker.exists() and append_marker.read_text() == str(
            next_snapshot_id
        ):
            uncommitted_df = self.added_by(next_snapshot_id)
            self._record_commit(
                "append", uncommitted_df.count(), len(uncommitted_df.inputFiles())
            )
        for row_count, file_count in self.days.finish_replacements():
            self._record_commit("overwrite", row_count, file_count)

    def create(self, schema: StructType = schemas.CLAIMS_TABLE) -> Self:
        if not self._notes.count("columns-*.json"):
            self._declare(schema)
        return self

    @cached_property
    def schema(self) -> StructType:
        schema_files = self._notes.glob("columns-*.json")
        if schema_files:
            return StructType.fromJson(json.loads(schema_files[-1].read_text()))
        if not self.location.exists():
            raise FileNotFoundError(f"there is no claims table at {self.location}")
        return schemas.CLAIMS_TABLE

    @property
    def _repeating_columns(self) -> list[str]:
        return [
            name for name in self.schema.names if name not in _HIGH_CARDINALITY_COLUMNS
        ]

    def _declare(self, schema: StructType) -> None:
        version = self._notes.count("columns-*.json") + 1
        (self._notes / f"columns-{version:06d}.json").create_text(schema.json())
        self.schema = schema

    def _add_columns(self, fields: list[Field]) -> None:
        # Spark's Parquet reader uses the EXISTS_DEFAULT metadata to fill in a column that is missing from a file.
        new_fields = [
            StructField(
                f.name,
                f.spark_type,
                metadata={} if f.default is None else {"EXISTS_DEFAULT": f.default_sql},
            )
            for f in fields
        ]
        current = self.schema
        lineage_index = current.names.index(schemas.LINEAGE.names[0])
        self._declare(
            StructType(
                current.fields[:lineage_index]
                + new_fields
                + current.fields[lineage_index:]
            )
        )

    @property
    def days(self) -> DayPartitionedStore:
        return DayPartitionedStore(self.location, self.schema, EVENT_DAY)

    def read(self, days: DayFilter | None = None) -> DataFrame:
        return self.days.read(days).drop(EVENT_DAY)

    def read_with_addresses(self) -> DataFrame:
        """Read all rows with their `event_day` and `ROW_ADDRESS` columns."""
        df = self.spark.read.schema(schemas.with_day(self.schema, EVENT_DAY)).parquet(
            self.location.path
        )
        address_columns = (
            F.xxhash64(EVENT_DAY, "_metadata.file_name"),
            F.col("_metadata.row_index"),
        )
        return df.withColumns(dict(zip(ROW_ADDRESS, address_columns, strict=True)))

    def added_by(self, *snapshot_ids: int) -> DataFrame:
        """Read the data files written by the given append commits. Files that were since replaced are not included."""
        prefixes = ",".join(map(_file_prefix, snapshot_ids))
        return read_parquet(
            self.location, self.schema, pathGlobFilter=f"{{{prefixes}}}-*"
        ).drop(EVENT_DAY)

    def open_archive(self, location: Location) -> ParquetClaimsTable:
        """Open or create the archive table for old rows. From then on, `stored_ids` includes its event IDs."""
        archive = ParquetClaimsTable(self.spark, location).create(self.schema)
        pointer_file = self._notes / "archive"
        if not pointer_file.exists():
            pointer_file.create_text(location.qualified)
        if pointer_file.read_text() != location.qualified:
            raise ValueError(f"the table's archive is {pointer_file.read_text()}")
        if archive.schema != self.schema:
            archive._declare(self.schema)
        return archive

    @property
    def tiers(self) -> dict[str, ParquetClaimsTable]:
        """The storage tiers by name: this `table`, and its `archive` if it has one."""
        pointer_file = self._notes / "archive"
        archive = (
            {"archive": ParquetClaimsTable(self.spark, pointer_file.read_text())}
            if pointer_file.exists()
            else {}
        )
        return {"table": self} | archive

    def stored_ids(self, days: DayFilter | None = None) -> DataFrame:
        table_ids_df, *archive_ids_dfs = (
            tier.read(days).select(EVENT_ID) for tier in self.tiers.values()
        )
        return table_ids_df.union(*archive_ids_dfs) if archive_ids_dfs else table_ids_df

    def ids_added_since(self, snapshot_id: int | None) -> DataFrame | None:
        """Return the stored event IDs added after `snapshot_id`, or None if there are none.

        The result may also include older IDs. If `snapshot_id` is None, all stored IDs are returned.
        """
        last_id = self.last_snapshot_id
        if snapshot_id is None or last_id - snapshot_id > _MAX_COMMITS_TO_TRACE:
            return self.stored_ids() if last_id or self.location.holds_data() else None
        append_commit_ids = []
        for commit_id in range(snapshot_id + 1, last_id + 1):
            commit = json.loads(self._commit(commit_id).read_text())
            if append_commit_ids and commit["commit_kind"] == "overwrite":
                return self.stored_ids()
            if commit["commit_kind"] == "append" and commit["added_records"]:
                append_commit_ids.append(commit_id)
        return (
            self.added_by(*append_commit_ids).select(EVENT_ID)
            if append_commit_ids
            else None
        )

    def withdraw_ids(self, df: DataFrame) -> None:
        """Record that the event IDs in `df` are about to be deleted, so that streams can ingest them again."""
        append_parquet(df.select(EVENT_ID).distinct(), self._notes / "withdrawn")

    def has_withdrawn_any(self, events_df: DataFrame) -> bool:
        ids_df = events_df.select(EVENT_ID)
        withdrawn_dir = self._notes / "withdrawn"
        return (
            withdrawn_dir.exists()
            and not ids_df.join(
                read_parquet(withdrawn_dir, ids_df.schema), EVENT_ID, "left_semi"
            ).isEmpty()
        )

    def day_sizes(self) -> DataFrame:
        """Return the current file count and size in bytes of each `event_day` partition, without opening any files."""
        reader = self.spark.read.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        files_df = (
            reader.load(self.location.path)
            if self.location.holds_data()
            else empty_frame(self.spark, _FILE_LISTING_SCHEMA)
        )
        return files_df.groupBy(EVENT_DAY).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def append(
        self,
        df: DataFrame,
        batch_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> int:
        return self.append_as_arranged(
            repartition_by_day(df, EVENT_DAY, "event_ts", batch_rows, like)
        )

    def append_as_arranged(self, df: DataFrame) -> int:
        """Append rows that already have `event_day`, writing one file per day from each Spark partition of `df`."""
        observation = Observation()
        file_id = F.xxhash64(F.spark_partition_id(), EVENT_DAY)
        observed_df = df.withColumn("file_id", file_id).observe(
            observation, F.size(F.collect_set("file_id")).alias("files")
        )
        output_df = observed_df.select(*self.schema.names, EVENT_DAY)
        with self.writing():
            snapshot_id = self.last_snapshot_id + 1
            (self._notes / "begun").write_text(str(snapshot_id))
            write_options = {"mapreduce.output.basename": _file_prefix(snapshot_id)}
            row_count = append_parquet(
                output_df,
                self.location,
                [EVENT_DAY],
                self._repeating_columns,
                **write_options,
            )
            self._record_commit("append", row_count, observation.get["files"])
        return row_count

    def replace_days(
        self, df: DataFrame, expected_row_counts: Mapping[str, int]
    ) -> None:
        """Overwrite the day partitions listed in `expected_row_counts` with `df`.

        `df` must have been read in the same `writing` block.
        """
        with self.writing():
            self.days.prepare_replacement(
                df, expected_row_counts, self._repeating_columns
            )
            self._recover()

    def commits(self) -> DataFrame | None:
        if not self._notes.exists():
            return None
        if not self.last_snapshot_id:
            return empty_frame(self.spark, schemas.COMMITS)
        return self.spark.read.schema(schemas.COMMITS).json(f"{self._notes}/commits")

    @property
    def last_snapshot_id(self) -> int:
        """The latest snapshot ID, or 0 for a new table. IDs start at 1.

        Uses exponential search to avoid listing the commit files.
        """
        last_id, step = self._known_commits, 1
        while step:
            last_id, step = (
                (last_id + step, 2 * step)
                if self._commit(last_id + step).exists()
                else (last_id, step // 2)
            )
        self._known_commits = last_id
        return last_id

    def _commit(self, snapshot_id: int) -> Location:
        return self._notes / f"commits/{snapshot_id:012d}.json"

    def _record_commit(self, kind: str, row_count: int, file_count: int) -> None:
        parent_id = self.last_snapshot_id
        values = (
            parent_id + 1,
            parent_id or None,
            datetime.now(UTC).isoformat(),
            kind,
            row_count or None,
            file_count or None,
        )
        self._commit(parent_id + 1).create_text(
            json.dumps(dict(zip(schemas.COMMITS.names, values, strict=True)))
        )


def _file_prefix(snapshot_id: int) -> str:
    return f"part-s{snapshot_id}"
