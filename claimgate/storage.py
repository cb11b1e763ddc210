"""Path and Parquet I/O helpers for any file system that Spark can access."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_SETTINGS_ROWS = 100_000

_DICTIONARY_OPTION = "parquet.enable.dictionary"


class _FileSystem:
    """A Hadoop file system handle with a cached reference to the JVM `Path` class."""

    def __init__(self, spark: SparkSession, path: str):
        self.path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        fs = self.path_of(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Use the raw local file system because the checksum wrapper does not support append.
        self.api = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        hadoop: _FileSystem | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = hadoop or (
            path._hadoop
            if isinstance(path, Location)
            else _FileSystem(spark, self.path)
        )
        self._file_system = self._hadoop.api

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self._hadoop)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0] or ".", self._hadoop)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, which resolves the same way on every machine."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @cached_property
    def _hadoop_path(self):
        return self._hadoop.path_of(self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def holds_data(self) -> bool:
        """Return whether this is a data file, or a directory with at least one entry that is not hidden from Spark."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return any(
            not status.getPath().getName().startswith(("_", ".")) for status in statuses
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match `pattern`, sorted by path."""
        paths = sorted(match.getPath().toString() for match in self._matches(pattern))
        return [Location(self.spark, path, self._hadoop) for path in paths]

    def count(self, pattern: str) -> int:
        """Count the `glob` matches without fetching their paths."""
        return len(self._matches(pattern))

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def move_to(self, target: Location) -> None:
        """Rename to `target`, whose parent directory must exist."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def modification_times(self) -> dict[str, int]:
        """Return each entry's modification time in milliseconds, according to the storage system's clock.

        Intended for small directories.
        """
        statuses = self._file_system.listStatus(self._hadoop_path)
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_text(self, text: str) -> None:
        """Create or overwrite a file. This is not atomic: a crash may leave the file empty."""
        _write_and_close(self._file_system.create(self._hadoop_path, True), text)

    @property
    def can_append(self) -> bool:
        """Whether the file system supports appending to files. False on object stores."""
        return self._file_system.hasPathCapability(
            self._hadoop_path, "fs.capability.paths.append"
        )

    def append_text(self, text: str) -> None:
        _write_and_close(self._file_system.append(self._hadoop_path), text)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def constant_frame(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Return a DataFrame with one row per value. Union it with a report's input to keep empty groups in the report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def collect_settings(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small set of configuration rows, such as contracts or starting offsets, to the driver.

    Raises `ValueError` if there are more than `MAX_SETTINGS_ROWS`.
    """
    collected_rows = rows.take(MAX_SETTINGS_ROWS + 1)
    if len(collected_rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"expected at most {MAX_SETTINGS_ROWS} {description}")
    return collected_rows


def read_parquet(folder: Location, schema: StructType, **options: str) -> DataFrame:
    """Read a Parquet directory, returning an empty DataFrame if it has no data yet."""
    if not folder.holds_data():
        return empty_frame(folder.spark, schema)
    return folder.spark.read.schema(schema).options(**options).parquet(folder.path)


def parquet_writer(rows: DataFrame, repeating: Iterable[str] = ()) -> DataFrameWriter:
    """Return a Parquet writer that dictionary-encodes only the low-cardinality columns listed in `repeating`.

    For IDs, timestamps and amounts, Parquet would spend a third of the write time on a dictionary it then discards.
    """
    options = {_DICTIONARY_OPTION: "false"} | {
        f"{_DICTIONARY_OPTION}#{name}": "true" for name in repeating
    }
    return rows.write.format("parquet").options(**options)


def save_table(rows: DataFrame, folder: Location) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    parquet_writer(rows).save(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def append_parquet(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    repeating: Iterable[str] = (),
    **options: object,
) -> int:
    """Append rows to a Parquet directory and return the row count."""
    observation = Observation()
    append_uncounted(
        rows.observe(observation, F.count("*").alias("rows")),
        folder,
        partition_by,
        repeating,
        **options,
    )
    return observation.get["rows"]


def append_uncounted(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    repeating: Iterable[str] = (),
    **options: object,
) -> None:
    """Append rows to a Parquet directory without counting them, which saves several kilobytes per task result."""
    writer = parquet_writer(rows, repeating).options(**options)
    # With the default attempt ID of 0, a retry would also commit task output left behind by a crashed job.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )
    writer.mode("append").partitionBy(*partition_by).save(folder.path)
