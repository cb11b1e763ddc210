"""Intermediate results, kept under the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimgate.storage import Location, save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchFolder(Location):
    """A uniquely named folder owned by this run. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark,
            f"{_shared_folder(spark).rstrip('/')}/claimgate/{purpose}-{uuid.uuid4().hex}",
        )

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_inside(self, location: Location) -> None:
        """Delete a path that this run wrote inside the folder."""
        if not location.qualified.startswith(f"{self.qualified}/"):
            raise ValueError(f"{location} is not inside {self}")
        self._file_system.delete(location._hadoop_path, True)


_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scratch_folders")


def scratch(spark: SparkSession, purpose: str) -> Location:
    """Allocate a folder accessible to all executors. Outside a `scratch_scope`, it is retained for lazy reads."""
    folder = ScratchFolder(spark, purpose)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread allocated in the `with` block or decorated function.

    DataFrames that read from these folders must not outlive the scope.
    """
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage and reading them back.

    This truncates the lineage, survives executor loss, and gives the planner the actual data size, so it only
    broadcasts the result when it is small.
    """
    return save_table(rows, scratch(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return them with aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return them with the row count."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized, metrics["count"]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_dir().name


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="claimgate-", ignore_cleanup_errors=True)
