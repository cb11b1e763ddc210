"""Day-partitioned storage. Reads can prune partitions without listing their files."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS
from claimgate.functions.columns import any_of, translate
from claimgate.functions.times import SECONDS_PER_DAY, utc_date
from claimgate.sources import schemas
from claimgate.storage import Location, append_parquet, empty_frame, read_parquet

SMALL_BATCH_ROWS = 200_000

_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_SMALL_BATCH_WRITERS = 16
_SHARDS_PER_CORE = 4


def to_epoch_day(day: date) -> int:
    """Convert a date to the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


@dataclass(frozen=True)
class DayFilter:
    """A filter matching all UTC days from `since` onward, plus the earlier days in `also`. Values are epoch days."""

    since: int
    also: frozenset[int] = frozenset()

    def __contains__(self, number: int) -> bool:
        return number >= self.since or number in self.also

    def hold_date(self, day: Column) -> Column:
        epoch_day = F.unix_date(day)
        return (epoch_day >= self.since) | epoch_day.isin(*self.also)

    def hold_time(self, ts: Column) -> Column:
        """Express the filter as timestamp range predicates, which a table format can use for partition pruning."""

        def day_start(number: int) -> Column:
            return F.timestamp_seconds(F.lit(number * SECONDS_PER_DAY))

        return (ts >= day_start(self.since)) | any_of(
            (ts >= day_start(n)) & (ts < day_start(n + 1)) for n in self.also
        )


@dataclass(frozen=True)
class DayPartitionedStore:
    """A single-schema Parquet dataset partitioned by day, with crash-recoverable partition replacement."""

    location: Location
    schema: StructType
    day_column: str

    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the dataset with its partition column, optionally filtered to `days`."""
        read_schema = schemas.with_day(self.schema, self.day_column)
        spark = self.location.spark
        if days is None:
            return read_parquet(self.location, read_schema)
        folders = self.location.glob(f"{self.day_column}=*")
        paths = [
            folder.path
            for folder in folders
            if _partition_may_match(days, folder.name.partition("=")[2])
        ]
        if not paths:
            return empty_frame(spark, read_schema)
        rows = (
            spark.read.schema(read_schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )
        return rows.filter(days.hold_date(F.col(self.day_column)))

    @property
    def folder_name(self) -> Column:
        """An expression for each row's partition folder name."""
        day = F.nvl(F.col(self.day_column).cast("string"), F.lit(_NULL_DAY))
        return F.concat(F.lit(f"{self.day_column}="), day)

    def count(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` per partition, keyed by `folder_name`."""
        return dict(
            rows.groupBy(self.day_column)
            .count()
            .select(self.folder_name, "count")
            .collect()
        )

    @property
    def replaced(self) -> Location:
        """The folder that retains replaced files, hidden from readers, until their owner deletes them."""
        return self.location / "_replaced"

    def prepare_replacement(
        self,
        rows: DataFrame,
        expected_counts: Mapping[str, int],
        dictionary_columns: Iterable[str] = (),
    ) -> None:
        """Stage `rows`, validate their counts, and record a pending replacement of the partitions in `expected_counts`."""
        staging_dir = self.replaced / uuid.uuid4().hex
        staged = DayPartitionedStore(staging_dir / "new", self.schema, self.day_column)
        append_parquet(
            rows.select(*self.schema.names, self.day_column),
            staged.location,
            [self.day_column],
            dictionary_columns,
        )
        if staged.count(staged.read()) != {
            folder: count for folder, count in expected_counts.items() if count
        }:
            raise RuntimeError(
                f"the files in {staging_dir} don't hold the expected rows; the table was left as it is"
            )
        manifest = {
            "rows": dict(expected_counts),
            "files": staged.location.count("*/part-*"),
        }
        (staging_dir / "pending.json").create_text(json.dumps(manifest))

    def replace(self, rows: DataFrame, expected_counts: Mapping[str, int]) -> None:
        self.prepare_replacement(rows, expected_counts)
        self.finish_replacements()

    def finish_replacements(self) -> list[tuple[int, int]]:
        """Commit pending replacements and return the row and file counts of each.

        Every step is idempotent, even where a crash can leave a folder partially moved, as on an object store.
        """
        committed = []
        for manifest_path in self.replaced.glob("*/pending.json"):
            staging_dir = manifest_path.parent
            manifest = json.loads(manifest_path.read_text())
            if not (staging_dir / "cleared").exists():
                backup_dir = staging_dir / f"old-{uuid.uuid4().hex}"
                backup_dir.make_folder()
                for folder in manifest["rows"]:
                    _move_folder(self.location / folder, backup_dir / folder)
                (staging_dir / "cleared").create_text("")
            for folder in manifest["rows"]:
                _move_folder(staging_dir / "new" / folder, self.location / folder)
            manifest_path.move_to(staging_dir / "done.json")
            committed.append((sum(manifest["rows"].values()), manifest["files"]))
        return committed


def _move_folder(source: Location, target: Location) -> None:
    """Move a folder, resuming a partial move if the target already exists."""
    if target.exists():
        for file in source.glob("*"):
            if not (target / file.name).exists():
                file.move_to(target / file.name)
    elif source.exists():
        source.move_to(target)


def repartition_by_day(
    rows: DataFrame,
    day_column: str,
    time_column: str,
    batch_rows: int | None,
    like: DataFrame | None = None,
    day_span: int | None = None,
) -> DataFrame:
    """Add the UTC date of `time_column` and repartition up to `batch_rows` rows to write few files per day.

    Small batches are repartitioned by day, because opening files dominates their write time. In larger batches,
    skewed days are salted, and Spark splits any partition that is still too large. Skew is measured on `like`, if
    given: a DataFrame distributed like `rows` but cheaper to scan. `day_span` is an optional upper bound on the
    number of days, used to avoid empty write tasks for small batches.
    """
    with_day = rows.withColumn(day_column, utc_date(time_column))
    if batch_rows is None:
        return with_day.hint("rebalance", day_column)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if batch_rows <= SMALL_BATCH_ROWS:
        return with_day.repartition(
            min(cores, _SMALL_BATCH_WRITERS, day_span or cores), day_column
        )

    num_writers = _SHARDS_PER_CORE * cores
    day_key = F.xxhash64(utc_date(time_column))
    shard_size = max(SMALL_BATCH_ROWS / 4, batch_rows / num_writers)
    shard_counts = (
        (rows if like is None else like)
        .groupBy(day_key)
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    )
    # The collect is bounded: fewer than `num_writers` days can exceed `shard_size` rows.
    skewed_days = dict(shard_counts.filter(F.col("shards") > 1).collect())
    salted = with_day.withColumn(
        "_shard",
        F.pmod(F.xxhash64(*KAFKA_POSITION_COLUMNS), translate(day_key, skewed_days)),
    )
    # The rebalance hint requires adaptive query execution, which is always disabled in stateful streams.
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        # Assign shards round-robin. Hash partitioning would give some tasks several shards and leave most empty.
        start_ids = dict(
            zip(skewed_days, accumulate(skewed_days.values(), initial=0), strict=False)
        )
        partition_id = F.coalesce(
            translate(day_key, start_ids) + F.col("_shard"),
            F.unix_date(day_column),
            F.lit(0),
        )
        return salted.repartitionById(
            max(cores, math.ceil(batch_rows / shard_size)), partition_id.cast("int")
        ).drop("_shard")
    return salted.hint("rebalance", 4 * num_writers, day_column, "_shard").drop(
        "_shard"
    )


def _partition_may_match(days: DayFilter, partition_value: str) -> bool:
    try:
        return to_epoch_day(date.fromisoformat(partition_value)) in days
    except ValueError:
        # Defer to Spark's filter for the null partition and years outside Python's date range.
        return True
