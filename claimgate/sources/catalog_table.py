"""Claims tables backed by a Spark catalog, for deployments that use Iceberg or a metastore."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgate.contracts.claims import EVENT_ID
from claimgate.contracts.schema import Field
from claimgate.sources import schemas
from claimgate.sources.claims_table import EVENT_DAY, ClaimsTable, DedupHorizon
from claimgate.sources.day_folders import DayFilter, repartition_by_day
from claimgate.sources.locks import exclusively
from claimgate.storage import Location


class CatalogClaimsTable(ClaimsTable):
    """A Parquet table in the session catalog, partitioned by `event_day`. It has no commit history."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def _sql(self, statement: str, name: str | None = None) -> DataFrame:
        return self.spark.sql(statement, args={"name": name or self.name})

    def _definition(self, columns_ddl: str) -> str:
        return f"({columns_ddl}, {EVENT_DAY} DATE) USING parquet PARTITIONED BY ({EVENT_DAY})"

    def create(self, schema: StructType = schemas.CLAIMS_TABLE) -> Self:
        namespace = self.name.rpartition(".")[0]
        if namespace:
            self._sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", namespace)
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {self._definition(schema.toDDL())}"
        )
        return self

    def writing(self) -> AbstractContextManager[None]:
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").filter(
            "col_name = 'Location'"
        )
        return exclusively(Location(self.spark, details.first()["data_type"]))

    @property
    def schema(self) -> StructType:
        return self.spark.table(self.name).drop(EVENT_DAY).schema

    def _add_columns(self, fields: list[Field]) -> None:
        column_definitions = (
            f"`{f.name}` {f.spark_type.simpleString()}"
            + ("" if f.default is None else f" DEFAULT {f.default_sql}")
            for f in fields
        )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({', '.join(column_definitions)})"
        )

    def read(self, days: DayFilter | None = None) -> DataFrame:
        # Micro-batches write through a cloned session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (self._within(df, days) if days else df).drop(EVENT_DAY)

    def _within(self, df: DataFrame, days: DayFilter) -> DataFrame:
        return df.filter(days.hold_date(F.col(EVENT_DAY)))

    def _arranged(
        self, df: DataFrame, batch_rows: int | None, like: DataFrame | None
    ) -> DataFrame:
        return repartition_by_day(df, EVENT_DAY, "event_ts", batch_rows, like)

    def append(
        self,
        df: DataFrame,
        batch_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> int:
        observation = Observation()
        repartitioned = self._arranged(df.select(*self.schema.names), batch_rows, like)
        repartitioned.observe(observation, F.count("*").alias("rows")).write.insertInto(
            self.name
        )
        return observation.get["rows"]

    def commits(self) -> DataFrame | None:
        return None


class IcebergClaimsTable(CatalogClaimsTable):
    """An Iceberg table with atomic commits and hidden partitioning by day. Requires the Iceberg Spark runtime."""

    def _definition(self, columns_ddl: str) -> str:
        return f"({columns_ddl}) USING iceberg PARTITIONED BY (days(event_ts))"

    def _within(self, df: DataFrame, days: DayFilter) -> DataFrame:
        return df.filter(days.hold_time(F.col("event_ts")))

    def _arranged(
        self, df: DataFrame, batch_rows: int | None, like: DataFrame | None
    ) -> DataFrame:
        return df

    def writing(self) -> AbstractContextManager[None]:
        """Skip locking. Iceberg rejects a merge if a concurrent writer has added conflicting rows."""
        return nullcontext()

    def insert(
        self,
        new_rows: DataFrame,
        batch_rows: int | None = None,
        like: DataFrame | None = None,
    ) -> int:
        return self._merge(new_rows, F.lit(True))

    def insert_absent(
        self,
        events: DataFrame,
        clock: datetime,
        horizon: DedupHorizon | None = None,
        batch_rows: int | None = None,
    ) -> int:
        target_ts = F.col(f"{self.name}.event_ts")
        target_filter = (
            horizon.days_to_search(events, clock).hold_time(target_ts)
            if horizon
            else F.lit(True)
        )
        return self._merge(self.new_rows(events, events.limit(0), clock), target_filter)

    def _merge(self, source_df: DataFrame, target_filter: Column) -> int:
        """Insert unmatched rows in a single MERGE. The returned count includes rows added by concurrent writers."""
        count_before = self.read().count()
        merge_condition = (
            F.col(f"incoming.{EVENT_ID}") == F.col(f"{self.name}.{EVENT_ID}")
        ) & target_filter
        source_df.alias("incoming").mergeInto(
            self.name, merge_condition
        ).whenNotMatched().insertAll().merge()
        return self.read().count() - count_before

    def commits(self) -> DataFrame:
        added_counts = [
            F.col("summary")[f"added-{metric}"].try_cast("bigint")
            for metric in ("records", "data-files")
        ]
        snapshots = self.spark.table(f"{self.name}.snapshots")
        history = snapshots.select(
            "snapshot_id", "parent_id", "committed_at", "operation", *added_counts
        )
        return history.toDF(*schemas.COMMITS.names)
