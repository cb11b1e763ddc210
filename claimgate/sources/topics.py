"""Message topics, backed by Kafka or by Parquet files for deployments without a broker."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS, TOPIC
from claimgate.functions.columns import any_of, translate
from claimgate.operators.groups import GroupedWindow, row_number
from claimgate.scratch import materialize, materialize_with_count, scratch_scope
from claimgate.sources import schemas
from claimgate.storage import Location, append_parquet, collect_settings, read_parquet

StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]
"""The starting position of a new stream. A mapping gives the starting offset of each partition."""

SEGMENT_ROWS = 5_000


class Source(Protocol):
    """A source of records with a partition, offset and arrival timestamp. Messages follow `schemas.MESSAGES`."""

    def read(self) -> DataFrame:
        """Read all retained records as a batch."""

    def stream(
        self, starting_offsets: StartingOffsets, batch_limit: int, checkpoint: Location
    ) -> DataFrame:
        """Read the records as a stream, with at most `batch_limit` per micro-batch.

        `starting_offsets` applies only to a new checkpoint; an existing one resumes where it stopped.
        """


class Topic(Source, Protocol):
    """A named, writable source of messages."""

    name: str

    def publish(self, messages_df: DataFrame) -> int:
        """Publish each row's `msg_key` and `raw_value`, and return the message count."""

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the currently retained messages, for jobs that read them more than once."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package."""

    spark: SparkSession
    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    """Additional options for Spark's Kafka connector, such as credentials or `failOnDataLoss`."""

    def _options(self, **defaults: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        messages_df = kafka_df.select(
            F.col("key").cast("string"), "value", "partition", "offset", "timestamp"
        )
        return messages_df.toDF(*schemas.MESSAGES.names)

    def _reading(self, **defaults: object) -> dict[str, object]:
        # Without minPartitions, one task reads each Kafka partition, so skew from a hot key delays every batch.
        return self._options(
            subscribe=self.name,
            minPartitions=self.spark.sparkContext.defaultParallelism,
            **defaults,
        )

    def read(self) -> DataFrame:
        return self._as_messages(
            self.spark.read.load(format="kafka", **self._reading())
        )

    def stream(
        self, starting_offsets: StartingOffsets, batch_limit: int, checkpoint: Location
    ) -> DataFrame:
        offsets = (
            starting_offsets
            if isinstance(starting_offsets, str)
            else json.dumps({self.name: dict(starting_offsets)})
        )
        options = self._reading(
            startingOffsets=offsets,
            maxOffsetsPerTrigger=batch_limit,
            failOnDataLoss=True,
        )
        return self._as_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages_df: DataFrame) -> int:
        observation = Observation()
        kafka_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("raw_value").alias("value")
        )
        observed_df = kafka_df.observe(observation, F.count("*").alias("messages"))
        observed_df.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )
        return observation.get["messages"]

    def snapshot(self) -> DataFrame:
        return materialize(self.read())


class FileTopic:
    """A topic stored as Parquet files, for deployments without a broker. Concurrent writers are not supported.

    Each file holds at most `segment_rows` messages, so the batch limit is enforced as a limit on files. Streams read
    files in write order; the order of files within a single write is undefined.
    """

    def __init__(
        self, spark: SparkSession, location: str | Location, name: str = TOPIC
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.name = name

    def create(
        self, segment_rows: int = SEGMENT_ROWS, partitions: int = 6
    ) -> FileTopic:
        """Create the topic if it does not exist."""
        settings_file = self.location / "_topic.json"
        if not settings_file.exists():
            settings_file.create_text(
                json.dumps({"segment_rows": segment_rows, "partitions": partitions})
            )
        return self

    @cached_property
    def _settings(self) -> dict:
        settings_file = self.location / "_topic.json"
        if not settings_file.exists():
            raise FileNotFoundError(f"there is no topic at {self.location}")
        return json.loads(settings_file.read_text())

    def read(self) -> DataFrame:
        """Read all messages as a batch. Also works on a plain topic export, which can't be streamed or written to."""
        if not self.location.exists():
            raise FileNotFoundError(f"there is no topic at {self.location}")
        return read_parquet(self.location, schemas.MESSAGES)

    def stream(
        self, starting_offsets: StartingOffsets, batch_limit: int, checkpoint: Location
    ) -> DataFrame:
        segment_rows = self._settings["segment_rows"]
        if batch_limit < segment_rows:
            raise ValueError(
                f"the batch limit must be at least the topic's segment size, {segment_rows}"
            )
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", batch_limit // segment_rows
        )
        return filter_from_start_offsets(
            reader.schema(schemas.MESSAGES).parquet(self.location.path),
            self,
            starting_offsets,
            checkpoint,
        )

    @scratch_scope()
    def publish(self, messages_df: DataFrame) -> int:
        """Publish messages hash-partitioned by key, assigning consecutive offsets per partition in input order."""
        partition = F.pmod(F.hash("msg_key"), F.lit(self._settings["partitions"]))
        metadata_columns = {
            "kafka_partition": partition,
            "turn": F.monotonically_increasing_id(),
            "kafka_ts": F.now(),
        }
        staged_df, count = materialize_with_count(
            messages_df.select("msg_key", "raw_value").withColumns(metadata_columns)
        )
        numbered = GroupedWindow.by_sample(
            staged_df, ["kafka_partition"], ["turn"], count=count
        ).with_columns(place=row_number())
        base_offset = F.nvl(
            translate(F.col("kafka_partition"), _end_offsets(self)), F.lit(0)
        )
        return self.append(
            numbered.rows.withColumn("kafka_offset", base_offset + F.col("place") - 1)
        )

    def append(self, messages_df: DataFrame) -> int:
        """Append messages that already have a partition, offset and timestamp, and return the message count."""
        write_options = {"maxRecordsPerFile": self._settings["segment_rows"]}
        return append_parquet(
            messages_df.select(*schemas.MESSAGES.names), self.location, **write_options
        )

    def snapshot(self) -> DataFrame:
        return self.read()


def _end_offsets(source: Source) -> dict[int, int]:
    end_offsets_df = (
        source.read().groupBy("kafka_partition").agg(F.max("kafka_offset") + 1)
    )
    return dict(collect_settings(end_offsets_df, "topic partitions"))


def filter_from_start_offsets(
    df: DataFrame,
    source: Source,
    starting_offsets: StartingOffsets,
    checkpoint: Location,
) -> DataFrame:
    """Drop records before the starting offsets, which are saved in the checkpoint on the first run and then reused."""
    offsets_file = checkpoint / "start-offsets.json"
    if not offsets_file.exists():
        starting_offsets = (
            _end_offsets(source) if starting_offsets == "latest" else starting_offsets
        )
        offsets_file.create_text(
            json.dumps({} if starting_offsets == "earliest" else dict(starting_offsets))
        )
    partition, offset = map(F.col, KAFKA_POSITION_COLUMNS)
    offsets = json.loads(offsets_file.read_text())
    return df.filter(
        ~any_of(
            (partition == int(partition_id)) & (offset < start)
            for partition_id, start in offsets.items()
        )
    )
