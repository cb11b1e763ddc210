"""Commands that publish claim events to a topic and ingest them into the claims table and live tables."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from claimgate.cli.options import FROM_SINKS, LIVE_TABLES, Command, print_summary
from claimgate.contracts.claims import claim_rules
from claimgate.contracts.schema import Contract
from claimgate.operators import gate
from claimgate.operators.publishing import Faults
from claimgate.plans.dead_letters.recovery import replay_letters
from claimgate.plans.gate.publishing import publish
from claimgate.plans.ingestion.loads import load_records
from claimgate.plans.topic.completeness import resume_offsets
from claimgate.sources import schemas
from claimgate.sources.addresses import (
    open_dead_letters,
    open_registry,
    open_table,
    open_topic,
)
from claimgate.sources.claims_table import DedupHorizon
from claimgate.sources.topics import FileTopic
from claimgate.storage import Location
from claimgate.streaming.ingest import Ingestion
from claimgate.streaming.runner import StreamSettings

_VALIDATION_OPTIONS = ("--registry", "--subject", "--all-versions", "--clock")
_SINK_OPTIONS = ("--table", "--dead-letters", "--horizon-days")
_STREAMING_OPTIONS = (
    "--progress-log",
    "--trigger-seconds",
    "--batch-limit",
    "--partitions",
    "--drain",
)
_FAULT_OPTIONS = ("--fault-ratio", "--fault-kinds", "--seed")


def _build_horizon(args: Namespace) -> DedupHorizon | None:
    return None if args.horizon_days is None else DedupHorizon(args.horizon_days)


def _load_contracts(spark: SparkSession, args: Namespace) -> list[Contract]:
    return open_registry(spark, args.registry).accepted(args.all_versions, args.subject)


def _build_ingestion(
    spark: SparkSession, args: Namespace, source_topic: str
) -> Ingestion:
    sinks = (open_table(spark, args.table), open_dead_letters(spark, args.dead_letters))
    settings = {
        "source_topic": source_topic,
        "clock": args.clock,
        "horizon": _build_horizon(args),
    }
    return Ingestion.start_up(_load_contracts(spark, args), *sinks, **settings)


def _settings(args: Namespace, checkpoint: Location) -> StreamSettings:
    return StreamSettings(
        checkpoint,
        Location(checkpoint.spark, args.progress_log or checkpoint / "progress.jsonl"),
        trigger_seconds=args.trigger_seconds,
        partitions=args.partitions,
        batch_limit=args.batch_limit,
        drain=args.drain,
    )


def publish_records(spark: SparkSession, args: Namespace) -> None:
    """Serialize claim records with the latest contract and publish them to the topic."""
    contract = open_registry(spark, args.registry).latest(args.subject)
    records = spark.read.schema(
        schemas.struct_of(contract.spark_schema, schemas.POSITION)
    ).parquet(args.records)
    topic = open_topic(spark, args.topic)
    if isinstance(topic, FileTopic):
        topic.create(segment_rows=args.segment_rows)
    injector = (
        Faults(args.fault_ratio, args.fault_kinds, args.seed)
        if args.fault_ratio
        else None
    )
    print_summary(
        **asdict(
            publish(
                records,
                contract,
                topic,
                Location(spark, args.quarantine),
                injector,
                args.rate,
            )
        )
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the claims table, routing rejected messages to the dead-letter queue."""
    topic = open_topic(spark, args.topic)
    job = _build_ingestion(spark, args, topic.name)
    starting_offsets = args.start
    if starting_offsets == FROM_SINKS:
        starting_offsets = resume_offsets(
            topic.read(), job.table.read(), job.dead_letters.read(), topic.name
        )
    job.run(
        topic,
        replace(
            _settings(args, Location(spark, args.checkpoint)), start=starting_offsets
        ),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest all messages from a topic, or its Parquet export, in a single batch."""
    topic = open_topic(spark, args.topic)
    print_summary(
        **asdict(_build_ingestion(spark, args, topic.name).load(topic.read()))
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load typed claim records into the table and quarantine invalid records."""
    records = spark.read.schema(schemas.INTAKE).parquet(args.records)
    table = open_table(spark, args.table).create()
    clock = args.clock or datetime.now(UTC)
    inserted, quarantined = load_records(
        records, table, Location(spark, args.quarantine), clock, _build_horizon(args)
    )
    print_summary(inserted=inserted, in_quarantine=quarantined.count())


def replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate dead-lettered messages and insert those that now pass."""
    if args.letters.rstrip("/") == args.dead_letters.rstrip("/"):
        raise SystemExit("--dead-letters must differ from --letters")
    dlq_df = open_dead_letters(spark, args.letters).read()
    outcomes = replay_letters(
        dlq_df,
        _build_ingestion(spark, args, args.source_topic),
        Location(spark, args.quarantine),
    )
    print_summary(**dict(sorted(outcomes.groupBy("outcome").count().collect())))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the topic."""
    table = LIVE_TABLES[args.live_table](Location(spark, args.folder))
    settings = _settings(args, table.location / "checkpoint")
    contracts = _load_contracts(spark, args)
    rules = claim_rules(args.clock or F.current_timestamp())
    table.follow(
        gate.check(settings.read(open_topic(spark, args.topic)), contracts, rules),
        settings,
    )


COMMANDS = (
    Command(
        "publish",
        publish_records,
        (
            "--records",
            "--registry",
            "--subject",
            "--topic",
            "--quarantine",
            "--segment-rows",
            "--rate",
            *_FAULT_OPTIONS,
        ),
    ),
    Command(
        "ingest",
        ingest,
        (
            "--topic",
            *_VALIDATION_OPTIONS,
            *_SINK_OPTIONS,
            "--checkpoint",
            "--start",
            *_STREAMING_OPTIONS,
        ),
    ),
    Command("backfill", backfill, ("--topic", *_VALIDATION_OPTIONS, *_SINK_OPTIONS)),
    Command(
        "load",
        load,
        ("--records", "--table", "--quarantine", "--horizon-days", "--clock"),
    ),
    Command(
        "replay",
        replay,
        (
            "--letters",
            "--source-topic",
            *_VALIDATION_OPTIONS,
            *_SINK_OPTIONS,
            "--quarantine",
        ),
    ),
    Command(
        "follow",
        follow,
        (
            "live_table",
            "--topic",
            *_VALIDATION_OPTIONS,
            "--folder",
            *_STREAMING_OPTIONS,
        ),
    ),
)
