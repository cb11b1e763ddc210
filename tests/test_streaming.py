"""Tests for streaming batch boundaries, batch limits, start offsets, restarts and recovery drills."""

import json
import math
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from claimgate.contracts.claims import claim_rules
from claimgate.operators.letters import deduplicate_dead_letters, parse_dead_letters
from claimgate.plans.ingestion.drills import CrashingLetters, crash_and_recover
from claimgate.plans.ingestion.sandbox import Sandbox, drain
from claimgate.plans.ingestion.streams import stream_progress_log
from claimgate.plans.table.upkeep import compact, repair
from claimgate.sources import schemas
from claimgate.sources.addresses import open_topic
from claimgate.sources.claims_table import ClaimsTable
from claimgate.sources.dead_letters import FileDeadLetterSink, TopicDeadLetterSink
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.progress_log import parse_progress, read_progress_lines
from claimgate.sources.topics import FileTopic
from claimgate.storage import Location
from claimgate.streaming.ingest import LoadResult
from claimgate.streaming.replay import Replay
from claimgate.streaming.runner import CheckpointMismatch, StreamSettings, running
from tests.compare import sql_rows
from tests.extracts import V2, claim, encode, make_df, message
from tests.running import run_selected_jobs, tiny_limits


def make_alternating_messages(spark, offsets):
    """Build messages with unique events at even offsets and synthetic malformed payloads at odd offsets."""
    payloads = {
        n: b"junk" if n % 2 else encode(claim(claim_event_id=f"e{n}")) for n in offsets
    }
    return make_df(
        spark,
        [message(offset, payload) for offset, payload in payloads.items()],
        schemas.MESSAGES,
    )


def make_resent_messages(spark, first_offset: int, *event_ids: str):
    payloads = (encode(claim(claim_event_id=event_id)) for event_id in event_ids)
    return make_df(
        spark,
        [
            message(offset, payload)
            for offset, payload in enumerate(payloads, first_offset)
        ],
        schemas.MESSAGES,
    )


def collect_offsets(df) -> list[int]:
    return sorted(row.kafka_offset for row in df.select("kafka_offset").collect())


def collect_batches(replay: Replay) -> list[list[tuple]]:
    batches = []

    def capture_batch(batch_df, _):
        batches.append(
            sorted(
                batch_df.selectExpr(
                    "unix_micros(kafka_ts)", "kafka_partition", "kafka_offset"
                ).collect()
            )
        )

    with running(replay.settings.read(replay), capture_batch, replay.settings) as query:
        replay.feed(query)
    return batches


@pytest.fixture(scope="module")
def runs_in_small_batches(request, spark, awkward_files):
    with tiny_limits():
        return run_selected_jobs(request, spark, awkward_files, batch_limit=190)


def test_replay_respects_arrival_order_and_batch_limit(spark, folder):
    records_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(IF(id % 3 = 0, 50, pmod(hash(id), 100))) AS kafka_ts",
        "CAST(id % 2 AS INT) AS kafka_partition",
        "id AS kafka_offset",
    )
    replay = Replay(folder, 25_000, records_df.schema).add(records_df)
    batches = collect_batches(replay)
    replayed_rows = [row for batch in batches for row in batch]
    assert len(replayed_rows) == 60_000
    assert replayed_rows == sorted(replayed_rows)
    assert list(map(len, batches)) == [25_000, 25_000, 10_000]


def test_micro_batch_deduplicates_without_scanning_table(spark, monkeypatch):
    stored_df = make_df(
        spark,
        [claim(claim_event_id=f"e{n}") for n in range(0, 4000, 4)],
        schemas.CLAIMS_TABLE,
    )
    sandbox = Sandbox(spark, holding=stored_df)
    new_rows = ClaimsTable.new_rows
    input_file_counts = []

    def spy_new_rows(table, *args):
        df = new_rows(table, *args)
        input_file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(ClaimsTable, "new_rows", spy_new_rows)
    sandbox.ingest(
        make_alternating_messages(spark, range(12)), [V2], AS_OF, batch_limit=4
    )
    assert input_file_counts == [0, 0, 0]
    assert collect_offsets(sandbox.table.read().filter("kafka_offset IS NOT NULL")) == [
        2,
        6,
        10,
    ]


def test_stream_detects_external_inserts_and_deletes_between_and_during_runs(spark):
    sandbox = Sandbox(
        spark,
        make_df(
            spark,
            [claim(claim_event_id="bad", claim_amount=-1.0)],
            schemas.CLAIMS_TABLE,
        ),
    )
    job = sandbox.ingestion([V2], AS_OF)
    replay = Replay(sandbox.folder)
    drain(job, replay.add(make_resent_messages(spark, 10, "first", "bad")))
    job.load(make_resent_messages(spark, 20, "between"))
    compact(sandbox.table)
    with job.streaming(
        replay.add(make_resent_messages(spark, 30, "second")), replay.settings
    ) as query:
        replay.feed(query)
        job.load(make_resent_messages(spark, 40, "during", "also during"))
        replay.add(make_resent_messages(spark, 50, "first", "between", "during")).add(
            make_resent_messages(spark, 60, "also during")
        ).feed(query)
        repair(sandbox.table, sandbox.folder / "quarantine", claim_rules(AS_OF))
        replay.add(make_resent_messages(spark, 70, "bad", "second")).feed(query)
    assert collect_offsets(sandbox.table.read()) == [10, 20, 30, 40, 41, 70]


def test_draining_stream_deduplicates_against_external_insert_during_earlier_batch(
    spark, monkeypatch
):
    sandbox = Sandbox(spark)
    send = FileDeadLetterSink.send
    job = sandbox.ingestion([V2], AS_OF)
    topic = FileTopic(spark, sandbox.folder / "topic").create(segment_rows=1)
    for offset, event_id in enumerate(["a", "b", "foreign"]):
        topic.append(make_resent_messages(spark, offset, event_id).coalesce(1))

    def send_after_external_insert(*args) -> int:
        monkeypatch.undo()
        job.load(make_resent_messages(spark, 9, "foreign"))
        return send(*args)

    monkeypatch.setattr(FileDeadLetterSink, "send", send_after_external_insert)
    job.run(
        topic, StreamSettings(sandbox.folder / "checkpoint", batch_limit=1, drain=True)
    )
    assert collect_offsets(sandbox.table.read()) == [0, 1, 9]


def test_checkpoint_is_rejected_when_table_lacks_its_commits(spark, folder):
    replay = Replay(folder).add(make_resent_messages(spark, 0, "a"))
    drain(Sandbox(spark).ingestion([V2], AS_OF), replay)
    with pytest.raises(CheckpointMismatch):
        drain(Sandbox(spark).ingestion([V2], AS_OF), replay)


def test_restart_drill_fails_if_planned_crashes_do_not_occur(spark, monkeypatch):
    sandbox = Sandbox(spark)
    monkeypatch.setattr(CrashingLetters, "send", lambda *_: 0)
    with pytest.raises(RuntimeError, match="only 0 of the planned crashes"):
        crash_and_recover(
            sandbox.ingestion([V2], AS_OF),
            make_alternating_messages(spark, range(3)),
            sandbox.folder,
        )


def test_progress_log_writes_one_file_per_batch_when_append_is_unsupported(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(Location, "can_append", False)
    replay = Replay(folder, 2).add(make_alternating_messages(spark, range(5)))
    collect_batches(replay)
    progress_df = parse_progress(
        read_progress_lines(spark, replay.settings.progress_log)
    )
    actual = sorted(progress_df.select("log_name", "line_no", "batch_id").collect())
    assert actual == [
        ("progress.jsonl", batch_id + 1, batch_id) for batch_id in range(3)
    ]
    assert replay.settings.progress_log.count("*") == 3


def test_start_offset_applies_only_to_new_checkpoint(spark, folder):
    replay = Replay(folder).add(make_alternating_messages(spark, range(3)))
    replay.settings = replace(replay.settings, start="latest")
    assert not any(collect_batches(replay))
    replay.add(make_alternating_messages(spark, [7, 9]))
    assert [row.kafka_offset for batch in collect_batches(replay) for row in batch] == [
        7,
        9,
    ]


@pytest.mark.parametrize("after_write", [False, True])
def test_failed_batch_retries_with_original_timestamp_without_rereading_earlier_batches(
    spark, after_write
):
    sandbox = Sandbox(spark)
    job = sandbox.ingestion([V2], clock=None)
    replay = Replay(sandbox.folder, 2).add(make_alternating_messages(spark, range(6)))

    with pytest.raises(StreamingQueryException, match="PlannedCrash"):
        drain(
            replace(
                job, dead_letters=CrashingLetters(job.dead_letters, 2, after_write)
            ),
            replay,
        )
    assert collect_offsets(sandbox.table.read()) == [0, 2]
    assert collect_offsets(sandbox.dead_letters.stored()) == (
        [1, 3] if after_write else [1]
    )

    drain(job, replay)
    dead_letters_df = parse_dead_letters(sandbox.dead_letters.read())
    assert (
        collect_offsets(sandbox.table.read()),
        collect_offsets(dead_letters_df),
    ) == ([0, 2, 4], [1, 3, 5])
    assert {row.failed_at for row in dead_letters_df.collect()} == {
        row.ingested_at for row in sandbox.table.read().collect()
    }
    entries = [
        json.loads(line)
        for line in replay.settings.progress_log.read_text().splitlines()
    ]
    assert [(entry["batch_id"], entry["num_input_rows"]) for entry in entries] == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert all(
        entry["duration_ms"]["triggerExecution"] > 0
        and entry["processed_rows_per_sec"] > 0
        for entry in entries
    )


def test_cache_eviction_does_not_affect_sinks_or_progress_log(spark, monkeypatch):
    sandbox = Sandbox(spark)
    send = FileDeadLetterSink.send

    def send_after_clearing_cache(*args) -> int:
        spark.catalog.clearCache()
        return send(*args)

    monkeypatch.setattr(FileDeadLetterSink, "send", send_after_clearing_cache)
    settings = sandbox.ingest(make_alternating_messages(spark, range(4)), [V2], AS_OF)
    assert (
        collect_offsets(sandbox.table.read()),
        collect_offsets(sandbox.dead_letters.stored()),
    ) == ([0, 2], [1, 3])
    assert json.loads(settings.progress_log.read_text())["num_input_rows"] == 4


def test_backfill_is_idempotent(spark, awkward):
    job = Sandbox(spark).ingestion([V2], AS_OF)
    messages_df = Extract(spark, awkward).messages
    inserted_count, rejected_count = (
        len(sql_rows(awkward, f"stream_ingest_{sink}"))
        for sink in ("claims", "dead_letters")
    )
    assert job.load(messages_df) == LoadResult(
        messages_df.count(), inserted_count, rejected_count
    )
    assert job.load(messages_df) == LoadResult(messages_df.count(), 0, 0)


def test_dead_letters_resent_to_topic_are_deduplicated_on_read(spark, folder):
    topic = FileTopic(spark, folder).create(partitions=1)
    job = replace(
        Sandbox(spark).ingestion([V2], AS_OF), dead_letters=TopicDeadLetterSink(topic)
    )
    for _ in range(2):
        job.load(make_alternating_messages(spark, range(4)))
    assert (
        topic.read().filter("msg_key IS NULL").select("kafka_offset").distinct().count()
        == 4
    )
    dead_letters_df = deduplicate_dead_letters(
        parse_dead_letters(job.dead_letters.read()), "raw_value"
    )
    assert sorted(
        dead_letters_df.select("kafka_offset", "raw_value", "copies").collect()
    ) == [(1, b"junk", 2), (3, b"junk", 2)]


def test_stream_uses_rocksdb_state_store_and_preserves_session_config(spark, folder):
    replay = Replay(folder).add(make_alternating_messages(spark, [0]))
    settings = replay.settings
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    batch_sessions = []
    with running(
        settings.read(replay),
        lambda batch_df, _: batch_sessions.append(batch_df.sparkSession),
        settings,
    ) as query:
        replay.feed(query)
    assert "RocksDB" in batch_sessions[0].conf.get(provider_key)
    assert spark.conf.get(provider_key, None) is None


def test_kafka_settings_map_to_source_options(spark, folder):
    session = MagicMock()
    session.readStream.load.return_value = spark.sql(
        "SELECT X'6B' AS key, X'00' AS value, 't' AS topic, 1 AS partition, 2L AS offset, now() AS timestamp"
    )
    session.sparkContext.defaultParallelism = 64
    topic = open_topic(
        session, "kafka://a:9092,b:9092/claims?kafka.security.protocol=SSL"
    )
    stream_df = topic.stream({0: 5, 1: 2**33}, 100, folder)
    assert stream_df.dtypes == make_df(spark, [], schemas.MESSAGES).dtypes
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "claims",
        "startingOffsets": '{"claims": {"0": 5, "1": 8589934592}}',
        "maxOffsetsPerTrigger": 100,
        "minPartitions": 64,
        "failOnDataLoss": True,
        "kafka.security.protocol": "SSL",
    }


def test_progress_log_has_one_line_per_rate_limited_batch(spark, data_dir):
    summary = stream_progress_log(spark, data_dir).first()
    message_count = Extract(spark, data_dir).messages.count()
    assert (summary.batch_limit, summary.total_rows) == (
        math.ceil(message_count / 3),
        message_count,
    )
    if message_count:
        assert (summary.first_batch_id, summary.last_batch_id) == (
            0,
            summary.batches - 1,
        )
        assert summary.largest_batch <= summary.batch_limit
