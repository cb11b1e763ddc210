"""Tests for the claims table and other sinks: idempotency, schema evolution, maintenance and crash recovery."""

import os
import time
from datetime import timedelta
from functools import partial
from threading import Thread
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from claimgate.contracts.claims import claim_rules
from claimgate.contracts.schema import Contract, ContractError
from claimgate.plans.ingestion.loads import load_records, with_field_type
from claimgate.plans.table.health import count_commits
from claimgate.plans.table.upkeep import (
    DUPLICATE,
    compact,
    compact_claims_table,
    repair,
)
from claimgate.session import run_in_parallel
from claimgate.sources import locks, schemas
from claimgate.sources.catalog_table import CatalogClaimsTable, IcebergClaimsTable
from claimgate.sources.claims_table import DedupHorizon
from claimgate.sources.day_folders import DayFilter, to_epoch_day, repartition_by_day
from claimgate.sources.extract import AS_OF, Extract
from claimgate.sources.parquet_table import ParquetClaimsTable, with_event_day
from claimgate.storage import Location, append_parquet
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.extracts import V1, V2, claim, make_df, schema_text


def events(spark, **ages_in_days: float):
    """Build one valid record per event ID, with `event_ts` the given number of days before `AS_OF`."""
    rows = [
        claim(
            claim_event_id=event_id,
            event_ts=AS_OF - timedelta(age),
            kafka_partition=0,
            kafka_offset=n,
            kafka_ts=AS_OF,
        )
        for n, (event_id, age) in enumerate(ages_in_days.items())
    ]
    return make_df(spark, rows, schemas.INTAKE)


def ids(table) -> list[str]:
    return sorted(
        row.claim_event_id for row in table.read().select("claim_event_id").collect()
    )


@pytest.fixture
def parquet_table(spark, folder):
    return ParquetClaimsTable(spark, folder / "claims").create()


@pytest.fixture(params=["folder", "catalog"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return request.getfixturevalue("parquet_table")
    return CatalogClaimsTable(spark, f"payer.{tmp_path.name}").create()


def test_repeated_insert_adds_only_new_events(spark, table):
    assert table.insert_absent(events(spark, a=0, b=400), AS_OF) == 2
    assert (
        table.create().insert_absent(
            events(spark, a=9, b=400, c=1), AS_OF, batch_rows=3
        )
        == 1
    )
    assert table.insert_absent(events(spark, c=1), AS_OF) == 0
    assert ids(table) == ["a", "b", "c"]
    assert table.read().columns == schemas.CLAIMS_TABLE.names


@pytest.mark.parametrize(
    ("horizon", "stored_twice"),
    [
        (None, []),
        (DedupHorizon(3), ["moved"]),
        (DedupHorizon(3, batch_days=False), ["moved", "old"]),
    ],
)
def test_insert_deduplicates_only_within_horizon(spark, table, horizon, stored_twice):
    cutoff_age_days = 3 + 15 / 24
    table.insert_absent(
        events(spark, edge=cutoff_age_days, old=cutoff_age_days + 1e-6, moved=30), AS_OF
    )
    table.insert_absent(
        events(spark, edge=50, old=cutoff_age_days + 1e-6, moved=0), AS_OF, horizon
    )
    assert ids(table) == sorted(["edge", "moved", "old", *stored_twice])


def test_day_filter_prunes_partitions_outside_horizon(spark, parquet_table):
    parquet_table.insert_absent(events(spark, a=0, b=5, c=9), AS_OF)
    today = to_epoch_day(AS_OF.date())
    day_filter = DayFilter(today - 3, frozenset([today - 9]))
    scanned_partitions = {
        path.split("/")[-2] for path in parquet_table.read(day_filter).inputFiles()
    }
    assert scanned_partitions == {"event_day=2026-03-10", "event_day=2026-03-01"}
    assert_same_rows(
        parquet_table.read().filter(day_filter.hold_time(F.col("event_ts"))),
        collect_rows(parquet_table.read(day_filter)),
    )


def test_schema_evolution_applies_defaults_only_to_existing_rows(spark, table):
    table.insert_absent(events(spark, old=1), AS_OF)
    target = Contract(
        V1.subject,
        2,
        8,
        schema_text(place_of_service={"type": ["string", "null"], "default": "00"}),
    )
    table.evolve(V1, target)
    table.evolve(V1, target)
    table.insert_absent(events(spark, new=1), AS_OF)
    assert dict(
        table.read().select("claim_event_id", "place_of_service").collect()
    ) == {"old": "00", "new": None}


@pytest.mark.parametrize(
    ("target", "field"),
    [
        (with_field_type(V2, "claim_amount", "string"), "claim_amount"),
        (with_field_type(V2, "diagnosis_code", "bytes"), "diagnosis_code"),
        (
            Contract(
                "",
                2,
                8,
                schema_text(
                    claim_id=None, bill={"type": "string", "aliases": ["claim_id"]}
                ),
            ),
            "bill",
        ),
    ],
)
def test_rejected_schema_change_reports_field_and_leaves_table_unchanged(
    table, target, field
):
    with pytest.raises(ContractError, match=field):
        table.evolve(V1, target)
    assert table.schema.names == schemas.CLAIMS_TABLE.names


def test_commit_history_continues_across_writers(spark, parquet_table):
    parquet_table.insert_absent(events(spark, a=0, b=1), AS_OF)
    ParquetClaimsTable(spark, parquet_table.location).insert_absent(
        events(spark, a=0), AS_OF
    )
    history = (
        parquet_table.commits()
        .filter("committed_at IS NOT NULL")
        .drop("committed_at")
        .collect()
    )
    assert sorted(map(tuple, history)) == [
        (1, None, "append", 2, 2),
        (2, 1, "append", None, None),
    ]


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        ParquetClaimsTable(spark, folder / "typo").read()


def test_retry_after_partial_commit_inserts_remaining_rows_and_records_both_commits(
    spark, parquet_table, crash_at_move
):
    batch_df = events(spark, a=0, b=1, c=2)
    crash_at_move(1, "commits")
    with pytest.raises(OSError):
        parquet_table.insert_absent(batch_df.filter("claim_event_id = 'b'"), AS_OF)
    assert (
        ParquetClaimsTable(spark, parquet_table.location).insert_absent(batch_df, AS_OF)
        == 2
    )
    assert ids(parquet_table) == ["a", "b", "c"]
    history = (
        parquet_table.commits()
        .select("snapshot_id", "added_records", "added_files")
        .collect()
    )
    assert sorted(history) == [(1, 1, 1), (2, 2, 2)]


def test_commit_count_is_null_for_table_without_history(spark, table):
    table.insert_absent(events(spark, a=0), AS_OF)
    assert count_commits(spark, table.commits()).first()[0] == (
        1 if isinstance(table, ParquetClaimsTable) else None
    )


def test_iceberg_insert_runs_single_merge_of_deduplicated_batch(
    spark, tmp_path, monkeypatch
):
    table_name = CatalogClaimsTable(spark, f"payer.{tmp_path.name}").create().name
    batch_df = events(spark, a=0, b=1)
    merge_calls = []
    writer = MagicMock()
    monkeypatch.setattr(
        type(batch_df),
        "mergeInto",
        lambda df, target, condition: merge_calls.append((df, target, condition))
        or writer,
    )
    IcebergClaimsTable(spark, table_name).insert_absent(
        batch_df.union(batch_df), AS_OF, DedupHorizon(3)
    )
    ((source_df, target, condition),) = merge_calls
    assert source_df.join(spark.table(target), condition, "left_anti").count() == 2
    writer.whenNotMatched().insertAll().merge.assert_called_once()


def test_append_ignores_orphaned_task_output_from_failed_job(spark, folder):
    spark.range(5).write.parquet(
        f"{folder}/_temporary/0/task_202603100000000000000000000000001_0001_m_000000"
    )
    assert append_parquet(spark.range(2), folder) == 2
    assert spark.read.parquet(folder.path).count() == 2


@pytest.mark.parametrize("hot_time", [AS_OF, None])
def test_repartition_by_day_splits_only_skewed_days(spark, session_settings, hot_time):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = F.col("id")
    event_ts = F.when(row_id % 3 == 0, F.lit(hot_time)).otherwise(
        F.timestamp_seconds(row_id % 100 * 86400)
    )
    df = spark.range(900_000).withColumns(
        {"kafka_partition": F.lit(0), "kafka_offset": row_id, "event_ts": event_ts}
    )
    repartitioned_df = repartition_by_day(df, "day", "event_ts", 900_000).select(
        "day", F.spark_partition_id().alias("writer")
    )
    partitions_per_day = dict(
        repartitioned_df.groupBy("day").agg(F.count_distinct("writer")).collect()
    )
    assert partitions_per_day.pop(hot_time and hot_time.date()) >= 4
    assert list(partitions_per_day.values()) == [1] * 100


def test_appends_can_be_read_incrementally(spark, parquet_table):
    parquet_table.insert_absent(events(spark, a=0, b=1), AS_OF)
    parquet_table.insert_absent(events(spark, b=1, c=0), AS_OF)
    parquet_table.insert_absent(events(spark, c=0), AS_OF)
    ids_per_commit = [
        sorted(row.claim_event_id for row in parquet_table.added_by(n).collect())
        for n in (1, 2, 3)
    ]
    assert ids_per_commit == [["a", "b"], ["c"], []]


def test_concurrent_writers_insert_each_event_once(spark, table):
    batches = [events(spark, shared=0, **{f"own{i}": 1}) for i in range(4)]
    assert sorted(
        run_in_parallel(
            spark, *(partial(table.insert_absent, df, AS_OF) for df in batches)
        )
    ) == [1, 1, 1, 2]
    assert ids(table) == ["own0", "own1", "own2", "own3", "shared"]


def test_write_lock_blocks_other_writers_beyond_initial_lease(
    spark, parquet_table, monkeypatch
):
    monkeypatch.setattr(locks, "LEASE_SECONDS", 2)
    blocked_writer = Thread(
        target=parquet_table.insert_absent, args=[events(spark, a=0), AS_OF]
    )
    with parquet_table.writing():
        blocked_writer.start()
        time.sleep(4)
        assert ids(parquet_table) == []
    blocked_writer.join()
    assert ids(parquet_table) == ["a"]


def test_stale_write_lock_expires(spark, parquet_table):
    lock_file = parquet_table.location / "_writers/dead"
    lock_file.write_text("")
    os.utime(lock_file.path, (0, time.time() - locks.LEASE_SECONDS))
    assert parquet_table.insert_absent(events(spark, a=0), AS_OF) == 1


@pytest.mark.parametrize("torn", ["claims/event_day=", "new/event_day="])
def test_partition_overwrite_recovers_from_partial_directory_move(
    spark, parquet_table, monkeypatch, torn
):
    df = with_event_day(
        events(spark, a=0, b=0, c=0, d=0).withColumn("ingested_at", F.lit(AS_OF))
    )
    parquet_table.append_as_arranged(
        df.repartitionById(4, F.col("kafka_offset").cast("int"))
    )
    original_move = Location.move_to

    def move_one_file_and_crash(source: Location, target: Location) -> None:
        if torn not in source.path:
            return original_move(source, target)
        file = source.glob("part-*")[0]
        target.make_folder()
        original_move(file, target / file.name)
        raise OSError("crash made up for the test")

    replacement_df = df.filter("claim_event_id < 'd'").repartitionById(
        3, F.col("kafka_offset").cast("int")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_one_file_and_crash)
        parquet_table.replace_days(replacement_df, {"event_day=2026-03-10": 3})
    with parquet_table.writing():
        assert ids(parquet_table) == ["a", "b", "c"]


@pytest.mark.parametrize(
    "crash",
    [
        (1, "_replaced"),
        (2, "_replaced"),
        (2, "event_day="),
        (5, "event_day="),
        (1, "pending"),
        (1, "commits"),
    ],
)
def test_interrupted_repair_can_be_retried(
    spark, parquet_table, folder, crash_at_move, crash
):
    initial_df = events(spark, a=0, b=1, c=5).withColumn("ingested_at", F.lit(AS_OF))
    parquet_table.append(initial_df)
    parquet_table.append(initial_df.filter("claim_event_id = 'b'"))
    later_df = (
        events(spark, a=2, nameless=0)
        .replace("nameless", " ")
        .withColumn("ingested_at", F.current_timestamp())
    )
    parquet_table.append(later_df)

    crash_at_move(*crash)
    with pytest.raises(OSError):
        repair(parquet_table, folder / "quarantine", claim_rules(AS_OF))
    repair(parquet_table, folder / "quarantine", claim_rules(AS_OF))

    assert_same_rows(
        parquet_table.read(),
        collect_rows(initial_df.select(*schemas.CLAIMS_TABLE.names)),
    )
    quarantined_rows = (
        spark.read.parquet((folder / "quarantine").path)
        .select("claim_event_id", "reason")
        .collect()
    )
    assert sorted(map(tuple, quarantined_rows)) == [
        (" ", "missing_claim_event_id"),
        ("a", DUPLICATE),
        ("b", DUPLICATE),
    ]


def test_repair_leaves_table_unchanged_when_quarantine_write_fails(
    spark, parquet_table, folder
):
    event_df = events(spark, a=0).withColumn("ingested_at", F.lit(AS_OF))
    parquet_table.append(event_df.union(event_df))
    (folder / "a-file").create_text("")
    with pytest.raises(Py4JJavaError):
        repair(parquet_table, folder / "a-file" / "quarantine", claim_rules(AS_OF))
    assert ids(parquet_table) == ["a", "a"]


def test_repair_quarantines_all_removed_rows_and_is_idempotent(
    spark, awkward, parquet_table, folder
):
    initial_count = parquet_table.append(Extract(spark, awkward).stored)
    removed_count = repair(parquet_table, folder / "quarantine", claim_rules(AS_OF))
    assert (
        removed_count
        == spark.read.parquet((folder / "quarantine").path).count()
        == initial_count - parquet_table.read().count()
    )
    files = sorted(parquet_table.read().inputFiles())
    assert repair(parquet_table, folder / "quarantine", claim_rules(AS_OF)) == 0
    assert sorted(parquet_table.read().inputFiles()) == files


def test_partition_overwrite_rejects_row_count_mismatch(spark, parquet_table):
    parquet_table.insert_absent(events(spark, a=0, b=0), AS_OF)
    with pytest.raises(RuntimeError, match="expected rows"):
        parquet_table.replace_days(
            parquet_table.read_with_addresses().limit(1), {"event_day=2026-03-10": 2}
        )
    assert ids(parquet_table) == ["a", "b"]


def test_compaction_splits_large_partitions_and_skips_compact_ones(
    spark, parquet_table
):
    parquet_table.insert_absent(events(spark, tidy=9), AS_OF)
    already_compact_files = parquet_table.read().inputFiles()
    large_day_df = events(spark, **{f"e{n}": 0 for n in range(120)}).withColumn(
        "ingested_at", F.lit(AS_OF)
    )
    parquet_table.append_as_arranged(with_event_day(large_day_df).repartition(12))
    rows_before = collect_rows(parquet_table.read())
    max_partition_bytes = parquet_table.day_sizes().agg(F.max("bytes")).first()[0]

    assert compact(parquet_table, target_bytes=max_partition_bytes // 3 + 1) == 1
    assert sorted(day.files for day in parquet_table.day_sizes().collect()) == [1, 3]
    assert set(already_compact_files) <= set(parquet_table.read().inputFiles())
    assert_same_rows(parquet_table.read(), rows_before)


def test_compacted_extract_preserves_all_rows_in_one_file_per_day(spark, data_dir):
    assert_same_rows(
        compact_claims_table(spark, data_dir), sql_rows(data_dir, "compacted_days")
    )


def test_load_records_is_idempotent_for_table_and_quarantine(
    spark, awkward, parquet_table, folder
):
    records_df = Extract(spark, awkward).intake
    inserted_count, quarantined_df = load_records(
        records_df, parquet_table, folder / "quarantine", AS_OF
    )
    initial_quarantined_rows = collect_rows(quarantined_df)
    reinserted_count, quarantined_df = load_records(
        records_df, parquet_table, folder / "quarantine", AS_OF
    )
    assert (reinserted_count, parquet_table.read().count()) == (0, inserted_count)
    assert_same_rows(quarantined_df, initial_quarantined_rows)
