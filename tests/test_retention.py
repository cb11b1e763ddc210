"""Tests for archiving and erasure invariants and crash recovery. All members and dead letters are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimgate.plans.table.archiving import archive_old_partitions
from claimgate.plans.table.erasure import erase_from_table, erase_member_records
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF
from claimgate.sources.parquet_table import ParquetClaimsTable
from tests import extracts
from tests.extracts import claim, make_df, letter

CUTOFF = AS_OF.replace(hour=0) - timedelta(30)
LINEAGE = {"kafka_partition": 0, "kafka_offset": 0, "ingested_at": AS_OF}


def ids(table) -> list[str]:
    return sorted(row.claim_event_id for row in table.read().collect())


@pytest.fixture
def table(spark, folder) -> ParquetClaimsTable:
    times = {
        "edge": CUTOFF,
        "old": CUTOFF - timedelta(microseconds=1),
        "older": extracts.EPOCH,
        "timeless": None,
    }
    rows = [
        claim(claim_event_id=name, member_id=name, event_ts=times[name], **LINEAGE)
        for name in [*times, "old"]
    ]
    table = ParquetClaimsTable(spark, folder / "claims").create()
    table.append(make_df(spark, rows, schemas.CLAIMS_TABLE))
    return table


@pytest.mark.parametrize(
    "crash",
    [
        (1, "archive/_table/commits"),
        (1, "_replaced"),
        (2, "event_day="),
        (1, "pending"),
    ],
)
def test_interrupted_archiving_can_be_retried(table, folder, crash_at_move, crash):
    archive = table.open_archive(folder / "archive")
    crash_at_move(*crash)
    with pytest.raises(OSError):
        archive_old_partitions(table, archive, AS_OF)
    archive_old_partitions(table, archive, AS_OF)
    assert (ids(table), ids(archive)) == (["edge", "timeless"], ["old", "old", "older"])
    assert archive_old_partitions(table, archive, AS_OF) == 0


def test_archived_ids_are_not_reinserted_and_late_events_merge_into_archive(
    spark, table, folder
):
    archive = table.open_archive(folder / "archive")
    assert archive_old_partitions(table, archive, AS_OF) == 3
    batch = [
        claim(claim_event_id="old", **LINEAGE),
        claim(claim_event_id="late", event_ts=extracts.EPOCH, **LINEAGE),
    ]
    assert (
        ParquetClaimsTable(spark, table.location).insert_absent(
            make_df(spark, batch, schemas.INTAKE), AS_OF
        )
        == 1
    )
    assert archive_old_partitions(table, archive, AS_OF) == 1
    assert ids(archive) == ["late", "old", "old", "older"]
    with pytest.raises(ValueError, match="archive is"):
        table.open_archive(folder / "another")


def test_interrupted_erasure_preserves_other_rows_and_retry_erases_nothing(
    table, crash_at_move
):
    member_ids = ["OLD", "Timeless", *(f"nobody-{i}" for i in range(500))]
    crash_at_move(2, "event_day=")
    with pytest.raises(OSError):
        erase_from_table(table, member_ids)
    assert erase_from_table(table, member_ids).agg(
        F.sum("erased"), F.sum("records_after")
    ).first() == (0, 2)
    assert ids(table) == ["edge", "older"]


@pytest.mark.parametrize("members", ["MBR1", ["MBR1", " "]])
def test_erasure_rejects_bare_string_or_blank_member_id(table, members):
    with pytest.raises(ValueError, match="list of ids"):
        erase_from_table(table, members)


def test_erasure_follows_matching_rules_and_removes_member_from_all_files(
    spark, tmp_path
):
    id_matches = {
        " mbr-Ä77 ": True,
        "MBR-Ä77": True,
        "MBR-ä77": False,
        "\tZQ9": False,
        "ZQ99": False,
        None: False,
    }
    dlq_matches = {
        letter(b"\xff\x00mBr-\xc3\x8477\x80"): True,
        letter(b"zq9", source_topic="another"): True,
        letter(b"zq"): False,
        letter(b""): False,
        letter(raw_value_b64=None): False,
        "ZQ9 as plain text": None,
        letter(b"zq9")[:-1] + ', "extra": NaN}': None,
    }
    data_dir = extracts.write(
        tmp_path,
        claim_events=[
            claim(member_id=member_id, **LINEAGE) for member_id in id_matches
        ],
        dead_letters=[
            {"dlq_offset": n, "dlq_ts": AS_OF, "letter": text}
            for n, text in enumerate(dlq_matches)
        ],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_sandboxes = set(checkpoint_dir.glob("claimgate/sandbox-*"))
    report = erase_member_records(spark, data_dir, ["MBR-Ä77", "ZQ9"]).collect()
    assert sorted(report) == [
        ("dead_letter", AS_OF.date(), 7, 2, 5, 2),
        ("table", AS_OF.date(), 6, 2, 4, 0),
    ]

    (sandbox,) = set(checkpoint_dir.glob("claimgate/sandbox-*")) - existing_sandboxes
    remaining = [
        row
        for path in sandbox.rglob("part-*")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(remaining) == 9
    assert not any(
        (
            id_matches[row["member_id"]]
            if "member_id" in row
            else dlq_matches[row["letter"]]
        )
        for row in remaining
    )
