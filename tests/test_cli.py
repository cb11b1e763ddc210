"""Test the CLI commands in the order a deployment uses them."""

import json
from itertools import batched
from operator import itemgetter
from pathlib import Path

import pytest

from claimgate.cli import COMMANDS, main
from claimgate.contracts.claims import ARRIVAL_ORDER
from claimgate.plans import discover_jobs
from claimgate.sources import schemas
from claimgate.sources.extract import AS_OF
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.sources.topics import FileTopic
from tests.compare import assert_same_rows, sql_rows, table_rows
from tests.extracts import V1, V2, make_df, schema_text

CLOCK = AS_OF.isoformat()


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that passes keyword arguments as options and returns stdout (stderr on failure)."""

    def run_command(*args, status=0, **options) -> str:
        option_names = (f"--{name.replace('_', '-')}" for name in options)
        flags = [
            name if value is True else f"{name}={value}"
            for name, value in zip(option_names, options.values())
        ]
        assert main([*map(str, args), *flags], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def site(spark, awkward_files, tmp_path) -> dict:
    """Write the edge-case messages to a topic as three files in arrival order and return the CLI options."""
    topic = FileTopic(spark, str(tmp_path / "topic")).create(segment_rows=200)
    for segment in batched(
        sorted(
            table_rows(awkward_files, "claim_messages"), key=itemgetter(*ARRIVAL_ORDER)
        ),
        200,
    ):
        topic.append(make_df(spark, list(segment), schemas.MESSAGES).coalesce(1))
    return {
        "topic": tmp_path / "topic",
        "registry": f"{awkward_files}/contract_registry.parquet",
        "clock": CLOCK,
    }


def sinks(base_dir: Path) -> dict:
    return {"table": base_dir / "claims", "dead_letters": base_dir / "letters"}


def stored(spark, base_dir: Path):
    return spark.read.parquet(str(base_dir / "claims")).drop(
        "event_day", "place_of_service"
    )


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.name, "--help"])
    assert (exc_info.value.code, command.name in capsys.readouterr().out) == (0, True)


def test_contract_compatibility_is_checked_before_registration(run, tmp_path):
    drafts = {
        "first": V1.schema_text,
        "second": V2.schema_text,
        "text": schema_text(claim_amount={"type": "string"}),
    }
    for name, schema_json in drafts.items():
        (tmp_path / name).write_text(schema_json)
    registry = tmp_path / "registry"
    run("register-contract", tmp_path / "first", registry=registry)
    assert (
        run("check-contract", tmp_path / "second", registry=registry) == "compatible\n"
    )
    assert "claim_amount" in run(
        "register-contract", tmp_path / "text", registry=registry, status=1
    )
    run("register-contract", tmp_path / "second", registry=registry)
    assert json.loads(run("latest-contract", registry=registry)) == {
        "id": 2,
        "version": 2,
    }
    assert json.loads(run("show-schema", registry=registry)) == json.loads(
        V2.schema_text
    )
    assert json.loads(run("register-contract", registry=registry)) == {
        "id": 1,
        "version": 1,
    }


def test_ingest_then_report_then_compact(spark, run, site, awkward_files, tmp_path):
    expected, dead_letters = (
        sql_rows(awkward_files, f"stream_ingest_{sink}")
        for sink in ("claims", "dead_letters")
    )
    run(
        "ingest",
        **site,
        **sinks(tmp_path),
        checkpoint=tmp_path / "checkpoint",
        batch_limit=400,
        drain=True,
    )
    assert_same_rows(stored(spark, tmp_path), expected)
    backfill_output = run("backfill", **site, **sinks(tmp_path))
    assert json.loads(backfill_output) == {
        "messages": 600,
        "inserted": 0,
        "dead_lettered": 0,
    }
    run(
        "ingest",
        **site,
        **sinks(tmp_path),
        checkpoint=tmp_path / "new-checkpoint",
        start="sinks",
        drain=True,
    )

    report = run("report", table=tmp_path / "claims").replace(" ", "")
    assert f"|{len(expected)}|{len(expected)}|" in report
    assert all(column in report for column in ("total_amount", "p95", "snapshots"))
    assert "|progress.jsonl|2|2|600|" in run(
        "throughput", logs=tmp_path / "checkpoint/progress.jsonl"
    ).replace(" ", "")
    assert run(
        "peek", dead_letters=tmp_path / "letters", count=len(dead_letters) + 1
    ).count("-RECORD") == len(dead_letters)

    assert json.loads(run("compact", table=tmp_path / "claims"))["rewritten_days"] > 0
    repair_output = run(
        "repair",
        table=tmp_path / "claims",
        quarantine=tmp_path / "removed",
        clock=CLOCK,
    )
    assert json.loads(repair_output) == {"removed_rows": 0}
    assert_same_rows(stored(spark, tmp_path), expected)


def test_ingest_starts_with_backward_incompatible_contract(spark, run, site, tmp_path):
    registry = tmp_path / "registry"
    (tmp_path / "draft").write_text(schema_text(payer_id={"type": "string"}))
    run("register-contract", registry=registry)
    run("backfill", **site | {"registry": registry}, **sinks(tmp_path / "old"))
    run(
        "register-contract",
        tmp_path / "draft",
        registry=registry,
        compatibility="FORWARD",
    )
    for base_dir in (tmp_path / "new", tmp_path / "old"):
        run(
            "ingest",
            **site | {"registry": registry},
            **sinks(base_dir),
            checkpoint=base_dir / "checkpoint",
            drain=True,
        )
        assert (
            "payer_id"
            in ParquetClaimsTable(spark, str(base_dir / "claims")).schema.names
        )


def test_erase_after_archive_removes_member_from_every_store(
    spark, run, site, tmp_path
):
    run("backfill", **site, **sinks(tmp_path))
    archive_result = json.loads(
        run(
            "archive",
            table=tmp_path / "claims",
            archive=tmp_path / "archive",
            clock=CLOCK,
        )
    )
    assert (
        archive_result["moved_rows"]
        == spark.read.parquet(str(tmp_path / "archive")).count()
        > 0
    )
    erase_result = json.loads(
        run("erase", **sinks(tmp_path), members="M-HOT", output=tmp_path / "receipt")
    )
    receipt_df = spark.read.parquet(str(tmp_path / "receipt"))
    assert {row.store for row in receipt_df.filter("erased > 0").collect()} == {
        "table",
        "archive",
        "dead_letter",
    }
    assert len(erase_result["to_delete"]) == 3
    assert stored(spark, tmp_path).filter("member_id = 'm-hot'").count() == 0


def test_publish_then_backfill_matches_direct_load_counts(run, awkward_files, tmp_path):
    records, registry = (
        f"{awkward_files}/{name}.parquet"
        for name in ("claim_intake", "contract_registry")
    )
    topic_options = {"topic": tmp_path / "topic", "registry": registry}
    publish_result = json.loads(
        run("publish", **topic_options, records=records, quarantine=tmp_path / "unfit")
    )
    assert publish_result["produced"] + publish_result["failed"] == len(
        table_rows(awkward_files, "claim_intake")
    )
    backfill_result = json.loads(
        run("backfill", **topic_options, **sinks(tmp_path), clock=CLOCK)
    )
    sink_options = {"table": tmp_path / "loaded", "quarantine": tmp_path / "invalid"}
    load_result = json.loads(run("load", records=records, **sink_options, clock=CLOCK))
    assert (
        backfill_result["inserted"]
        == load_result["inserted"]
        == len(sql_rows(awkward_files, "intake_events"))
    )
    assert (
        backfill_result["dead_lettered"] + publish_result["failed"]
        == load_result["in_quarantine"]
    )


def test_follow_updates_live_table_from_topic(
    spark, run, site, awkward_files, tmp_path
):
    run(
        "follow",
        "rejection-alerts",
        **site,
        folder=tmp_path / "alerts",
        batch_limit=400,
        drain=True,
    )
    run("compact-live", "rejection-alerts", folder=tmp_path / "alerts")
    run(
        "show",
        "rejection-alerts",
        folder=tmp_path / "alerts",
        output=tmp_path / "export",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "export")),
        sql_rows(awkward_files, "stream_rejection_alerts"),
    )


def test_report_supports_exported_table(run, awkward_files):
    table, commits = (
        f"{awkward_files}/{name}.parquet" for name in ("claim_events", "table_commits")
    )
    report = run("report", table=table, commits=commits).replace(" ", "")
    assert all(
        f"|{len(table_rows(awkward_files, name))}|" in report
        for name in ("claim_events", "table_commits")
    )


def test_backfill_fails_on_unknown_topic(run, site, tmp_path):
    assert "no topic" in run(
        "backfill", **site | {"topic": tmp_path / "typo"}, **sinks(tmp_path), status=1
    )


def test_jobs_are_listed_and_can_be_run_by_name(spark, run, awkward_files, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == sorted(
        discover_jobs()
    )
    run("run", "offset_gaps", data=awkward_files, output=tmp_path / "gaps")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")),
        sql_rows(awkward_files, "offset_gaps"),
    )


def test_job_accepts_clock_and_settings_from_command_line(
    spark, run, awkward_files, tmp_path
):
    run(
        "run",
        "validate_claims",
        data=awkward_files,
        clock=CLOCK,
        output=tmp_path / "errors",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "errors")),
        sql_rows(awkward_files, "validate_claims"),
    )
    run(
        "run",
        "dead_letter_peek",
        data=awkward_files,
        set="count=7",
        output=tmp_path / "letters",
    )
    assert spark.read.parquet(str(tmp_path / "letters")).count() == 7
    with pytest.raises(SystemExit, match="no setting called top"):
        run("run", "dead_letter_peek", data=awkward_files, set="top=7")


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []
