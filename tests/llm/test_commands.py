"""Tests for the CLI and for the query plans of operators that must run without Python workers."""

import re

import pytest

from claimgate import scratch
from claimgate.llm import queries, simhash
from claimgate.llm.__main__ import COMMANDS, main
from tests.compare import table_rows


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (exc_info.value.code, "output" in capsys.readouterr().out) == (0, True)


def test_command_writes_all_result_rows(spark, sample, tmp_path):
    main(["fingerprint", sample, str(tmp_path / "prints")], spark)
    assert spark.read.parquet(str(tmp_path / "prints")).count() == len(
        table_rows(sample, "documents")
    )


def close_fingerprints(spark, data_dir):
    return simhash.find_neighbours_within_radius(
        queries.document_fingerprints(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.source_mix, close_fingerprints]
)
def test_plans_have_no_python_execution_or_cross_joins(
    spark, sample, monkeypatch, capsys, query
):
    save_table = scratch.save_table
    monkeypatch.setattr(
        scratch, "save_table", lambda df, folder: df.explain() or save_table(df, folder)
    )
    query(spark, sample).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
