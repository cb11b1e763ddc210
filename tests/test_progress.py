"""Tests for reading and summarising progress logs."""

import json
import math
import statistics

import pytest

from claimgate.plans.progress.throughput import progress_summary, summarize_progress
from claimgate.sources.progress_log import read_progress_lines
from tests.compare import group_rows, collect_rows, table_rows


def line(num_rows: int, rate: float) -> str:
    return json.dumps({"num_input_rows": num_rows, "processed_rows_per_sec": rate})


def parse_batch(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_summary(lines: list[str]) -> dict:
    parsed_lines = [parse_batch(text) for text in lines if text.strip(" \t\n\r\f\v")]
    batches = [batch for batch in parsed_lines if batch is not None]
    nonempty = [
        batch
        for batch in batches
        if type(batch.get("num_input_rows")) is int and batch["num_input_rows"] > 0
    ]
    raw_rates = (batch.get("processed_rows_per_sec") for batch in nonempty)
    rates = [
        rate
        for rate in raw_rates
        if type(rate) in (int, float) and math.isfinite(rate) and rate
    ]
    return {
        "batches": len(batches),
        "busy_batches": len(nonempty),
        "total_rows": sum(batch["num_input_rows"] for batch in nonempty) or None,
        "rate_median": statistics.median(rates) if rates else None,
        "rate_max": max(rates, default=None),
        "rate_p90": statistics.quantiles(rates, n=10)[8] if len(rates) > 1 else None,
        "malformed_lines": len(parsed_lines) - len(batches),
    }


def test_summary_matches_python_reference(spark, data_dir):
    logs = group_rows(table_rows(data_dir, "progress_lines"), "log_name")
    summaries = {
        row.pop("log_name"): row
        for row in collect_rows(progress_summary(spark, data_dir))
    }
    assert summaries.keys() == logs.keys()
    for name, lines in logs.items():
        assert summaries[name] == pytest.approx(
            expected_summary([row["line_text"] for row in lines]), abs=0.0501
        )


def test_summary_of_log_files(spark, tmp_path):
    logs = {
        "idle-between": [line(0, 0), line(1000, 4000), line(0, 0), line(1000, 6000)],
        "three": [line(10, 100), line(10, 300), line(10, 200)],
        "idle": [line(0, 0)],
        "blank": ["", " \r"],
    }
    for name, lines in logs.items():
        (tmp_path / name).write_text("\n".join(lines))
    summaries = summarize_progress(
        read_progress_lines(spark, str(tmp_path)), strict=True
    )
    assert sorted(summaries.collect()) == [
        ("blank", 0, 0, None, None, None, None, 0),
        ("idle", 1, 0, None, None, None, None, 0),
        ("idle-between", 4, 2, 2000, 5000, 6000, 7400, 0),
        ("three", 3, 3, 30, 200, 300, 360, 0),
    ]


def test_strict_summary_raises_with_location_of_truncated_line(spark, tmp_path):
    (tmp_path / "log").write_text(f"{line(1, 1)}\n\n{line(1, 1)[:-4]}\n")
    lines = read_progress_lines(spark, str(tmp_path))
    assert summarize_progress(lines).first().malformed_lines == 1
    with pytest.raises(Exception, match="line 3 of log is not a JSON object"):
        summarize_progress(lines, strict=True).collect()


def test_line_numbers_are_contiguous_across_file_splits(
    spark, tmp_path, small_blocks, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "200"})
    (tmp_path / "log").write_text("".join(f"{line_no}\n" for line_no in range(1, 301)))
    lines = read_progress_lines(spark, str(tmp_path)).collect()
    assert sorted((row.line_no, row.line_text) for row in lines) == [
        (n, str(n)) for n in range(1, 301)
    ]
