"""Helpers for running jobs on small test inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from claimgate.operators import groups, joins
from claimgate.plans import discover_jobs
from claimgate.sources import day_folders
from tests.compare import collect_rows


class JobResult(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[dict]


@contextmanager
def tiny_limits() -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths for hot keys and large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(groups, "BLOCK_ROWS", 16)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 200)
        patch.setattr(day_folders, "SMALL_BATCH_ROWS", 400)
        yield


def run_selected_jobs(
    request,
    spark: SparkSession,
    data_dir: str,
    jobs: Mapping[str, Callable] | None = None,
    **settings,
) -> dict[str, Future[JobResult]]:
    """Run the job given by the `name` parameter of each selected test that uses the calling fixture.

    Jobs run concurrently because a small job spends most of its time in single-threaded query planning.
    """
    jobs = jobs or discover_jobs()
    job_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }

    def run_job(name: str) -> JobResult:
        result_df = jobs[name](spark, data_dir, **settings)
        return JobResult(result_df.dtypes, collect_rows(result_df))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in sorted(job_names, key=lambda name: ("stream" not in name, name))
        }
