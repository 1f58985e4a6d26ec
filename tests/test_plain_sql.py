"""Check that each job with a reference SQL query returns the same schema and rows as that query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.hardships import crash_after_write, split_replays_after, lower_size_limits
from tests.support import normalize_result, run_sql
from waytally.catalog import jobs, load_reference_sql

JOBS, SQL = jobs(), load_reference_sql()
INCREMENTAL_JOBS = [
    name
    for name, job in JOBS.items()
    if ".streaming." in job.__module__ or name.endswith("_merge")
]


def side_by_side(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future]]:
    """Run the jobs for a class's selected tests in a thread pool, since each is mostly idle on small tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name: normalize_result(run_job(name)), name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, data_root):
    yield from side_by_side(
        request, lambda name: JOBS[name](spark.newSession(), str(data_root / "sf0.01"))
    )


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir, tmp_path_factory):
    """Run jobs with large-data code paths and arbitrary micro-batch boundaries. Incremental jobs crash once."""
    work_dir = tmp_path_factory.mktemp("resumed")

    def run_job(name: str) -> DataFrame:
        if name not in INCREMENTAL_JOBS:
            return JOBS[name](spark.newSession(), awkward_dir)
        with pytest.raises((StreamingQueryException, OSError), match="power cut"):
            JOBS[name](spark.newSession(), awkward_dir, str(work_dir / name))
        return JOBS[name](spark.newSession(), awkward_dir, str(work_dir / name))

    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_size_limits(monkeypatch)
        split_replays_after(monkeypatch, 400, 1100, 1500)
        crash_after_write(monkeypatch, 2)
        yield from side_by_side(request, run_job)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    yield from side_by_side(
        request, lambda name: JOBS[name](spark.newSession(), empty_dir)
    )


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_returns_expected_row_count(self, empty_results, empty_dir, name):
        assert len(empty_results[name].result()) == (
            len(run_sql(empty_dir, SQL[name])) if name in SQL else 0
        )
