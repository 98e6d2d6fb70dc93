"""Check each job's output against the reference SQL query of the same name, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql
from tillhouse.cli import get_all_jobs

PACKAGES = ("ingest", "models", "plans", "quality", "reports", "graphs", "learning")
JOBS = get_all_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for package in PACKAGES
    for name, statement in vars(
        importlib.import_module(f"tillhouse.{package}.sql")
    ).items()
    if name.isupper() and name.lower() in JOBS
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def compare(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every Parquet write, since a materialized model's result is just a scan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, checked_writes):
    """Run the selected cases in a thread pool, since small jobs mostly wait on the scheduler."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for params in (test.callspec.params for test in selected_tests):
        with suppress(pytest.skip.Exception):
            data_dir = request.getfixturevalue(params["folder"])
            futures[params["name"], data_dir] = pool.submit(
                compare, spark, params["name"], data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "small_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(request, comparisons, name, folder):
    comparisons[name, request.getfixturevalue(folder)].result()
