"""Check that every job expressible in SQL matches its reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import jobs, plain_sql
from tallyhouse.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, physical_plan, write_tables

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if plain_sql(job)}
UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def check(spark, job, data_dir: str) -> None:
    result_df = job(spark, data_dir)
    plan = physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, plain_sql(job), data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        ),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, JOBS_WITH_SQL[case["name"]], data_dirs[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name, tables):
    outcomes[name, tables].result()
