"""Run the examples in `tests/examples` and check them against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import jobs
from tests.examples import Example, sales, staff, time_series, trade, warehouse
from tests.support import assert_same_rows, settings, write_tables

JOBS = jobs()
EXAMPLES = [
    *sales.EXAMPLES,
    *staff.EXAMPLES,
    *time_series.EXAMPLES,
    *trade.EXAMPLES,
    *warehouse.EXAMPLES,
]


def check(spark, example: Example, folder) -> None:
    result_df = JOBS[example.job](
        spark, write_tables(folder, **example.tables), **example.parameters
    )
    assert_same_rows(
        result_df.filter(example.where).select(*example.columns.split()),
        example.expected,
    )


@pytest.fixture(scope="class")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool, since one small job leaves most cores idle."""
    selected_indices = [
        item.callspec.params["number"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    data_dirs = {
        index: tmp_path_factory.mktemp("example") for index in selected_indices
    }
    yield {
        index: pool.submit(check, spark, EXAMPLES[index], data_dir)
        for index, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


class TestExamples:
    @pytest.mark.parametrize(
        "number", range(len(EXAMPLES)), ids=[example.job for example in EXAMPLES]
    )
    def test_job_returns_expected_rows(self, outcomes, number):
        outcomes[number].result()


def test_large_numbers_are_exact_with_ansi_mode_disabled(spark, tmp_path_factory):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        for example in EXAMPLES:
            if (
                example.tables is sales.LARGE_AMOUNT_TABLES
                or example.job == "document_sales_over_target"
            ):
                check(spark, example, tmp_path_factory.mktemp("example"))
