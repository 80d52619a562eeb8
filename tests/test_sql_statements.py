"""Check that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenantlens.cli import JOBS
from tenantlens.sqltext import load_statement, statement_files
from tests.comparison import assert_matches_sql

SQL_JOBS = [name for name in JOBS if name in statement_files()]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(job, dataset):
        assert_matches_sql(
            JOBS[job](spark, data_dirs[dataset]),
            data_dirs[dataset],
            load_statement(job),
        )

    selected_cases = [
        (test.callspec.params["job"], test.callspec.params["data"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(compare, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


def test_no_orphaned_sql_statements():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in statement_files().values()
    )
    for name in statement_files():
        assert (
            name in JOBS or name.startswith("exact_") or f"{{{{{name}}}}}" in all_sql
        ), name


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 'a' AS name, 1.0::DOUBLE AS amount",
        "SELECT 'a' AS name, 1.0::DOUBLE AS figure FROM range(2)",
        "SELECT 'a' AS name, 1.0001::DOUBLE AS figure",
        "SELECT 'a' AS name, NULL::DOUBLE AS figure",
        "SELECT 'A' AS name, 1.0::DOUBLE AS figure",
    ],
)
def test_assert_matches_sql_detects_mismatches(frame, awkward_dir, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            frame("name string, figure double", [("a", 1.0)]), awkward_dir, sql
        )
