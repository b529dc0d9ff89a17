"""Check each job that has a reference SQL query against DuckDB's result for that query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from deedlake.cli import discover_jobs
from deedlake.sql import load_sql
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
PACKAGES = {name: job.__module__.rpartition(".")[0] for name, job in JOBS.items()}
SQL_JOB_NAMES = [
    name for name in JOBS if (files(PACKAGES[name]) / "sql" / f"{name}.sql").is_file()
]


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, data_dir), load_sql(PACKAGES[name], name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(
                compare, spark, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "name",
    [
        "curate_market_stats",
        "fill_coordinates",
        "late_line_revisions",
        "load_counts",
        "price_outliers",
        "price_rollup",
        "repeated_line_impact",
        "sale_vs_snapshot",
        "watchlist_market_stats",
        "zone_version_history",
    ],
)
def test_job_matches_reference_sql_with_skew_and_large_lookups(
    spark, messy_dir, limits, name
):
    limits(group_rows=100, broadcast_rows=10)
    compare(spark, name, messy_dir)
