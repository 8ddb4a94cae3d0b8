"""Check that every exact query returns the same rows as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rigtally.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql, load_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]
FOLDERS = ("ordinary", "awkward", "empty")

# Queries whose plans depend on the input size.
SIZE_DEPENDENT = (
    "interval_chains",
    "activities_describe",
    "activity_histograms",
    "allocate_days",
    "ticket_facts_describe",
    "duplicate_activity_rows",
    "job_type_frequency",
    "export_validation",
    "ledger_label_codes",
    "ledger_features",
    "ordered_holdout",
    "ticket_facts_refresh",
)


def compare(spark, name, folder):
    assert_matches_sql(QUERIES[name](spark, folder), folder, load_reference_sql(name))


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each alone leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestExactQueries:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    @pytest.mark.parametrize("folder", FOLDERS)
    def test_matches_sql(self, comparisons, name, folder):
        comparisons[name, folder].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_range_partitioning_and_salting(
    spark, as_if_large, awkward, name
):
    compare(spark, name, awkward)
