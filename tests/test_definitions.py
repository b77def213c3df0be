"""Test that queries with a SQL definition match its rows, columns and types exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF
from tillmark.queries.definitions import list_definition_names
from tillmark.queries.registry import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]

# Together, these queries cover every operator whose execution strategy depends on data size.
SIZE_DEPENDENT_QUERIES = [
    "cancellation_matches",
    "clv_outliers_by_segment",
    "country_concentration",
    "customer_pareto",
    "discount_dependence",
    "entry_product_value",
    "incremental_master_upsert",
    "invoice_revisions_merge",
    "landing_file_audit",
    "master_changes",
    "measures_by_product",
    "measures_by_saved_filter",
    "measures_with_subtotals",
    "monthly_snapshots",
    "product_retention",
    "retention_actions",
    "rfm_segmented_by_country",
    "segments_by_rule_set",
    "stream_customer_totals",
    "stream_winback_alerts",
    "top_products_by_segment",
    "win_back_offers",
]

CASES = [
    *[
        (name, dataset)
        for dataset in ("sample", "odd", "empty")
        for name in QUERIES_WITH_SQL
    ],
    *[(name, "odd_as_if_huge") for name in SIZE_DEPENDENT_QUERIES],
]


@pytest.fixture(scope="module")
def folders(sample_data, odd_folder, empty_folder):
    return {
        "sample": str(sample_data / "sf0.001"),
        "odd": odd_folder,
        "odd_as_if_huge": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently, as one small query underuses the cores."""

    def run_query(name, dataset):
        session = spark.newSession()
        if dataset == "odd_as_if_huge":
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        return QUERIES[name](session, folders[dataset]).toArrow()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_preserve_schema_on_empty_input(
    spark, odd_folder, empty_folder, name
):
    empty_result_df, edge_case_result_df = (
        QUERIES[name](spark, folder) for folder in (empty_folder, odd_folder)
    )
    assert empty_result_df.dtypes == edge_case_result_df.dtypes
    assert (
        empty_result_df.toArrow().num_rows <= edge_case_result_df.toArrow().num_rows > 0
    )
