"""Check every query that has reference SQL against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from paytally.queries import QUERIES
from paytally.statements import has_statement
from tests.support.odd_shop import generate_edge_case_tables
from tests.support.tables import assert_rows, run_reference_sql, write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

SKEW_HANDLING_QUERIES = [
    "fct_order_reconciliation",
    "dim_orders",
    "customer_address_history",
    "order_status_history",
    "payment_method_ranking",
    "report_underpaid_queue",
    "stray_payment_matching",
    "payment_line_allocation",
    "payment_sequence_gaps",
    "repeat_underpayers",
    "installment_interest_profile",
    "recon_status_history",
    "payment_update_context",
    "seller_payouts",
]


@pytest.fixture(scope="module", params=["shop_root", "odd_root", "empty_root"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, root):
    """Return a future for each selected query. Queries run concurrently because planning dominates small jobs."""

    def run_query(name):
        df = QUERIES[name](spark, root)
        return SimpleNamespace(columns=df.columns, collect=df.collect().copy)

    selected_queries = {
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(root, results, name):
    assert_rows(results[name].result(), run_reference_sql(root, name))


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, as_if_large, tmp_path, name):
    root = write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    assert_rows(QUERIES[name](spark, root), run_reference_sql(root, name))
