"""Tests comparing data profiles and sketch estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from paytally.quality import profiles
from paytally.reports.breaks import PERCENTILES, approx_gap_quantiles
from paytally.reports.buyers import approx_monthly_buyers
from paytally.sources.schemas import SOURCES
from tests.support.tables import assert_rows, read_rows, run_reference_sql


@pytest.fixture(params=["large_root", "odd_root", "empty_root"])
def root(request):
    return request.getfixturevalue(request.param)


def iter_source_columns(root):
    for source, columns in SOURCES.items():
        rows = read_rows(root, source)
        for name in columns:
            yield source, name, [row[name] for row in rows]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_staging_views_are_registered_and_profiled(spark, any_root):
    expected = [
        (
            f"stg_{source}",
            list(SOURCES[source]).index(name) + 1,
            len(values),
            values.count(None),
        )
        for source, name, values in iter_source_columns(any_root)
    ]
    profile_df = profiles.staging_views(spark, any_root)
    assert_rows(profile_df.drop("column_name"), expected)
    assert all(
        spark.table(row.model).columns[row.column_position - 1] == row.column_name
        for row in profile_df.collect()
    )


def test_table_profiles_list_columns_with_nulls(spark, any_root):
    expected = []
    for source, columns in SOURCES.items():
        rows = read_rows(any_root, source)
        columns_with_nulls = [
            name for name in columns if any(row[name] is None for row in rows)
        ]
        expected.append(
            (
                f"raw_{source}",
                len(rows),
                len(columns),
                ", ".join(columns_with_nulls) or "(none)",
            )
        )
    assert_rows(profiles.profile_tables(spark, any_root), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, root):
    profile = {
        (row.table_name, row.column_name): row
        for row in profiles.approx_column_profile(spark, root).collect()
    }
    assert len(profile) == 44
    for source, name, values in iter_source_columns(root):
        row, non_null_values = profile[f"raw_{source}", name], [
            value for value in values if value is not None
        ]
        assert row.value_count == len(non_null_values)
        assert is_close(row.distinct_estimate, len(set(non_null_values)))
        assert bool(non_null_values) <= row.distinct_estimate <= row.value_count


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, root):
    items = read_rows(root, "order_items")
    exact_counts = Counter(
        (name, row[name])
        for row in items
        for name in ("order_id", "product_id", "seller_id")
        if row[name] is not None
    )
    hot_keys = {
        (row.column_name, row.key_value): row
        for row in profiles.approx_hot_keys(spark, root).collect()
    }
    assert hot_keys.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(items)
    }
    for key, row in hot_keys.items():
        assert (
            exact_counts[key]
            >= 0.005 * len(items)
            >= abs(row.count_estimate - exact_counts[key])
        )
        assert row.total_rows == len(items)


def test_sketches_merge_across_partitions(spark):
    df = spark.range(0, 300_000, 1, 300).selectExpr(
        "id", "if(id % 100 = 0, -1, id) AS key", "string(NULL) AS nothing"
    )
    (hot_key,) = profiles.find_frequent_keys(df, df.columns).collect()
    assert hot_key[:2] == ("key", "-1") and abs(hot_key.count_estimate - 3000) <= 1500
    estimates = {
        row.column_name: row.distinct_estimate
        for row in profiles.profile_cardinality(df).collect()
    }
    assert is_close(estimates["id"], 300_000) and estimates["nothing"] == 0


def test_gap_quantiles_are_within_rank_error_bound(spark, root):
    gaps_by_status = defaultdict(list)
    for row in run_reference_sql(root, "fct_order_reconciliation"):
        gaps_by_status[row["recon_status"]].append(abs(row["paid_minus_value"]))
    estimates = approx_gap_quantiles(spark, root).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (status, p) for status in gaps_by_status for p in PERCENTILES
    )
    for status, percentile, count, estimate in estimates:
        sorted_gaps = sorted(gaps_by_status[status])
        ranks = range(
            bisect_left(sorted_gaps, estimate) + 1,
            bisect_right(sorted_gaps, estimate) + 1,
        )
        assert count == len(sorted_gaps)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_approx_buyer_counts_per_period_are_within_tolerance(spark, root):
    buyers_by_month = defaultdict(list)
    for row in run_reference_sql(root, "dim_orders"):
        if row["customer_unique_id"] is not None and row["ordered_at"] is not None:
            buyers_by_month[
                12 * row["ordered_at"].year + row["ordered_at"].month
            ].append(row["customer_unique_id"])
    estimates = approx_monthly_buyers(spark, root).collect()
    assert len(estimates) == len(buyers_by_month)
    for year_month, order_count, *period_estimates in estimates:
        month_index = 12 * int(year_month[:4]) + int(year_month[5:])
        assert order_count == len(buyers_by_month[month_index])
        for estimate, window_months in zip(
            period_estimates, (1, 3, month_index), strict=True
        ):
            assert is_close(
                estimate,
                len(
                    {
                        buyer_id
                        for month in buyers_by_month
                        if 0 <= month_index - month < window_months
                        for buyer_id in buyers_by_month[month]
                    }
                ),
            )
