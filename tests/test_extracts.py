"""Tests for samples and extracts that preserve referential integrity."""

from collections import Counter
from pathlib import Path

import pytest

from paytally.functions.typed_text import NULL_VALUES
from paytally.investigations.audit import stratified_audit_sample
from paytally.models.reconciliation import read_or_build_mart
from paytally.plans import extracts
from paytally.sources.landed import read_landed_sources
from paytally.sources.schemas import SOURCES
from paytally.sources.versions import current_folder
from tests.support import plain_csv
from tests.support.tables import (
    assert_rows,
    order,
    make_payment,
    read_rows,
    run_reference_sql,
    collect_tuples,
    write_tables,
)


def find_related_rows(root, orders):
    """Return the rows related to the given orders, keyed by source."""

    def normalize_null_keys(row):
        return row | {
            key: None
            for key in extracts.JOIN_KEYS.values()
            if row.get(key) in NULL_VALUES
        }

    def semi_join(source, right_rows, join_key):
        keys = {row[join_key] for row in right_rows}
        return [
            row
            for row in map(normalize_null_keys, read_rows(root, source))
            if row[join_key] in keys
        ]

    child_rows = {
        name: semi_join(name, orders, "order_id")
        for name in ("order_items", "order_payments", "order_reviews")
    }
    return child_rows | {
        "orders": orders,
        "customers": semi_join("customers", orders, "customer_id"),
        "products": semi_join("products", child_rows["order_items"], "product_id"),
        "sellers": semi_join("sellers", child_rows["order_items"], "seller_id"),
        "category_translation": read_rows(root, "category_translation"),
    }


def build_expected_sample(spark, root, order_count):
    return find_related_rows(
        root,
        [
            row.asDict()
            for row in extracts.sample_orders(spark, root, order_count).collect()
        ],
    )


def count_rows_per_join_key(sample, sources):
    key_counts = Counter(
        (source, row[extracts.JOIN_KEYS[source]])
        for source in sources
        for row in sample[source]
    )
    return [(*source_and_key, count) for source_and_key, count in key_counts.items()]


def test_export_contains_sampled_orders_and_all_related_rows(
    spark, shop_root, tmp_path
):
    sample = build_expected_sample(spark, shop_root, 2000)
    assert len(sample["orders"]) == 2000
    extracts.sample_manifest(spark, shop_root, str(tmp_path), order_count=5, seed=1)
    assert_rows(
        extracts.coherent_sample_export(spark, shop_root, str(tmp_path)),
        count_rows_per_join_key(sample, SOURCES),
    )
    for source, columns in SOURCES.items():
        paths = Path(current_folder(spark, str(tmp_path)), source).glob("*.csv")
        records = [
            record
            for path in paths
            for record in plain_csv.read(path.read_bytes().decode())[1]
        ]
        assert len(records) == len(sample[source]) and list(records[0]) == list(columns)


def test_sample_preserves_monthly_order_distribution(spark, shop_root):
    def compute_monthly_shares(orders):
        monthly_counts = Counter(
            str(row["order_purchase_timestamp"])[:7] for row in orders
        )
        return {month: count / len(orders) for month, count in monthly_counts.items()}

    sample_shares = compute_monthly_shares(
        build_expected_sample(spark, shop_root, 2000)["orders"]
    )
    assert all(
        abs(sample_shares.get(month, 0) - share) < 0.02
        for month, share in compute_monthly_shares(
            read_rows(shop_root, "orders")
        ).items()
    )


def test_sample_joins_are_null_safe_and_preserve_duplicates(spark, odd_root):
    sample = build_expected_sample(spark, odd_root, 60)
    assert None in {row["order_id"] for row in sample["orders"]}
    assert_rows(
        extracts.sample_children(spark, odd_root, 60),
        count_rows_per_join_key(sample, extracts.CHILD_SOURCES),
    )
    assert_rows(
        extracts.sample_parents(spark, odd_root, 60),
        count_rows_per_join_key(sample, extracts.PARENT_TO_CHILD),
    )
    assert_rows(
        extracts.sample_manifest(spark, odd_root, order_count=60),
        [(name, len(rows)) for name, rows in sample.items()],
    )


def test_sampling_keeps_all_products_without_items_and_fails_without_orders(
    spark, tiny_root
):
    sources = read_landed_sources(spark, tiny_root)
    del sources["order_items"]
    sample = extracts.sample_related_sources(sources, 5)
    assert (
        "order_items" not in sample
        and sample["products"].count() == sources["products"].count()
    )
    del sources["orders"]
    with pytest.raises(FileNotFoundError):
        extracts.sample_related_sources(sources)


def test_landing_root_without_orders_does_not_fall_back_to_raw_csv(
    spark, tiny_root, tmp_path
):
    for table in ("csv_files.parquet", "raw_order_items.parquet"):
        (tmp_path / table).symlink_to(f"{tiny_root}/{table}")
    with pytest.raises(FileNotFoundError, match="no orders"):
        extracts.coherent_sample_export(spark, str(tmp_path))


def test_null_markers_in_join_keys_are_treated_as_null(spark, tmp_path):
    root = write_tables(
        tmp_path,
        orders=[order("NA")],
        order_payments=[make_payment(key, 1) for key in ("", None, "o")],
    )
    assert_rows(
        extracts.coherent_sample_export(spark, root),
        [("orders", None, 1), ("order_payments", None, 2)],
    )


def test_sample_of_valid_files_passes_every_rule(spark, large_root):
    results = extracts.sample_build_check(spark, large_root).collect()
    assert len(results) == 27 and all(
        result.passed and result.rows_checked > 0 for result in results
    )
    assert {
        result.rows_checked for result in results if result.model == "stg_orders"
    } == {2000}


def test_sample_of_dirty_files_has_no_orphans(spark, odd_root):
    results = extracts.sample_build_check(spark, odd_root, order_count=10).collect()
    assert {
        result.rows_checked for result in results if result.model == "stg_orders"
    } == {10}
    assert all(result.passed for result in results if result.rule == "relationships")
    assert not all(result.passed for result in results)


def test_case_extract_rebuilds_exactly_the_underpaid_rows(spark, filled_root, tmp_path):
    extracts.underpaid_case_extract(spark, filled_root, str(tmp_path))
    underpaid_rows = [
        row
        for row in run_reference_sql(filled_root, "fct_order_reconciliation")
        if row["recon_status"] == "underpaid"
    ]
    assert underpaid_rows
    assert_rows(read_or_build_mart(spark, str(tmp_path)), underpaid_rows)


def test_audit_sample_uses_equal_allocation_per_status(spark, any_root):
    orders = {
        row["order_id"]: (row["recon_status"], row["paid_minus_value"])
        for row in run_reference_sql(any_root, "order_balances")
    }
    stratum_sizes = Counter(status for status, _ in orders.values())
    sampled_rows = stratified_audit_sample(spark, any_root).collect()
    assert len({row.order_id for row in sampled_rows}) == len(sampled_rows)
    assert Counter(row.recon_status for row in sampled_rows) == {
        status: min(50, size) for status, size in stratum_sizes.items()
    }
    for row in sampled_rows:
        size = stratum_sizes[row.recon_status]
        assert tuple(row)[1:] == (*orders[row.order_id], size, size / min(50, size))


def test_audit_sample_is_deterministic_per_seed(spark, shop_root):
    first_sample, same_seed_sample, other_seed_sample = (
        set(collect_tuples(stratified_audit_sample(spark, shop_root, seed=seed)))
        for seed in (1, 1, 2)
    )
    assert first_sample == same_seed_sample != other_seed_sample
