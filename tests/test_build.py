"""Tests for the quality-gated build, order quarantine and CLI."""

import json

import pytest

from paytally.cli import main
from paytally.models.catalog import MART, Models
from paytally.operators.rows import create_report_df
from paytally.plans.build import csv_to_mart, gated_model_build
from paytally.plans.quarantine import quarantine_bad_orders
from paytally.quality.rules import AcceptedValues, Between, Relationship, check_rules
from paytally.quality.suite import RULES, dq_not_null, dq_suite
from paytally.queries import QUERIES
from paytally.sources.landed import read_landed_sources, write_sources
from paytally.sources.schemas import SOURCES
from paytally.sources.tables import Table
from tests.support import plain_csv
from tests.support.tables import (
    add_rows,
    assert_rows,
    executed_plan,
    make_item,
    order,
    make_payment,
    read_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def clean_root(tmp_path):
    return write_tables(
        tmp_path / "in",
        orders=[order("o")],
        order_items=[make_item("o", 5)],
        order_payments=[make_payment("o", 5)],
    )


def collect_non_passing_models(statuses_df):
    return {
        row.model: row.status for row in statuses_df.collect() if row.status != "passed"
    }


@pytest.mark.parametrize(
    ("bad_payment", "expected"),
    [
        (
            make_payment("o", 1, "crypto"),
            {
                "stg_order_payments": "failed",
                "int_order_payments": "skipped",
                MART: "skipped",
            },
        ),
        (make_payment("o", -9), {"int_order_payments": "failed", MART: "skipped"}),
    ],
)
def test_rule_failure_skips_downstream_models_and_preserves_existing_mart(
    spark, clean_root, tmp_path, bad_payment, expected
):
    output_dir = str(tmp_path / "out")
    assert (
        collect_non_passing_models(gated_model_build(spark, clean_root, output_dir))
        == {}
    )
    assert (
        Table(spark, f"{output_dir}/rule_results").read().where("passed").count() == 27
    )
    add_rows(clean_root, "order_payments", [bad_payment])
    assert (
        collect_non_passing_models(gated_model_build(spark, clean_root, output_dir))
        == expected
    )
    assert_rows(
        Table(spark, f"{output_dir}/{MART}").read().select("total_paid"), [(5.0,)]
    )


def test_unrelated_model_failure_does_not_block_mart(spark, clean_root):
    add_rows(clean_root, "order_reviews", [{"review_score": 6}])
    assert collect_non_passing_models(gated_model_build(spark, clean_root)) == {
        "stg_order_reviews": "failed"
    }


def test_csv_to_mart_matches_reference_and_is_idempotent(spark, shop_root, tmp_path):
    files = read_rows(shop_root, "csv_files")
    parsed = {
        source: plain_csv.parse_records(files, source, schema)
        for source, schema in SOURCES.items()
    }
    expected = run_reference_sql(write_tables(tmp_path / "parsed", **parsed), MART)
    assert expected
    for _ in range(2):
        assert_rows(csv_to_mart(spark, shop_root, str(tmp_path / "out")), expected)


def test_staging_model_fails_when_source_has_no_files(spark, tiny_root, tmp_path):
    files = [
        file
        for file in read_rows(tiny_root, "csv_files")
        if file["source_name"] != "order_payments"
    ]
    mart_df = csv_to_mart(
        spark, write_tables(tmp_path / "in", csv_files=files), str(tmp_path / "out")
    )
    assert len(mart_df.columns) == 12 and mart_df.isEmpty()
    statuses_df = Table(spark, str(tmp_path / "out/model_statuses")).read()
    assert collect_non_passing_models(statuses_df) == {
        "stg_order_payments": "failed",
        "int_order_payments": "skipped",
        MART: "skipped",
    }


def test_failure_counts_match_violation_rows(spark, odd_root):
    models = Models.landed(spark, odd_root)
    expected = [
        (rule.model, rule.column, rule.kind, rule.violations(models).count())
        for rule in RULES
    ]
    assert_rows(check_rules(models, RULES).drop("rows_checked", "passed"), expected)


def test_rules_apply_to_arbitrary_dataframes(spark):
    models = {
        "child": create_report_df(spark, [(1,), (1,), (7,), (7,), (None,)], "n int"),
        "parent": create_report_df(spark, [(1,), (1,), (None,)], "id bigint"),
    }
    rules = [
        Between("child", "n", greatest=5),
        AcceptedValues("child", "n", (1, 2)),
        Relationship("child", "n", "parent", "id"),
    ]
    results_df = check_rules(models, rules).select("rule", "rows_checked", "failures")
    assert_rows(
        results_df,
        [("between", 5, 2), ("accepted_values", 5, 1), ("relationships", 5, 2)],
    )


def test_violating_rows_are_queryable_with_all_columns(spark, odd_root):
    dq_not_null(spark, odd_root)
    expected = [
        row
        for row in run_reference_sql(odd_root, "stg_order_items")
        if row["product_id"] is None
    ]
    assert_rows(spark.table("not_null_stg_order_items_product_id"), expected)


def test_quarantined_and_clean_rows_reconcile_with_input(
    spark, odd_root, clean_root, tmp_path
):
    output_dir = str(tmp_path / "out")
    quarantine_bad_orders(spark, clean_root, output_dir)
    reasons = {
        row.order_id: row.reason
        for row in quarantine_bad_orders(spark, odd_root, output_dir).collect()
    }
    quarantined = read_landed_sources(
        spark, f"{output_dir}/quarantine", extra_columns=True
    )
    for name in ("orders", "order_items", "order_payments"):
        expected_quarantined = [
            row | {"reason": reasons[row["order_id"]]}
            for row in read_rows(odd_root, name)
            if row["order_id"] in reasons
        ]
        assert_rows(quarantined[name], expected_quarantined)
    assert_rows(
        Table(spark, f"{output_dir}/{MART}").read(),
        [
            row
            for row in run_reference_sql(odd_root, MART)
            if row["order_id"] not in reasons
        ],
    )


def test_quarantine_write_does_not_scan_clean_rows(
    spark, at_either_scale, tmp_path, monkeypatch
):
    order_ids = ["clean", "", "twice", "twice", None]
    root = write_tables(
        tmp_path / "in",
        orders=map(order, order_ids),
        order_items=[make_item(order_id, 5) for order_id in [*order_ids, "unknown"]],
        order_payments=[make_payment("clean", 5)],
    )
    scanned_row_counts = {}

    def write_sources_spy(sources, target_dir):
        for name, df in sources.items():
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            scanned_row_counts[name] = scan.metrics().apply("numOutputRows").value()
        write_sources(sources, target_dir)

    monkeypatch.setattr("paytally.plans.quarantine.write_sources", write_sources_spy)
    output_dir = str(tmp_path / "out")
    expected_quarantined = [
        ("twice", "repeated_order", 2, 2, 0),
        (None, "null_order_id", 1, 1, 0),
    ]
    assert_rows(
        quarantine_bad_orders(spark, root, output_dir),
        [*expected_quarantined, ("unknown", "unknown_order", 0, 1, 0)],
    )
    assert_rows(
        Table(spark, f"{output_dir}/{MART}").read().select("order_id"),
        [("clean",), ("",)],
    )
    payments_df = read_landed_sources(
        spark, f"{output_dir}/quarantine", extra_columns=True
    )["order_payments"]
    assert payments_df.isEmpty() and payments_df.columns == [
        *SOURCES["order_payments"],
        "reason",
    ]
    assert scanned_row_counts == {"orders": 3, "order_items": 4, "order_payments": 0}


def test_validated_mart_is_published_without_copying_files(
    spark, clean_root, tmp_path, monkeypatch
):
    validated_files = []

    def check_rules_spy(models, rules):
        validated_files.extend(models[MART].inputFiles())
        return check_rules(models, rules)

    monkeypatch.setattr("paytally.plans.quarantine.check_rules", check_rules_spy)
    quarantine_bad_orders(spark, clean_root, str(tmp_path / "out"))
    assert validated_files and sorted(validated_files) == sorted(
        Table(spark, f"{tmp_path}/out/{MART}").read().inputFiles()
    )


def test_rule_failure_after_quarantine_leaves_both_outputs_unchanged(
    spark, odd_root, clean_root, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    quarantine_bad_orders(spark, clean_root, output_dir)
    monkeypatch.setattr(
        "paytally.plans.quarantine.rules_of",
        lambda _: [Between(MART, "item_count", greatest=0)],
    )
    with pytest.raises(RuntimeError, match="Rules still fail"):
        quarantine_bad_orders(spark, odd_root, output_dir)
    assert_rows(
        Table(spark, f"{output_dir}/{MART}").read().select("order_id"), [("o",)]
    )
    assert all(
        df.isEmpty()
        for df in read_landed_sources(spark, f"{output_dir}/quarantine").values()
    )


def test_cli_exits_nonzero_on_rule_failure_or_missing_input(
    spark, clean_root, odd_root, tmp_path
):
    assert main(["test", clean_root]) == 0
    assert main(["test", odd_root]) == 1
    assert main(["build", odd_root, str(tmp_path / "out")]) == 1
    assert main(["mart", str(tmp_path / "nowhere"), str(tmp_path / "mart")]) == 2


def test_cli_loads_additional_rules_from_file(spark, clean_root, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(
            [
                {
                    "model": "stg_order_items",
                    "column": "price",
                    "kind": "between",
                    "greatest": 4,
                }
            ]
        )
    )
    assert (
        main(["build", clean_root, str(tmp_path / "out"), "--rules", str(rules_path)])
        == 1
    )
    assert not Table(spark, str(tmp_path / "out" / MART)).exists()


def test_rule_referencing_unknown_model_raises(spark, clean_root):
    with pytest.raises(ValueError, match="stg_order_item$"):
        gated_model_build(
            spark,
            clean_root,
            rules=[*RULES, Between("stg_order_item", "price", least=0)],
        )
    with pytest.raises(ValueError, match="stg_seller$"):
        dq_suite(
            spark,
            clean_root,
            [Relationship("stg_order_items", "seller_id", "stg_seller", "seller_id")],
        )


def test_dq_suite_aggregates_large_source_once(spark, as_if_large, odd_root):
    results_df = dq_suite(spark, odd_root)
    assert "payment_value" not in executed_plan(results_df)
    assert_rows(results_df, run_reference_sql(odd_root, "dq_suite"))


def test_cli_freshness_fails_on_stale_sources(spark, shop_root):
    assert main(["freshness", shop_root, "--at", "2024-03-01", "--hours", "2400"]) == 0
    assert main(["freshness", shop_root, "--at", "2025-03-01"]) == 1


def test_cli_reports_missing_or_malformed_input(spark, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    assert main(["land", str(raw_dir), output_dir]) == 2
    raw_dir.mkdir()
    assert main(["build", str(raw_dir), output_dir]) == 2
    # The quote is intentionally left unclosed to make the CSV malformed.
    (raw_dir / "orders.csv").write_text('order_id\n"o1\n')
    capsys.readouterr()
    assert main(["land", str(raw_dir), output_dir]) == 2
    assert f"{raw_dir}/orders.csv" in capsys.readouterr().err


def test_cli_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_cli_runs_end_to_end_from_raw_files_to_dashboard(
    spark, clean_root, tmp_path, capsys
):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    assert main(["sample", clean_root, raw_dir, "--orders", "10"]) == 0
    assert main(["run", raw_dir, output_dir]) == 0
    assert (
        main(
            [
                "query",
                "status_triage",
                f"{output_dir}/landing",
                "--out",
                f"{output_dir}/triage",
            ]
        )
        == 0
    )
    assert main(["compact", f"{output_dir}/triage"]) == 0
    assert_rows(
        Table(spark, f"{output_dir}/triage").read(), [("reconciled", 1, 1.0, 0.0)]
    )
    assert (
        main(
            [
                "dashboard",
                f"{output_dir}/{MART}",
                f"{output_dir}/panels",
                "--order-status",
                "delivered",
            ]
        )
        == 0
    )
    assert "reconciled_share" in capsys.readouterr().out
