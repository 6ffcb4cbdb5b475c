"""Tests for publishing Parquet and CSV tables that can be read without this library."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from paytally.cli import main
from paytally.models.catalog import MART
from paytally.plans.handover import AMOUNT_COLUMNS, publish_plain_tables, publish_tables
from paytally.sources.landed import read_source
from paytally.sources.schemas import SOURCES, table_name
from tests.support import plain_csv
from tests.support.tables import (
    assert_rows,
    with_row_counter,
    order,
    read_rows,
    run_reference_sql,
    write_tables,
)


def test_corrected_tables_are_published_at_fixed_paths_for_external_readers(
    spark, odd_root, tmp_path
):
    manifest_df = publish_plain_tables(spark, odd_root, str(tmp_path))
    expected_tables = {table_name(name): read_rows(odd_root, name) for name in SOURCES}
    for name, query_name in {
        "raw_orders": "merge_order_updates",
        "raw_order_payments": "merge_payment_updates",
        MART: "incremental_mart_refresh",
    }.items():
        expected_tables[name] = [
            dict(list(row.items())[:-1])
            for row in run_reference_sql(odd_root, query_name)
        ]
    expected = []
    for name, rows in expected_tables.items():
        assert sorted(
            map(repr, pq.read_table(tmp_path / f"{name}.parquet").to_pylist())
        ) == sorted(map(repr, rows))
        files = (tmp_path / f"{name}.csv").glob("*.csv")
        csv_records = [
            record
            for file in files
            for record in plain_csv.read(file.read_bytes().decode())[1]
        ]
        total_amount = (
            round(sum(row[AMOUNT_COLUMNS[name]] or 0 for row in rows), 2)
            if name in AMOUNT_COLUMNS
            else None
        )
        for file_format, published_rows in {
            "parquet": rows,
            "csv": csv_records,
        }.items():
            null_count = sum(
                value is None for row in published_rows for value in row.values()
            )
            expected.append(
                (
                    name,
                    file_format,
                    f"{name}.{file_format}",
                    len(rows),
                    len(rows[0]),
                    null_count,
                    total_amount,
                )
            )
    assert_rows(manifest_df, expected)


def test_republish_overwrites_table_even_with_empty_input(
    spark, odd_root, empty_root, tmp_path
):
    for root in (odd_root, empty_root):
        assert (
            main(["publish", str(tmp_path), "--sources", root, "--formats", "csv"]) == 0
        )
    (file,) = (tmp_path / "raw_sellers.csv").glob("*.csv")
    assert plain_csv.read(file.read_text()) == (list(SOURCES["sellers"]), [])


def test_table_is_computed_once_for_both_formats(spark, tmp_path):
    df, row_counter = with_row_counter(spark.range(5))
    publish_tables({"numbers": df}, str(tmp_path))
    assert row_counter.value == 5


def test_csv_output_is_identical_with_or_without_parquet(spark, tmp_path):
    # These review messages are synthetic.
    messages = [None, "", "NA", " padded ", 'a "quote", and\r\ntwo lines', "ação"]
    timestamps = [None, datetime(1500, 1, 1), datetime(2023, 3, 12, 2, 30, 0, 1)]
    reviews = [
        {"review_comment_message": message, "review_creation_date": ts}
        for message in messages
        for ts in timestamps
    ]
    root = write_tables(tmp_path / "in", order_reviews=reviews * 2)
    df = read_source(spark, root, "order_reviews").selectExpr(
        "*", "map('b', '1', 'a', '2') AS `odd.name 1`", "-0D"
    )
    tables = {"filled": df, "empty": df.limit(0)}
    publish_tables(tables, str(tmp_path / "both"))
    publish_tables(tables, str(tmp_path / "alone"), ["csv", "csv"])
    for name in tables:
        (both_formats_file,), (csv_only_file,) = (
            (tmp_path / output_dir / f"{name}.csv").glob("*.csv")
            for output_dir in ("both", "alone")
        )
        assert both_formats_file.read_bytes() == csv_only_file.read_bytes()
    assert not list((tmp_path / "alone").rglob("*.parquet"))
