"""Helpers for writing small landing tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paytally.sources.schemas import FEEDS, SOURCES, table_name
from paytally.statements import build_statement

TABLE_SCHEMAS = SOURCES | FEEDS
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_rows(root, name, rows):
    """Append rows to a table as a new Parquet file. Each row is a dict, and omitted columns are null."""
    table_dir = Path(root) / f"{table_name(name)}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(root, **tables):
    """Write all landing tables under ``root`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_rows(root, name, tables.get(name, ()))
    return str(root)


def read_rows(root, name):
    return pq.read_table(f"{root}/{table_name(name)}.parquet").to_pylist()


def make_item(order_id, price, freight=0.0, **others):
    base_row = {"order_id": order_id, "order_item_id": 1, "product_id": "p"}
    return base_row | {"price": price, "freight_value": freight} | others


def make_payment(order_id, value, method="credit_card", number=1, **others):
    return {
        "order_id": order_id,
        "payment_sequential": number,
        "payment_type": method,
        "payment_value": value,
    } | others


def order(order_id, at=None, **others):
    base_row = {
        "order_id": order_id,
        "customer_id": f"c-{order_id}",
        "order_status": "delivered",
    }
    return base_row | {"order_purchase_timestamp": at} | others


def run_reference_sql(root, name):
    """Run the named SQL statement in DuckDB against the landing tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in map(table_name, TABLE_SCHEMAS):
            path = Path(root) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = conn.sql(build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        if both_floats
        else left == right
    )


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows (tuples or dicts), including duplicates, in any order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual = collect_tuples(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented each time Spark evaluates a row."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def increment_counter():
        row_counter.add(1)
        return True

    return (
        df.where(F.udf(increment_counter, "boolean").asNondeterministic()()),
        row_counter,
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
