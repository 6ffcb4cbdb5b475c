"""Publish tables to stable paths that any Parquet or CSV reader can open."""

import uuid
from collections.abc import Collection, Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.functions.typed_text import unless_null_spelling
from paytally.models.catalog import MART
from paytally.models.reconciliation import read_or_build_mart, read_stored_mart
from paytally.operators.rows import union_by_name
from paytally.plans.landing import land_sources
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, read_source_with_changes
from paytally.plans.refresh import refresh_orders
from paytally.session import run_concurrently
from paytally.sources.csv_folder import write_csv
from paytally.sources.files import Location
from paytally.sources.landed import is_landing_root, read_landed_sources, read_source
from paytally.sources.schemas import table_name
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table

FORMATS = ("parquet", "csv")

# The column summed as a control total, which consumers use to validate each table.
AMOUNT_COLUMNS = {
    "raw_order_items": "price",
    "raw_order_payments": "payment_value",
    MART: "paid_minus_value",
}


def load_tables_to_publish(
    spark: SparkSession, source_root: str | None = None, mart: str | None = None
) -> dict[str, DataFrame]:
    """Load the tables of a landing root or exported sample, plus the mart at ``mart``, keyed by published name."""
    tables = {MART: read_stored_mart(spark, mart)} if mart else {}
    if not source_root:
        return tables
    landing_root = (
        source_root
        if is_landing_root(spark, source_root)
        else new_scratch_path(spark, "landing")
    )
    if landing_root != source_root:
        land_sources(spark, source_root, landing_root)
    return tables | {
        table_name(name): df
        for name, df in read_landed_sources(spark, landing_root, True).items()
    }


def publish_tables(
    tables: Mapping[str, DataFrame], out: str, formats: Collection[str] = FORMATS
) -> None:
    """Write each table to one flat folder per format, ``<out>/<name>.<format>``.

    All outputs are fully staged before any is moved into place. Replaced outputs are archived under
    ``<out>/_replaced``, since nothing under an output folder is ever deleted.
    """
    if not tables or not set(formats) <= set(FORMATS):
        raise ValueError(
            f"Name at least one table, and formats among {', '.join(FORMATS)}"
        )
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex
    output_paths = dict.fromkeys(
        f"{name}.{file_format}" for name, file_format in product(tables, formats)
    )

    def stage_table(name: str) -> None:
        df = tables[name]
        staging_prefix = f"{out}/_drafts/{run_id}/{name}"
        if "parquet" in formats:
            df.write.parquet(f"{staging_prefix}.parquet")
            # Write the CSV from these Parquet files, so the table's scans and joins run only once.
            df = spark.read.schema(df.schema).parquet(f"{staging_prefix}.parquet")
        if "csv" in formats:
            write_csv(df, f"{staging_prefix}.csv")

    run_concurrently(spark, stage_table, tables)
    folder = Location(spark, out)
    for path in output_paths:
        if folder.has(path):
            folder.move(path, f"_replaced/{run_id}/{path}")
        folder.move(f"_drafts/{run_id}/{path}", path)


def summarize_published_tables(
    spark: SparkSession,
    out: str,
    table_names: Collection[str],
    formats: Collection[str] = FORMATS,
) -> DataFrame:
    """Read back each published path and return its row count, column count, null count and control total."""

    def summarize_output(output: tuple[str, str]) -> DataFrame:
        name, file_format = output
        path = f"{name}.{file_format}"
        if file_format == "csv":
            df = spark.read.csv(
                f"{out}/{path}", header=True, multiLine=True, escape='"', lineSep="\n"
            )
        else:
            df = spark.read.parquet(f"{out}/{path}")
        aliases = {column: f"c{index}" for index, column in enumerate(df.columns)}
        value_exprs = (
            map(unless_null_spelling, aliases.values())
            if file_format == "csv"
            else aliases.values()
        )
        control_total = money.total(
            f"double({aliases.get(AMOUNT_COLUMNS.get(name), 'NULL')})"
        )
        return (
            df.toDF(*aliases.values())
            .select(
                *map(F.lit, (name, file_format, path)),
                F.count("*"),
                F.lit(len(aliases)),
                F.expr(" + ".join(f"count_if({expr} IS NULL)" for expr in value_exprs)),
                control_total if name in AMOUNT_COLUMNS else F.lit(None).cast("double"),
            )
            .toDF(
                "table_name",
                "file_format",
                "path",
                "row_count",
                "column_count",
                "null_fields",
                "amount",
            )
        )

    return union_by_name(
        run_concurrently(spark, summarize_output, product(table_names, formats))
    )


def publish_plain_tables(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Publish the sources and the mart, republish the tables affected by the change logs, and summarize the outputs."""
    out = out or new_scratch_path(spark, "handover")
    mart = Table(spark, new_scratch_path(spark, "mart")).replace(
        read_or_build_mart(spark, root)
    )
    tables = load_tables_to_publish(spark, root, mart.location)
    publish_tables(tables, out)
    refresh_orders(mart, partial(read_source, spark, root))
    updated_tables = {
        table_name(log.source): read_source_with_changes(spark, root, log).drop(
            "last_update_id"
        )
        for log in (ORDER_LOG, PAYMENT_LOG)
    }
    publish_tables(
        updated_tables | load_tables_to_publish(spark, mart=mart.location), out
    )
    return summarize_published_tables(spark, out, tables)
