"""Referentially consistent extracts: selected orders with all their child rows and referenced parent rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paytally.functions.typed_text import unless_null_spelling
from paytally.models.catalog import Models
from paytally.models.reconciliation import UNDERPAID, order_balances
from paytally.operators.joins import semi_join
from paytally.operators.rows import create_report_df, union_by_name
from paytally.operators.sampling import sample_rows
from paytally.plans.build import fill_missing_sources
from paytally.plans.landing import land_sources
from paytally.quality.rules import check_rules
from paytally.quality.suite import RULES
from paytally.session import run_concurrently
from paytally.sources.csv_folder import (
    Deliveries,
    read_csv_folder,
    read_deliveries,
    write_csv,
)
from paytally.sources.csv_schema import read_header_columns
from paytally.sources.csv_text import read_typed, storable_names, text_fields
from paytally.sources.landed import (
    is_landing_root,
    read_landed_sources,
    read_source,
    write_sources,
)
from paytally.sources.schemas import SOURCES
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.versions import publishing

SAMPLE_ORDERS = 2000
SEED = 42

# The join key that links each source to the rest of an extract.
JOIN_KEYS = {
    "orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_translation": "product_category_name",
}
CHILD_SOURCES = ("order_items", "order_payments", "order_reviews")
# Maps each parent source to the child source that references it.
PARENT_TO_CHILD = {
    "customers": "orders",
    "products": "order_items",
    "sellers": "order_items",
}

Sources = Mapping[str, DataFrame]


def filter_related_sources(
    sources: Sources, orders: DataFrame, order_ids: DataFrame
) -> dict[str, DataFrame]:
    """Filter the sources to ``orders``, the child rows of ``order_ids`` and the parent rows of both.

    Joins are null-safe and never duplicate rows. A source that no available source references is left unfiltered.
    """
    filtered = {**sources, "orders": orders}
    for child in filtered.keys() & CHILD_SOURCES:
        filtered[child] = semi_join(
            filtered[child], order_ids, "order_id", nulls_match=True
        )
    if "order_items" in filtered:
        filtered["order_items"] = materialize(filtered["order_items"])
    for parent, child_source in PARENT_TO_CHILD.items():
        if parent in filtered and child_source in filtered:
            filtered[parent] = semi_join(
                filtered[parent],
                filtered[child_source],
                JOIN_KEYS[parent],
                nulls_match=True,
            )
    return filtered


def _normalize_null_keys(df: DataFrame) -> DataFrame:
    """Convert empty or null-like join keys to null, so they join the same way they would after a CSV round trip."""
    keys = [column for column in df.columns if column in JOIN_KEYS.values()]
    return df.withColumns({key: F.expr(unless_null_spelling(key)) for key in keys})


def sample_related_sources(
    sources: Sources, order_count: int = SAMPLE_ORDERS, seed: int = SEED
) -> dict[str, DataFrame]:
    """Return a deterministic sample of order rows, with their related rows from the other sources."""
    if "orders" not in sources:
        raise FileNotFoundError("There are no orders to sample")
    sources = {name: _normalize_null_keys(df) for name, df in sources.items()}
    orders = materialize(sample_rows(sources["orders"], order_count, seed))
    return filter_related_sources(sources, orders, orders)


def read_sources_as_text(deliveries: Deliveries) -> dict[str, DataFrame]:
    """Read the modelled sources from CSV with every column as a string, so that copying them preserves all values."""
    headers = {
        source: list(columns)
        for source, columns in read_header_columns(deliveries).items()
        if source in SOURCES
    }
    return {
        source: deliveries.read_text(source, names)
        .drop("file_id", "source_name")
        .toDF(*storable_names(names))
        for source, names in headers.items()
    }


def export_csv(sources: Sources, out: str) -> DataFrame:
    """Write the sources as a raw CSV folder, replacing any previous export, and return the row count per source."""
    spark = next(iter(sources.values())).sparkSession

    def export_source(source: str) -> tuple[str, int]:
        observation = Observation()
        write_csv(
            sources[source].observe(observation, F.expr("count(*) AS records")),
            f"{folder}/{source}",
        )
        return source, observation.get["records"]

    with publishing(spark, out) as folder:
        counts = create_report_df(
            spark,
            run_concurrently(spark, export_source, sources),
            "source_name string, row_count bigint",
        )
        counts.write.json(f"{folder}/row_counts")
    return counts


def sample_manifest(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    order_count: int = SAMPLE_ORDERS,
    seed: int = SEED,
) -> DataFrame:
    """Export a referentially consistent sample as CSV, and return the row count per source.

    ``root`` is a landing root or a raw folder. If it contains any landed source it is treated as a landing
    root, and the export fails if the landed orders are missing.
    """
    if is_landing_root(spark, root):
        sources = read_landed_sources(spark, root, extra_columns=True)
    else:
        sources = read_sources_as_text(read_deliveries(spark, root))
    return export_csv(
        sample_related_sources(sources, order_count, seed),
        out or new_scratch_path(spark, "sample"),
    )


def coherent_sample_export(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    order_count: int = SAMPLE_ORDERS,
    seed: int = SEED,
) -> DataFrame:
    """Export a referentially consistent sample as CSV, read it back and count rows per source and join key value."""
    out = out or new_scratch_path(spark, "sample")
    sample_manifest(spark, root, out, order_count, seed)
    join_key_cases = " ".join(
        f"WHEN '{source}' THEN '{column}'" for source, column in JOIN_KEYS.items()
    )
    key_values = text_fields(
        read_csv_folder(spark, out), [F.expr(f"CASE source_name {join_key_cases} END")]
    )
    return key_values.groupBy("source_name", F.expr("text_0 AS link_value")).agg(
        F.expr("count(*) AS row_count")
    )


def sample_build_check(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    order_count: int = SAMPLE_ORDERS,
    seed: int = SEED,
) -> DataFrame:
    """Smoke-test code changes: sample the raw files, land the sample, build every model and run all rules."""
    out = out or new_scratch_path(spark, "sample-check")
    export_csv(
        sample_related_sources(
            read_sources_as_text(read_deliveries(spark, root)), order_count, seed
        ),
        f"{out}/sample",
    )
    land_sources(spark, f"{out}/sample", f"{out}/sample_landing")
    return check_rules(
        Models.over(
            fill_missing_sources(
                spark, read_landed_sources(spark, f"{out}/sample_landing")
            )
        ),
        RULES,
    )


def sample_orders(
    spark: SparkSession, root: str, order_count: int = SAMPLE_ORDERS, seed: int = SEED
) -> DataFrame:
    """Return the order rows selected for a sample."""
    return sample_rows(
        _normalize_null_keys(read_source(spark, root, "orders")), order_count, seed
    )


def _count_rows_per_join_key(
    sample: Sources, source_names: tuple[str, ...]
) -> DataFrame:
    key_values = union_by_name(
        sample[name].selectExpr(
            f"'{name}' AS source_name", f"{JOIN_KEYS[name]} AS link_value"
        )
        for name in source_names
    )
    return key_values.groupBy("source_name", "link_value").agg(
        F.expr("count(*) AS row_count")
    )


def sample_children(
    spark: SparkSession, root: str, order_count: int = SAMPLE_ORDERS, seed: int = SEED
) -> DataFrame:
    """Preview the item, payment and review counts of each sampled order, without exporting the sample."""
    return _count_rows_per_join_key(
        sample_related_sources(read_landed_sources(spark, root), order_count, seed),
        CHILD_SOURCES,
    )


def sample_parents(
    spark: SparkSession, root: str, order_count: int = SAMPLE_ORDERS, seed: int = SEED
) -> DataFrame:
    """Preview the customers, products and sellers that a sample would disclose, without exporting it."""
    return _count_rows_per_join_key(
        sample_related_sources(read_landed_sources(spark, root), order_count, seed),
        tuple(PARENT_TO_CHILD),
    )


def underpaid_case_extract(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write all underpaid orders with their child and parent rows as a landing root for investigation.

    Returns the total and extracted row counts per source.
    """
    sources = read_landed_sources(spark, root, extra_columns=True)
    underpaid_ids = materialize(
        order_balances(spark, root).where(UNDERPAID).select("order_id")
    )
    extract = filter_related_sources(
        sources, semi_join(sources["orders"], underpaid_ids, "order_id"), underpaid_ids
    )
    with publishing(spark, out or new_scratch_path(spark, "cases")) as folder:
        write_sources(extract, folder)

    def count_rows(name: str) -> tuple[str, int, int]:
        return name, sources[name].count(), read_source(spark, folder, name).count()

    row_counts = run_concurrently(spark, count_rows, sources)
    return create_report_df(
        spark, row_counts, "source_name string, source_rows bigint, kept_rows bigint"
    )


def reviews_csv_round_trip(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Export all reviews as CSV with their free text intact, and return the rows read back from the files."""
    out = out or new_scratch_path(spark, "reviews")
    export_csv({"order_reviews": read_source(spark, root, "order_reviews")}, out)
    columns = SOURCES["order_reviews"]
    return read_typed(read_csv_folder(spark, out), columns, fractions=True).select(
        *columns
    )
