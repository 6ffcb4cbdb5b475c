"""Land CSV deliveries as typed Parquet tables, without cleaning, renaming or dropping anything."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paytally.models.staging import stage_source
from paytally.operators.rows import create_report_df
from paytally.session import run_concurrently
from paytally.sources.csv_folder import (
    Deliveries,
    read_delivered_files,
    read_deliveries,
)
from paytally.sources.csv_schema import infer_landing_columns
from paytally.sources.csv_text import apply_types, of_sources, read_typed
from paytally.sources.landed import source_path
from paytally.sources.schemas import SOURCES, Columns
from paytally.sources.scratch import new_scratch_path
from paytally.sources.versions import publishing

PROFILE_SCHEMA = (
    "source_name string, row_count bigint, column_count int, null_columns string"
)


def _land_source(
    deliveries: Deliveries, source: str, columns: Columns, folder: str
) -> tuple:
    """Write one source's table and return its profile, which is computed in the same pass."""
    observation = Observation()
    count_exprs = ", ".join(f"count(text_{index})" for index in range(len(columns)))
    raw_df = deliveries.read_text(source, list(columns)).observe(
        observation,
        F.expr("count(*) AS records"),
        F.expr(f"array({count_exprs}) AS value_counts"),
    )
    apply_types(raw_df, columns).write.parquet(source_path(folder, source))
    metrics = observation.get
    null_columns = [
        name
        for name, non_null_count in zip(columns, metrics["value_counts"])
        if non_null_count < metrics["records"]
    ]
    return source, metrics["records"], len(columns), ", ".join(null_columns) or "(none)"


def land_files(deliveries: Deliveries, landing_root: str) -> DataFrame:
    """Land every known source in the delivered files, and return one profile row per source.

    Each table has ``file_id``, the union of its files' columns, and ``_misfits`` with the raw text of values
    that failed type conversion. The tables replace the previous ones in a single atomic publish.
    """
    spark = deliveries.files.sparkSession
    schemas = infer_landing_columns(deliveries)
    if not schemas:
        raise FileNotFoundError("There is no CSV file of any known source to land")
    with publishing(spark, landing_root) as folder:
        profiles = run_concurrently(
            spark,
            lambda source: _land_source(deliveries, source, schemas[source], folder),
            schemas,
        )
    return create_report_df(spark, sorted(profiles), PROFILE_SCHEMA)


def land_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the CSV files from the raw folder ``root`` in the landing folder ``out``, and profile the landed tables."""
    return land_files(
        read_deliveries(spark, root), out or new_scratch_path(spark, "landing")
    )


def ingest_csv(files: DataFrame, source: str) -> DataFrame:
    """Parse one source's CSV records into typed, staged rows with their ``file_id``, without landing them."""
    return stage_source(
        source, read_typed(of_sources(files, source), SOURCES[source]), "file_id"
    )


def ingest_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read order files with varying schemas into staged rows with parsed timestamps."""
    return ingest_csv(read_delivered_files(spark, root), "orders")


def ingest_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read review files into staged rows, preserving quoted multiline text exactly."""
    return ingest_csv(read_delivered_files(spark, root), "order_reviews")
