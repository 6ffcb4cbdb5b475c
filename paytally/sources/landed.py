"""Look up sources and feeds by name under a landing root.

A root contains ``raw_<source>.parquet`` and ``<feed>.parquet``, each a file or a folder. The root can be
an unversioned folder, the output of the landing job, or the output of continuous landing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paytally.session import run_concurrently
from paytally.sources.files import Location
from paytally.sources.schemas import SOURCES, get_schema_ddl, table_name
from paytally.sources.tables import Table
from paytally.sources.versions import current_folder

BYTES_PER_MICRO_BATCH = 64 * 2**30


def source_path(folder: str, name: str) -> str:
    return f"{folder}/{table_name(name)}.parquet"


def get_append_table(spark: SparkSession, root: str, name: str) -> Table:
    """Return the table that continuous landing appends a source to."""
    return Table(spark, f"{root}/{table_name(name)}")


def find_source(
    spark: SparkSession, root: str, name: str, extra_columns: bool = False
) -> DataFrame | None:
    """Read a source or feed's declared columns (all columns if ``extra_columns``), or return ``None`` if it is missing."""
    path = source_path(current_folder(spark, root), name)
    if Location(spark, path).exists():
        return (
            spark.read if extra_columns else spark.read.schema(get_schema_ddl(name))
        ).parquet(path)
    table = get_append_table(spark, root, name)
    if not table.exists():
        return None
    return table.read() if extra_columns else table.read().select(*SOURCES[name])


def read_source(
    spark: SparkSession, root: str, name: str, extra_columns: bool = False
) -> DataFrame:
    """Read a source or feed, raising ``FileNotFoundError`` if it is missing."""
    df = find_source(spark, root, name, extra_columns)
    if df is None:
        raise FileNotFoundError(f"{table_name(name)} is not landed under {root}")
    return df


def is_landing_root(spark: SparkSession, root: str) -> bool:
    return any(find_source(spark, root, name) is not None for name in SOURCES)


def read_landed_sources(
    spark: SparkSession, root: str, extra_columns: bool = False
) -> dict[str, DataFrame]:
    """Read whichever of the eight modelled sources exist; at least one is required."""
    sources = {name: find_source(spark, root, name, extra_columns) for name in SOURCES}
    landed_sources = {name: df for name, df in sources.items() if df is not None}
    if not landed_sources:
        raise FileNotFoundError(f"No source is landed under {root}")
    return landed_sources


def write_sources(sources: Mapping[str, DataFrame], folder: str) -> None:
    """Create a landing root in a new folder by writing each DataFrame under its source name."""
    spark = next(iter(sources.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: sources[name].write.parquet(source_path(folder, name)),
        sources,
    )


def stream_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source or feed as a Parquet file stream."""
    folder = current_folder(spark, root)
    if not Location(spark, source_path(folder, name)).exists():
        raise FileNotFoundError(
            f"There is no {source_path(folder, name)} to stream from"
        )
    # A file stream requires a folder or a glob; the braces make this a glob, so single-file tables work too.
    pattern = f"{folder}/{{{table_name(name)}.parquet}}"
    return (
        spark.readStream.schema(get_schema_ddl(name))
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(pattern)
    )
