"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paytally.sources.files import Location

# Config key and default: inputs below this size are cheaper to re-read than to materialize.
SMALL_INPUT_BYTES = ("spark.paytally.smallInputBytes", str(16 * 2**20))
# A task buffers a whole row group of long strings in memory, so scratch tables use small row groups.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_app_scratch_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    if folder := _scoped_scratch_folder.get():
        return f"{folder}/{prefix}-{uuid.uuid4().hex}"
    scratch_root = _get_scratch_root(spark)
    app_id = spark.conf.get("spark.app.id")
    if (scratch_root, app_id) not in _app_scratch_folders:
        _app_scratch_folders[scratch_root, app_id] = Location(
            spark, scratch_root
        ).make_temporary_folder("paytally")
    return f"{_app_scratch_folders[scratch_root, app_id]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's new scratch paths to the context, deleting them on exit."""
    with Location(spark, _get_scratch_root(spark)).short_lived_folder(
        "paytally"
    ) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps get column and partition
    pruning, and Spark plans joins with accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.options(**_ROW_GROUP_OPTIONS).parquet(folder, partitionBy=partition_by)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    return materialized.select(*rows.columns) if partition_by else materialized


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so that tasks skip the sort before a partitioned write.

    A writer limit already set on the session is left unchanged.
    """
    is_unset = spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
    if is_unset:
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(_MAX_FILE_WRITERS_KEY, partitions + 1)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's total input size from plan statistics, without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the estimated input is below ``SMALL_INPUT_BYTES``, small enough for a single task."""
    return estimate_input_bytes(rows) < int(
        rows.sparkSession.conf.get(*SMALL_INPUT_BYTES)
    )


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated reads, unless its input is small."""
    return rows if is_small_input(rows) else materialize(rows)
