"""Read and write folders of CSV files.

A source is either the file ``<source>.csv`` or all CSV files in the folder ``<source>``. The names
``<shop>_<source>_dataset.csv`` and ``product_category_name_translation.csv``, common in marketplace
exports, are also recognized. The extension is case-insensitive and may be followed by ``.gz`` or ``.bz2``.

Small files are read whole and large files line by line in parallel. Both methods produce the same results.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.sources.csv_large import split_into_chunks
from paytally.sources.csv_text import (
    of_sources,
    quote_count,
    read_text,
    spread_long_texts,
    whole_files,
)
from paytally.sources.files import Location
from paytally.sources.landed import find_source
from paytally.sources.schemas import KNOWN_SOURCES
from paytally.sources.scratch import materialize, is_small_input
from paytally.sources.versions import current_folder

WHOLE_FILE_BYTES = 16 * 2**20
LINES_PER_PIECE = 2000
FILES_PER_MICRO_BATCH = 10_000

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2}",
}
_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]*"}
_READABLE_NAME_PATTERN = r"\.(?i:csv)(\.gz|\.bz2)?$"
_ARCHIVE_NAME_PATTERN = r"(?i)\.csv\.(gz|gzip|bz2|zip|xz|zst|lz4|7z)$"
_TRANSLATION_ALIAS = "product_category_name_translation"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# With these options, Spark's CSV reader skips each file's header and returns the remaining lines unparsed.
_WHOLE_LINE_OPTIONS = {"header": True, "sep": "\x01", "quote": ""}
# The reader still alters whitespace-only lines and lines with a leading BOM, a NUL or a bare CR.
_UNALTERED_LINE_PATTERN = r"\A(?!\x{FEFF}|[\x00-\x20]*+\z)[^\x00\x01\r]*+\r?\z"

Paths = str | list[str]


@dataclass(frozen=True)
class PlainFiles:
    """Large files with one record per line, read directly without chunking.

    ``headers`` has one row per file and ``lines`` has one row per record.
    """

    sources: Collection[str]
    headers: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class Deliveries:
    """CSV input ready to parse by source: text rows in ``files``, and directly read large files in ``plain``."""

    files: DataFrame
    plain: PlainFiles | None = None

    def read_text(self, source: str, names: Sequence[str]) -> DataFrame:
        """Return all records for a source, in the same format as ``csv_text.read_text``."""
        records = read_text(of_sources(self.files, source), names)
        if self.plain is None or source not in self.plain.sources:
            return records
        lines = self.plain.lines.where(_path_matches_sources("file_id", [source]))
        return records.union(
            read_text(of_sources(self.plain.headers, source), names, lines)
        )


def _source_name(path: str = "_metadata.file_path") -> Column:
    """Derive the source name from a file path, or null if no known source matches."""
    file_name = f"substring_index({path}, '/', -1)"
    stem = f"if(lower(right(substring_index({file_name}, '.', 2), 4)) = '.csv', substring_index({file_name}, '.', 1), '')"
    folder = f"substring_index(substring_index({path}, '/', -2), '/', 1)"
    source_by_alias = {source: source for source in KNOWN_SOURCES}
    source_by_alias[_TRANSLATION_ALIAS] = "category_translation"

    def lookup(key_expr: str, suffix: str = "") -> str:
        map_entries = ", ".join(
            f"'{alias}{suffix}', '{source}'"
            for alias, source in source_by_alias.items()
        )
        return f"try_element_at(map({map_entries}), {key_expr})"

    by_export_name = lookup(
        f"substring({stem}, instr({file_name}, '_') + 1)", "_dataset"
    )
    return F.expr(
        f"coalesce({lookup(stem)}, {by_export_name}, {lookup(folder)}, {lookup(folder, '.csv')})"
    )


def _path_matches_sources(path: str, sources: Collection[str]) -> Column:
    """Build an approximate path filter for the sources. Kept cheap because Spark re-evaluates it for every line."""
    return reduce(or_, map(F.col(path).contains, (*sources, _TRANSLATION_ALIAS)))


def _is_large() -> Column:
    """Flag files too large to read whole, including all compressed files since their uncompressed size is unknown."""
    file_name = F.col("_metadata.file_name")
    return (
        (F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
        | file_name.endswith(".gz")
        | file_name.endswith(".bz2")
    )


def _resolve_raw_folder(spark: SparkSession, location: str) -> str:
    folder = current_folder(spark, location)
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"There is no raw folder {folder}")
    return folder


def _with_file_metadata(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.select(
        F.col("_metadata.file_path").alias("file_id"),
        _source_name().alias("source_name"),
        *columns,
    )


def _has_large_files(spark: SparkSession, paths: Paths) -> bool:
    """Check for large source files using only the file listing.

    Raises an error with the file's path if a source file uses an unsupported compression format.
    """
    path = F.col("_metadata.file_path")
    error = F.raise_error(
        F.concat(F.lit("Only .gz and .bz2 files can be unpacked, not "), path)
    )
    is_large = F.when(path.rlike(_READABLE_NAME_PATTERN), _is_large()).when(
        path.rlike(_ARCHIVE_NAME_PATTERN), error
    )
    files = spark.read.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, **_LISTING_OPTIONS
    )
    return (
        files.where(_source_name().isNotNull()).agg(F.count_if(is_large)).first()[0] > 0
    )


def _read_small_files(spark: SparkSession, paths: Paths) -> DataFrame:
    files = spark.read.text(paths, wholetext=True, **_READ_OPTIONS).where(
        ~_is_large() & _source_name().isNotNull()
    )
    return whole_files(_with_file_metadata(files, F.col("value").alias("csv_text")))


def _read_large_file_lines(
    spark: SparkSession, paths: Paths, sources: Collection[str] = KNOWN_SOURCES
) -> DataFrame:
    """Read the sources' large files line by line. May also include other files with similar paths."""
    file_filter = _is_large() & _path_matches_sources("_metadata.file_path", sources)
    lines = spark.read.text(paths, lineSep="\n", **_READ_OPTIONS).where(file_filter)
    lines = _with_file_metadata(
        lines, "_metadata.file_block_start", F.monotonically_increasing_id(), "value"
    )
    return lines.toDF("file_id", "source_name", "block", "place", "line")


def _describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's header line, whether it has data rows, and whether every line is a complete record."""
    is_complete_record = F.col("line").rlike(_UNALTERED_LINE_PATTERN) & F.expr(
        f"{quote_count('line')} % 2 = 0"
    )
    # Using collect_set instead of bool_and avoids the sort-based aggregation that a string buffer would require.
    file_stats = (
        lines.where(~F.col("line").isin("", "\r"))
        .groupBy("file_id")
        .agg(
            F.collect_set(is_complete_record).alias("verdicts"),
            F.expr("min(struct(block, place, line)) AS first"),
            F.expr("count(*) > 1 AS is_filled"),
        )
    )
    return file_stats.withColumn("source_name", _source_name("file_id")).selectExpr(
        "* EXCEPT (verdicts, first)",
        "concat(first.line, chr(10)) AS csv_text",
        "'' AS piece",
        "verdicts = array(TRUE) AND first.block = 0 AS is_plain",
    )


def _read_files(spark: SparkSession, paths: Paths) -> DataFrame:
    small_files = _read_small_files(spark, paths)
    if not _has_large_files(spark, paths):
        return small_files
    lines = _read_large_file_lines(spark, paths).where("source_name IS NOT NULL")
    return small_files.unionByName(split_into_chunks(lines, LINES_PER_PIECE))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read known source files under a folder into the ``csv_text`` input format, using the path as ``file_id``."""
    return _read_files(spark, _resolve_raw_folder(spark, folder))


def read_file_table(table: DataFrame) -> DataFrame:
    """Convert a table of delivered files to the ``csv_text`` input format."""
    return (
        whole_files(table)
        if is_small_input(table)
        else spread_long_texts(table, WHOLE_FILE_BYTES, LINES_PER_PIECE)
    )


def stream_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new CSV file under a folder, up to ``FILES_PER_MICRO_BATCH`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        _resolve_raw_folder(spark, folder),
        maxFilesPerTrigger=FILES_PER_MICRO_BATCH,
        **_LISTING_OPTIONS,
    )
    return files.selectExpr("_metadata.file_path AS path")


def read_arrivals(batch: DataFrame) -> DataFrame:
    """Read the files in one ``stream_arrivals`` micro-batch, in the same format as ``read_csv_folder``.

    An empty chunk is added for every file, so unrecognized files also appear, with their file name as the source.
    """
    escaped_paths = [
        re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(row.path)) for row in batch.collect()
    ]
    source = F.when(F.col("path").rlike(_READABLE_NAME_PATTERN), _source_name("path"))
    empty_chunks = batch.select(
        "path",
        F.coalesce(source, F.substring_index("path", "/", -1)),
        F.lit(""),
        F.lit("end"),
    )
    return _read_files(batch.sparkSession, escaped_paths).union(empty_chunks)


def read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Read file contents from the ``csv_files`` table under ``root``, falling back to the CSV files there."""
    table = find_source(spark, root, "csv_files")
    if table is None:
        return read_csv_folder(spark, root)
    # Rebalance a small table: it is read by one task, but decompresses to enough text to parse in parallel.
    return read_file_table(table.hint("rebalance") if is_small_input(table) else table)


def read_deliveries(spark: SparkSession, root: str) -> Deliveries:
    """Read the same files as ``read_delivered_files``, optimized for jobs that parse every source in full."""
    if find_source(spark, root, "csv_files") is not None:
        files = of_sources(read_delivered_files(spark, root), *KNOWN_SOURCES)
        # Partition by source so that reading one source prunes the others.
        return Deliveries(
            files
            if is_small_input(files)
            else materialize(files, partition_by="source_name")
        )
    folder = _resolve_raw_folder(spark, root)
    files = _read_small_files(spark, folder)
    if not _has_large_files(spark, folder):
        return Deliveries(files)
    large_files = materialize(
        _describe_files(_read_large_file_lines(spark, folder))
    ).where("source_name IS NOT NULL")
    source_formats = large_files.select("source_name", "is_plain").distinct().collect()
    if sources_to_chunk := [
        source for source, is_plain in source_formats if not is_plain
    ]:
        lines = _read_large_file_lines(spark, folder, sources_to_chunk).join(
            large_files.where("NOT is_plain"), "file_id", "semi"
        )
        files = files.unionByName(split_into_chunks(lines, LINES_PER_PIECE))
    plain_sources = [source for source, is_plain in source_formats if is_plain]
    records = spark.read.csv(
        folder, "record string", **_WHOLE_LINE_OPTIONS, **_READ_OPTIONS
    ).where(_is_large())
    records = records.selectExpr("_metadata.file_path AS file_id", "record").where(
        _path_matches_sources("file_id", plain_sources)
    )
    return Deliveries(
        files, PlainFiles(plain_sources, large_files.where("is_plain"), records)
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with a header, in a format that round-trips through landing."""
    renamed = rows.toDF(*(f"c{index}" for index in range(len(rows.columns))))
    stringified = renamed.selectExpr(
        *(f"string({column})" for column in renamed.columns)
    ).toDF(*rows.columns)
    stringified.write.csv(
        folder,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
