"""Schema inference for delivered CSV files, and detection of values that violate their declared type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.typed_text import parse, parse_plain_integer
from paytally.operators.rows import union_by_name
from paytally.sources.csv_folder import Deliveries, read_delivered_files
from paytally.sources.csv_text import (
    cells,
    has_records,
    number_within_files,
    of_sources,
    with_header,
)
from paytally.sources.schemas import KNOWN_SOURCES, SOURCES, Columns

MAX_COLUMNS = 10_000

# Inferred value types, ordered from narrowest to widest.
_TIMESTAMP, _INTEGER, _NUMBER, _TEXT = range(4)


def _declared_type(column_name: str) -> str:
    map_entries = (
        f"'{source}.{name}', '{data_type}'"
        for source, columns in SOURCES.items()
        for name, data_type in columns.items()
    )
    return f"try_element_at(map({', '.join(map_entries)}), concat(source_name, '.', {column_name}))"


def _filter_fields(
    files: DataFrame, condition: str, lines: DataFrame | None = None
) -> DataFrame:
    """Return the fields of columns whose ``label`` struct (``column_name``, ``declared`` type) matches a SQL condition."""
    labels = f"transform(header, name -> named_struct('column_name', name, 'declared', {_declared_type('name')}))"
    selected_labels = f"transform({labels}, label -> if({condition}, label, NULL))"
    return cells(with_header(files), selected_labels, lines).selectExpr(
        "* EXCEPT (label)", "label.*"
    )


def _compute_header_stats(deliveries: Deliveries) -> DataFrame:
    """Compute each source column's first position, file count, and whether it is present in every record."""
    files = of_sources(deliveries.files, *KNOWN_SOURCES).withColumn(
        "is_filled", has_records()
    )
    if deliveries.plain:
        files = union_by_name([files, deliveries.plain.headers])
    headers = (
        with_header(files)
        .groupBy("source_name", "header")
        .agg(
            F.expr("min(file_id) AS file_id"),
            F.expr("count_if(piece IS NULL OR piece = '') AS files"),
            F.expr("count_if(is_filled) AS filled_files"),
        )
    )
    header_columns = headers.selectExpr(
        "*", "sum(filled_files) OVER (PARTITION BY source_name) AS all_filled_files"
    )
    header_columns = header_columns.selectExpr(
        "*", "posexplode(header) AS (place, column_name)"
    )
    return header_columns.groupBy("source_name", "column_name").agg(
        F.expr("min(struct(file_id, place)) AS first_seen"),
        F.expr("sum(files) AS file_count"),
        F.expr("max(all_filled_files) > 0 AS source_has_records"),
        F.expr("sum(filled_files) = max(all_filled_files) AS in_every_record"),
    )


def _compute_value_stats(fields: DataFrame) -> DataFrame:
    """Compute each source column's value and record counts, completeness, and widest value type."""
    type_rank = f"""CASE
        WHEN text IS NULL THEN NULL
        WHEN declared = 'timestamp_ntz' THEN if({parse("text", "timestamp_ntz")} IS NULL, {_TEXT}, {_TIMESTAMP})
        WHEN {parse_plain_integer("text")} IS NOT NULL THEN {_INTEGER}
        WHEN {parse("text", "double")} IS NOT NULL THEN {_NUMBER}
        ELSE {_TEXT}
    END"""
    return fields.groupBy("source_name", "column_name").agg(
        F.expr("count(text) AS value_count"),
        F.expr("count(text) = count(*) AS always_filled"),
        F.expr("count_if(place = 0) AS records_begun"),
        F.expr(f"max({type_rank}) AS widest_form"),
    )


def _describe_columns(deliveries: Deliveries, fields: DataFrame) -> DataFrame:
    return (
        _compute_header_stats(deliveries)
        .join(_compute_value_stats(fields), ["source_name", "column_name"], "left")
        .selectExpr(
            "*",
            f"""CASE
            WHEN NOT source_has_records OR widest_form = {_TEXT} THEN 'string'
            WHEN {_declared_type("column_name")} = 'timestamp_ntz' THEN 'timestamp'
            WHEN in_every_record AND always_filled AND widest_form = {_INTEGER} THEN 'bigint'
            ELSE 'double'
        END AS inferred_type""",
        )
    )


def _collect_columns(column_stats: DataFrame) -> dict[str, Columns]:
    column_rows = column_stats.select(
        "first_seen", "source_name", "column_name", "inferred_type"
    ).take(MAX_COLUMNS + 1)
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns; some of them probably lack a header"
        )
    schemas: dict[str, Columns] = {}
    for _, source, name, inferred_type in sorted(column_rows):
        schemas.setdefault(source, {})[name] = SOURCES.get(source, {}).get(
            name, inferred_type
        )
    return schemas


def infer_landing_columns(deliveries: Deliveries) -> dict[str, Columns]:
    """Return each known source's columns in order of first appearance, inferring any undeclared types."""
    is_undeclared = "label.declared IS NULL"
    fields = _filter_fields(of_sources(deliveries.files, *KNOWN_SOURCES), is_undeclared)
    if deliveries.plain:
        fields = fields.unionByName(
            _filter_fields(
                deliveries.plain.headers, is_undeclared, deliveries.plain.lines
            )
        )
    return _collect_columns(_describe_columns(deliveries, fields))


def read_header_columns(deliveries: Deliveries) -> dict[str, Columns]:
    """Like ``infer_landing_columns``, but use only the headers; undeclared columns default to string."""
    return _collect_columns(
        _compute_header_stats(deliveries).withColumn("inferred_type", F.lit("string"))
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """Return the inferred type, file count and null count for each source column.

    A single null or ``3.0`` widens an integer column to double, and a single non-numeric value widens it
    to string. Only columns declared as timestamps can be inferred as timestamps.
    """
    return _describe_columns(
        Deliveries(files), _filter_fields(of_sources(files, *KNOWN_SOURCES), "TRUE")
    ).selectExpr(
        "source_name",
        "column_name",
        "inferred_type",
        "file_count",
        "coalesce(sum(records_begun) OVER (PARTITION BY source_name), 0) - coalesce(value_count, 0) AS null_count",
    )


def find_type_violations(files: DataFrame) -> DataFrame:
    """Return every field that fails to parse as its declared type, with its file and record number."""
    fields = _filter_fields(of_sources(files, *SOURCES), "label.declared != 'string'")
    failure_cases = (
        f"WHEN '{data_type}' THEN {parse('text', data_type)} IS NULL"
        for data_type in ("bigint", "double", "timestamp_ntz")
    )
    is_violation = f"text IS NOT NULL AND CASE declared {' '.join(failure_cases)} END"
    # Use explode: a filter would be pushed below the unquoting and re-evaluate it for every reference to text.
    violation_expr = f"explode(if({is_violation}, array(text), NULL)) AS raw_value"
    violations = fields.selectExpr(
        "file_id",
        "piece",
        "record_number",
        "column_name",
        "source_name",
        violation_expr,
    )
    return number_within_files(violations, files)


def infer_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """Report the inferred types and schema drift of the delivered files."""
    return infer_schema(read_delivered_files(spark, root))


def csv_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Report the invalid values that landing converts to null, for auditing."""
    return find_type_violations(read_delivered_files(spark, root))
