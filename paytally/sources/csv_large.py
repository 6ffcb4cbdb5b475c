"""Split large CSV files into small chunks aligned to record boundaries.

The ``lines`` input has one row per ``line``, with its ``file_id``, ``source_name``, ``block`` (file split offset)
and ``place`` (sort position within the block).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.joins import join_dimension
from paytally.sources.csv_text import first_record, quote_count
from paytally.sources.scratch import materialize

_FILE_KEYS = ["file_id", "source_name"]


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({order_col}, {text_col}))).{text_col}, chr(10)) AS text"
    )


def _bundle_lines(lines: DataFrame, lines_per_bundle: int) -> DataFrame:
    """Concatenate consecutive lines into one ``text`` per bundle. ``bundle`` is the sort key within a file.

    If a bundle starts inside a quoted field, ``overhang`` is the number of characters that complete that record.
    """
    bundle_key = F.expr(f"struct(block, place div {lines_per_bundle} AS run) AS bundle")
    bundles = (
        lines.groupBy(*_FILE_KEYS, bundle_key)
        .agg(_concat_in_order("place", "line"))
        .selectExpr(
            "*",
            f"{quote_count('text')} AS quotes",
            f"length({first_record('concat(chr(34), text)')}) - 1 AS overhang",
            f"{first_record('concat(text, chr(10))')} AS first_record",
        )
    )
    return bundles.withColumn("exceeds_overhang", F.length("text") > F.col("overhang"))


def _find_misaligned_bundles(bundles: DataFrame) -> DataFrame:
    """Find bundles that start or end mid-record, indicated by an odd running quote count at the boundary."""
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("bundle")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries = (
        bundles.withColumn("quotes_so_far", F.sum("quotes").over(file_window))
        .withColumn("is_last", F.lead("quotes").over(file_window).isNull())
        .withColumn("starts_inside", F.expr("(quotes_so_far - quotes) % 2 = 1"))
        .withColumn("opens_piece", F.expr("NOT starts_inside OR exceeds_overhang"))
        .withColumn(
            "earlier_piece",
            F.max(F.expr("if(opens_piece, bundle, NULL)")).over(preceding_window),
        )
    )
    unclosed_quote_error = (
        "raise_error(concat('Malformed CSV in ', file_id, ': a quote is unclosed'))"
    )
    is_misaligned = f"if(quotes_so_far % 2 = 1, if(is_last, {unclosed_quote_error}, TRUE), starts_inside)"
    return boundaries.where(is_misaligned).select(
        *_FILE_KEYS, "bundle", "starts_inside", "opens_piece", "earlier_piece"
    )


def _realign_bundles(misaligned_bundles: DataFrame) -> DataFrame:
    """Move each bundle's leading partial record to the previous chunk, which grows by at most one record."""
    leading_fragment = "if(starts_inside, earlier_piece, NULL), left(text, cut)"
    remainder = "if(opens_piece, bundle, NULL), substring(text, cut + 1)"
    fragments = misaligned_bundles.withColumn(
        "cut", F.expr("if(starts_inside, overhang, 0)")
    )
    fragments = fragments.selectExpr(
        *_FILE_KEYS,
        "bundle",
        f"stack(2, {leading_fragment}, {remainder}) AS (piece, text)",
    )
    return (
        fragments.where("piece IS NOT NULL")
        .groupBy(*_FILE_KEYS, "piece")
        .agg(_concat_in_order("bundle", "text"))
    )


def split_into_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split files into chunks with the columns in ``csv_text.FILE_COLUMNS``. Each chunk includes its file's header."""
    bundles = materialize(
        _bundle_lines(lines, lines_per_chunk), partition_by="source_name"
    )
    misaligned = materialize(_find_misaligned_bundles(bundles))
    realigned = _realign_bundles(bundles.join(misaligned, [*_FILE_KEYS, "bundle"]))
    aligned = bundles.join(misaligned, [*_FILE_KEYS, "bundle"], "anti").selectExpr(
        *_FILE_KEYS, "bundle AS piece", "text"
    )
    by_file = bundles.where("first_record != ''").groupBy("file_id")
    headers = materialize(
        by_file.agg(
            F.expr("min(bundle) AS first"),
            F.expr("min_by(first_record, bundle) AS header"),
        )
    )
    return join_dimension(
        aligned.unionByName(realigned), headers, "file_id", "inner"
    ).selectExpr(
        *_FILE_KEYS,
        "concat(if(piece = first, '', concat(header, chr(10))), text, chr(10)) AS csv_text",
        "if(piece = first, '', format_string('%019d-%019d', piece.block, piece.run)) AS piece",
    )
