"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

The incidence matrix A has a row per distinct text and a column per n-gram, so A @ A.T holds all pairwise overlaps.

1. Aggregate partial column sums by column block and send the totals back to the row blocks. Prune singleton
   columns, which contribute to no overlap, and rows left with less than ``threshold`` of their n-grams.
2. Group the remaining rows into bands of bounded size, colocating similar rows.
3. Assign a row to the tile pairing its band with another only if prefix and size filtering allow a match
   there (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
4. Compute the overlaps in each tile, and emit link counts and a spanning forest instead of pairs.

Skew is handled without caps or sampling: exact duplicates collapse to one row, a frequent n-gram produces one
count per row block, and a large near-duplicate cluster spans many tiles. N-grams are compared by 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import clean_text
from paytally.llm.jaccard_blocks import Incidence, count_copies
from paytally.operators.components import connected_components
from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name
from paytally.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# These settings control partitioning only and do not affect results.
BLOCK_BYTES = 6 * 2**20
BAND_ROWS = 800
_NGRAMS_PER_BAND_ROW = 500
_BYTES_PER_ROW = 64


def _text_hash() -> Column:
    return F.unhex(F.substring(F.sha2(clean_text(), 256), 1, 32))


def _sparse_rows(docs: DataFrame, incidence: Incidence) -> DataFrame:
    """Build a sparse matrix row per distinct text. Both passes reuse one shuffle, so the text is shuffled only once."""
    texts = docs.select(_text_hash().alias("key"), clean_text().alias("text"))
    texts = texts.mapInArrow(count_copies, "key binary, text string, copies long")
    blocks = (
        texts.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(incidence.column_blocks))
        )
        .repartition("block")
        .groupBy("block", "key")
        .agg(F.first("text").alias("text"), F.sum("copies").alias("copies"))
        .groupBy("block")
    )
    key_schema = "row_block long, column_block long"
    counts = blocks.applyInArrow(
        lambda block: incidence.column_counts(block),
        f"{key_schema}, columns binary, counts binary",
    )
    frequencies = counts.groupBy("column_block").applyInArrow(
        lambda partial_counts: incidence.column_frequencies(partial_counts),
        f"{key_schema}, frequencies binary",
    )
    return blocks.cogroup(frequencies.groupBy("row_block")).applyInArrow(
        lambda block, block_frequencies: incidence.sparse_rows(
            block, block_frequencies
        ),
        "key binary, copies long, size long, shared long, anchor long, probes array<long>, ngrams binary",
    )


def _with_bands(rows: DataFrame, band_rows: int) -> DataFrame:
    """Assign a ``band`` by anchor, salting anchors that have too many rows or n-grams for a single band."""
    weighted_row_count = F.sum(F.ceil(F.col("shared") / _NGRAMS_PER_BAND_ROW))
    band_counts = rows.groupBy("anchor").agg(
        F.ceil(weighted_row_count / band_rows).alias("bands")
    )
    band = F.xxhash64("anchor", F.pmod(F.xxhash64("anchor", "key"), "bands"))
    return join_dimension(rows, band_counts, "anchor", "inner").withColumn("band", band)


def _assign_tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each row's ``band`` with every ``other_band`` that may contain a match for that row.

    Two rows can overlap only from their first common n-gram onwards (positional filtering). Each probe's
    ``reach`` is the maximum size of a candidate row for which that overlap can meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    probes = rows.select(
        "key", "band", "size", "shared", F.posexplode("probes").alias("place", "ngram")
    )
    probes = probes.withColumn(
        "reach",
        F.expr(f"(shared - place) * {numerator + denominator} DIV {numerator} - size"),
    )
    inverted_index = probes.groupBy("ngram", F.col("band").alias("other_band")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
        F.count("*").alias("rows"),
    )
    joined_df = join_dimension(probes, inverted_index, "ngram", "inner")
    candidates = joined_df.where(
        "least_size <= reach AND size <= greatest_reach AND (band != other_band OR rows > 1)"
    )
    return candidates.select("key", "band", "other_band").distinct()


def _find_similarity_links(
    rows: DataFrame, incidence: Incidence, band_rows: int
) -> DataFrame:
    rows = rows.where("shared > 0")
    tile_assignments = _assign_tiles(
        _with_bands(rows.drop("ngrams"), band_rows), incidence.threshold
    )
    tiles = tile_assignments.join(rows.select("key", "copies", "size", "ngrams"), "key")
    tiles = tiles.selectExpr(
        "*",
        "least(band, other_band) AS low_band",
        "greatest(band, other_band) AS high_band",
    )
    return tiles.groupBy("low_band", "high_band").applyInArrow(
        lambda tile: incidence.tile_links(tile), "key binary, root binary, links long"
    )


def _cluster_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_bytes: int = BLOCK_BYTES,
    band_rows: int = BAND_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text hash ``key``, and each key's ``n_shingles``, ``n_links`` and cluster ``leader``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "A Jaccard join needs a threshold in (0, 1] and n-grams of at least one word"
        )
    doc_keys = materialize(
        docs.select(
            "doc_id",
            _text_hash().alias("key"),
            F.octet_length(clean_text()).alias("bytes"),
        )
    )
    total_bytes = (
        doc_keys.agg(F.sum(F.col("bytes").cast("long") + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    incidence = Incidence(
        width,
        Fraction(threshold).limit_denominator(10**6),
        total_bytes // block_bytes + 1,
    )
    rows = materialize(_sparse_rows(docs, incidence))
    links = materialize(_find_similarity_links(rows, incidence, band_rows))
    components = connected_components(
        links.where("key != root").selectExpr("root AS a", "key AS b")
    )
    partial_stats = [
        doc_keys.select("key", "doc_id"),
        rows.select(
            "key",
            "size",
            F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0).alias("links"),
        ),
        links.select("key", "links"),
        components.selectExpr("node AS key", "component"),
    ]
    text_stats = (
        union_by_name(partial_stats)
        .groupBy("key")
        .agg(
            F.max("size").alias("n_shingles"),
            F.sum("links").alias("n_links"),
            F.min("doc_id").alias("first_id"),
            F.coalesce(F.max("component"), "key").alias("component"),
        )
    )
    text_stats = materialize(text_stats)
    leader = F.min(
        F.struct(F.isnull("first_id"), F.col("first_id").alias("doc_id"), "key")
    )
    return doc_keys, join_dimension(
        text_stats,
        text_stats.groupBy("component").agg(leader.alias("leader")),
        "component",
    )


def jaccard_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with only ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other rows it matches, including exact duplicates).

    Text is split on ASCII whitespace, and only A-Z are lower-cased. A text with fewer than ``width`` words forms
    one shingle. Null or blank text has no shingles and matches nothing. Duplicate rows, and rows with a
    duplicate or null id, each count as a separate document. The threshold is inclusive, text is never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_keys, text_stats = _cluster_documents(
        docs, width, threshold, block_bytes, band_rows
    )
    component = F.when(F.col("n_shingles") > 0, F.col("leader.doc_id")).otherwise(
        F.col("doc_id")
    )
    return join_dimension(doc_keys, text_stats, "key").select(
        "doc_id", "n_shingles", component.alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``jaccard_classes`` cluster, preserving all columns.

    Rows with null or blank text belong to no cluster and are kept. Rows with the same id and text are deduplicated.
    """
    doc_keys, text_stats = _cluster_documents(docs, width, threshold)
    retained_keys = join_dimension(doc_keys, text_stats, "key").where(
        "n_shingles = 0 OR (key = leader.key AND doc_id <=> leader.doc_id)"
    )
    rows = docs.groupBy(F.struct("doc_id", _text_hash().alias("key")).alias("member"))
    rows = rows.agg(F.first(F.struct("*")).alias("row"))
    return rows.join(
        retained_keys.select(F.struct("doc_id", "key").alias("member")),
        "member",
        "semi",
    ).select("row.*")
