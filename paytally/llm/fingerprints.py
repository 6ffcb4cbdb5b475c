"""Threshold-scaled sketches of documents, in built-in functions only.

A sketch keeps every shingle hash that lies in a fixed fraction of the hash range. It therefore grows with
its text, and all sketches sample the same shingles. So a paragraph can be looked for in a book, and the
sketch of a collection is the union of its members' sketches. See Broder, "On the resemblance and
containment of documents" (1997), and Irber et al. on FracMinHash (2022).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import clean_text
from paytally.llm.expressions import let
from paytally.operators.joins import join_dimension

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8


def scaled_sketch(
    text: Column, fraction: float = SKETCH_FRACTION, width: int = SHINGLE_WORDS
) -> Column:
    """The sorted, distinct hashes of a text's lower-cased ``width``-word shingles that lie below the threshold.

    A text of fewer words is one shingle. A null or empty text has an empty sketch, as may a very short one.
    """
    if not 0 < fraction <= 1 or width < 1:
        raise ValueError(
            "A sketch needs a fraction in (0, 1] and shingles of at least one word"
        )
    highest = int(fraction * 2**63) - 1

    def kept_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, width)), 1
            ),
        )
        return F.filter(hashes, lambda value: (value <= highest) & (F.size(words) > 0))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), "")
    return F.sort_array(
        F.array_distinct(
            let(F.transform(words, lambda word: F.xxhash64(word)), kept_shingles)
        )
    )


def sketch_union(sketch: Column, other: Column) -> Column:
    """The sketch of the shingles of both texts."""
    return F.sort_array(F.array_union(sketch, other))


def _overlap_ratio(sketch: Column, other: Column, whole: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(sketch, other)), whole),
        (sketch == other).cast("double"),
    )


def containment(sketch: Column, other: Column) -> Column:
    """The estimated share of the first text's shingles that the second has, however unequal their lengths.

    An empty sketch gives 1 against an empty one and 0 against any other.
    """
    return _overlap_ratio(sketch, other, F.size(sketch))


def estimate_jaccard(sketch: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts; 1 if both sketches are empty."""
    return _overlap_ratio(sketch, other, F.size(F.array_union(sketch, other)))


def to_fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, parted by commas."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def from_fingerprint(fingerprint: Column) -> Column:
    return F.transform(
        F.array_remove(F.split(fingerprint, ","), ""),
        lambda part: F.conv(part, 16, 10).cast("long"),
    )


def sketch_documents(
    docs: DataFrame, fraction: float = SKETCH_FRACTION, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each whole text, without a shuffle; it is empty for a null or empty text.

    Repeated rows get equal results, an empty table gives no rows, and a result replaces a column of its name.
    """
    return docs.withColumn("sketch", scaled_sketch(clean_text(), fraction, width))


def merge_sketches(sketched: DataFrame, *keys: str) -> DataFrame:
    """The sketch of each group of documents, as one row ``(*keys, hash)`` per hash, since it may be of any size."""
    return sketched.select(*keys, F.explode("sketch").alias("hash")).distinct()


def compute_containment(sketched: DataFrame, collection: DataFrame) -> DataFrame:
    """Per ``doc_id``, its ``containment`` in a merged sketch of any size; 0 for an empty sketch."""
    hashes = sketched.select("doc_id", F.explode_outer("sketch").alias("hash"))
    found = join_dimension(
        hashes,
        collection.select("hash").distinct().withColumn("found", F.lit(1.0)),
        "hash",
    )
    return found.groupBy("doc_id").agg(
        F.avg(F.coalesce("found", F.lit(0.0))).alias("containment")
    )
