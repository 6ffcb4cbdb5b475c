"""Deterministic, exact-size sampling that is independent of row order and partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name, top_n_per_group


def _sample_hashes(hashed: DataFrame, size: int) -> DataFrame:
    """Return the ``_hash`` and ``_copy`` number of the ``size`` rows with the lowest pseudo-random arrival times.

    Rows that share a hash need independent arrival times. For c such rows, the inter-arrival times are
    exponential with rates c, c - 1, ..., so the earliest can be generated without enumerating the rest.
    """
    hash_counts = hashed.groupBy("_hash").agg(F.expr("count(*) AS copies"))
    copies = hash_counts.selectExpr(
        "*", f"explode(sequence(1L, least(copies, {size}L))) AS _copy"
    )
    gap_expr = f"-ln((shiftrightunsigned(xxhash64(_hash, _copy), 12) + 0.5D) / {2**52}D) / (copies - _copy + 1)"
    # Only duplicate rows need a window sort; for unique rows, each task just keeps the earliest arrivals.
    arrival_exprs = {
        "copies = 1": gap_expr,
        "copies > 1": f"sum({gap_expr}) OVER (PARTITION BY _hash ORDER BY _copy)",
    }
    arrivals = union_by_name(
        copies.where(condition).withColumn("arrival", F.expr(expr))
        for condition, expr in arrival_exprs.items()
    )
    return arrivals.orderBy("arrival", "_hash", "_copy").limit(size)


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``min(size, row count)`` rows without replacement; duplicates count individually.

    Row content hashes are sampled first and then joined back to fetch the selected rows, so only
    eight bytes per row are shuffled, regardless of row width.
    """
    if size < 0:
        raise ValueError("A sample cannot have a negative size")
    if size == 0:
        return df.limit(0)
    columns = [f"c{index}" for index in range(len(df.columns))]
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    hashed = df.toDF(*columns).selectExpr(
        "*", f"xxhash64({int(seed)}L, {hash_inputs}) AS _hash"
    )
    hash_quotas = (
        _sample_hashes(hashed, size).groupBy("_hash").agg(F.expr("count(*) AS wanted"))
    )
    matched = (
        join_dimension(hashed, hash_quotas, "_hash", "inner")
        .groupBy("_hash", "wanted", *columns)
        .count()
    )
    # On a hash collision, fill the hash's quota with the rows that sort first.
    exploded = matched.selectExpr("*", "explode(sequence(1L, least(count, wanted)))")
    ranked = exploded.withColumn(
        "place", F.row_number().over(Window.partitionBy("_hash").orderBy(*columns))
    )
    return ranked.where("place <= wanted").select(*columns).toDF(*df.columns)


def sample_per_stratum(
    df: DataFrame, stratum_col: str, key: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``min(size, stratum_size)`` rows from each stratum. Rows must be unique by ``key``.

    Adds ``stratum_size`` and ``weight``, the number of input rows that each sampled row represents.
    """
    sampled = top_n_per_group(
        df,
        [stratum_col],
        [F.expr(f"xxhash64({int(seed)}L, {key})"), key],
        size,
        "_place",
    ).drop("_place")
    stratum_sizes = df.groupBy(stratum_col).agg(F.expr("count(*) AS stratum_size"))
    joined = join_dimension(sampled, stratum_sizes, stratum_col, nulls_match=True)
    return joined.withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {int(size)})")
    )
