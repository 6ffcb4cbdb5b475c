"""Equi-joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.hot_keys import find_hot_keys


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a dimension with few rows per key.

    Spark broadcasts the dimension if it is small; otherwise adaptive query execution (AQE) splits the skewed
    partitions of ``df``. AQE can only split when both sides come directly from a shuffle, and a dimension
    that was just grouped by the join key would reuse its existing partitioning. Also joining on the key's
    hash forces a separate shuffle, which keeps the skew join optimisation available.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    key_type = df.schema[keys[0]].dataType.simpleString()
    conditions = [
        f"xxhash64({keys[0]}) = xxhash64(try_cast({right_keys[keys[0]]} AS {key_type}))"
    ]
    conditions += [f"{key} {equality_op} {right_keys[key]}" for key in keys]
    joined = df.join(
        dimension.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values())


def semi_join(
    left: DataFrame, right: DataFrame, key: str, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_dimension(left, right.select(key).distinct(), key, "semi", nulls_match)


def anti_join(
    left: DataFrame, right: DataFrame, key: str, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return join_dimension(left, right.select(key).distinct(), key, "anti", nulls_match)


def skew_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a left join where ``left`` is unique by key and ``right`` may be heavily skewed.

    Spark cannot split skewed partitions on the right side of a left join. Instead, the single left row for
    each hot key is broadcast, so the matching right rows are not shuffled.
    """
    right = right.where(f"{key} IS NOT NULL")
    skew = find_hot_keys(right, [key])
    if skew is None:
        return left.join(right, key, "left")
    hot_keys = F.broadcast(skew.keys)
    non_skewed = left.join(hot_keys, key, "anti").join(
        right.join(hot_keys, key, "anti"), key, "left"
    )
    return non_skewed.unionByName(
        right.join(F.broadcast(left.join(hot_keys, key, "semi")), key)
    )
