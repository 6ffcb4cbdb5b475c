"""DataFrame helpers for unions, deduplication, top-N selection and small reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the minimum row per key, comparing the other columns from left to right with nulls last.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    sort_exprs = ", ".join(f"{column} IS NULL, {column}" for column in value_cols)
    min_rows = df.groupBy(key).agg(F.expr(f"min(struct({sort_exprs})) AS least"))
    return min_rows.select(key, *(f"least.{column}" for column in value_cols))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each task to ``n`` rows per group before the shuffle, as long as ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Above that, the same limit is applied explicitly.
    """

    def limit_per_group(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return limit_per_group(df, *keys)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small report DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
