"""Single-scan table profiles: null counts, cardinality and frequent keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from paytally.models.catalog import STAGING_MODELS, Models
from paytally.operators.rows import union_by_name
from paytally.quality.audits import union_table_reports
from paytally.sources.landed import read_landed_sources, read_source

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of all rows.
TRACKED_KEYS = 3000
_MERGE_GROUPS = 256


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group partitions for a two-stage sketch merge, so that no single task receives every other task's sketch."""
    return df.groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, the table's row count and its null count."""
    column_structs = [
        f"named_struct('column_name', '{name}', 'column_position', {position}, "
        f"'row_count', count(*), 'null_count', count(*) - count({name}))"
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.selectExpr(f"inline(array({', '.join(column_structs)}))")


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and names of the columns that contain nulls."""
    null_columns_sql = ", ".join(
        f"if(count({name}) < count(*), '{name}', NULL)" for name in df.columns
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"coalesce(nullif(concat_ws(', ', {null_columns_sql}), ''), '(none)') AS null_columns",
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    partial_aggs, column_structs = [], []
    for name in df.columns:
        hashed = f"if({name} IS NULL, NULL, xxhash64({name}))"
        partial_aggs += [
            f"count({name}) AS {name}_count",
            f"hll_sketch_agg({hashed}, {SKETCH_BITS}) AS {name}_sketch",
        ]
        value_count = f"coalesce(sum({name}_count), 0)"
        estimate = (
            f"least({value_count}, hll_sketch_estimate(hll_union_agg({name}_sketch)))"
        )
        column_structs.append(
            f"struct('{name}' AS column_name, {value_count} AS value_count, {estimate} AS distinct_estimate)"
        )
    return (
        _group_for_partial_merge(df)
        .agg(*map(F.expr, partial_aggs))
        .selectExpr(f"inline(array({', '.join(column_structs)}))")
    )


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each column that occur in at least ``min_share`` of all rows, with approximate counts.

    Values just below ``min_share`` may also be reported, but none below half of it.
    """
    max_tracked = max(TRACKED_KEYS, int(30 / min_share))
    sketches = _group_for_partial_merge(df).agg(
        F.expr("count(*) AS total_rows"),
        *(
            F.expr(f"approx_top_k_accumulate(string({name}), {max_tracked}) AS {name}")
            for name in columns
        ),
    )
    merged = (
        sketches.unpivot("total_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.expr("sum(total_rows) AS total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS (key_value, count_estimate)"
    return merged.selectExpr("column_name", top_k_sql, "total_rows").where(
        f"key_value IS NOT NULL AND count_estimate >= {0.75 * min_share} * total_rows"
    )


def staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the eight staging models as views and profile all their columns for nulls."""
    models = Models.landed(spark, root)
    models.expose(STAGING_MODELS)
    return union_by_name(
        profile_nulls(models[name]).selectExpr(f"'{name}' AS model", "*")
        for name in STAGING_MODELS
    )


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Report each landed source's size and columns with nulls, to help prioritize data cleaning."""
    return union_table_reports(
        {
            name: profile_table(df)
            for name, df in read_landed_sources(spark, root).items()
        }
    )


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the distinct count of every column in every landed source."""
    return union_table_reports(
        {
            name: profile_cardinality(df)
            for name, df in read_landed_sources(spark, root).items()
        }
    )


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Find the orders, products and sellers that each account for about 1% or more of all line items."""
    return find_frequent_keys(
        read_source(spark, root, "order_items"), ["order_id", "product_id", "seller_id"]
    )
