"""Run SQL queries against a build's models from any later session."""

from pyspark.sql import DataFrame, SparkSession

from paytally.models.catalog import DERIVED_MODELS, MART, STAGING_MODELS, Models
from paytally.models.reconciliation import read_stored_mart
from paytally.plans.build import (
    build_without_tests,
    get_landing_root,
    fill_missing_sources,
)
from paytally.sources.landed import read_landed_sources
from paytally.sources.scratch import new_scratch_path

BREAKS_BY_CATEGORY = """
    WITH outcomes AS (
        SELECT DISTINCT order_id, recon_status, paid_minus_value FROM fct_order_reconciliation
    ), categories AS (
        SELECT DISTINCT order_id, coalesce(category, 'unknown') AS category
        FROM stg_order_items
        LEFT JOIN (SELECT DISTINCT product_id, category FROM dim_products) USING (product_id)
    )
    SELECT
        category,
        recon_status,
        count(*) AS order_count,
        double(sum(CAST(abs(paid_minus_value) AS DECIMAL(28, 2)))) AS abs_gap
    FROM categories
    JOIN outcomes USING (order_id)
    GROUP BY category, recon_status
"""


def register_model_views(spark: SparkSession, build_path: str) -> Models:
    """Register a build's 13 models as views in this session, without rebuilding anything.

    Bronze and silver models are views over the current landed sources. Gold is the stored mart.
    """
    models = Models.over(
        fill_missing_sources(
            spark, read_landed_sources(spark, get_landing_root(spark, build_path))
        )
    )
    models[MART] = read_stored_mart(spark, f"{build_path}/{MART}")
    models.expose([*STAGING_MODELS, *DERIVED_MODELS])
    return models


def run_model_query(
    spark: SparkSession, build_path: str, query: str, out: str | None = None
) -> DataFrame:
    """Run a query against a build's models, also writing the result as Parquet if a new folder ``out`` is given.

    Non-query statements are rejected, so nothing can be modified through the views.
    """
    spark._jsparkSession.sessionState().sqlParser().parseQuery(
        query.strip().rstrip(";")
    )
    register_model_views(spark, build_path)
    result = spark.sql(query)
    if not out:
        return result
    result.write.parquet(out)
    return spark.read.parquet(out)


def sql_over_models(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Build the models at ``out``, then query reconciliation breaks by product category from a new session."""
    out = out or new_scratch_path(spark, "models")
    build_without_tests(spark, root, out)
    result_path = new_scratch_path(spark, "answer")
    run_model_query(spark.newSession(), out, BREAKS_BY_CATEGORY, result_path)
    return spark.read.parquet(result_path)
