"""The data quality rules that the models must pass, and queries that list their violations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paytally.functions import money
from paytally.models.catalog import DERIVED_MODELS, MART, STAGING_MODELS, Models
from paytally.models.reconciliation import STATUSES
from paytally.models.rollups import PAYMENT_TYPES
from paytally.operators.rows import union_by_name
from paytally.quality.rules import (
    AcceptedValues,
    Between,
    NotNull,
    Relationship,
    Rule,
    Unique,
    check_rules,
)
from paytally.session import run_concurrently
from paytally.sources.scratch import reusable


def _primary_key_rules(model: str, column: str) -> tuple[Rule, Rule]:
    return Unique(model, column), NotNull(model, column)


def _order_foreign_key_rules(model: str) -> tuple[Rule, Rule]:
    return NotNull(model, "order_id"), Relationship(
        model, "order_id", "stg_orders", "order_id"
    )


RULES: tuple[Rule, ...] = (
    *_primary_key_rules("stg_orders", "order_id"),
    NotNull("stg_orders", "customer_id"),
    *_primary_key_rules("stg_customers", "customer_id"),
    *_order_foreign_key_rules("stg_order_items"),
    NotNull("stg_order_items", "product_id"),
    *_order_foreign_key_rules("stg_order_payments"),
    AcceptedValues("stg_order_payments", "payment_type", PAYMENT_TYPES),
    Between("stg_order_reviews", "review_score", 1, 5),
    *_primary_key_rules("dim_customers", "customer_unique_id"),
    *_primary_key_rules("dim_products", "product_id"),
    NotNull("dim_products", "category"),
    *_primary_key_rules("int_order_payments", "order_id"),
    Between("int_order_payments", "total_paid", least=0),
    *_primary_key_rules("int_order_values", "order_id"),
    Between("int_order_values", "order_value", least=0),
    *_primary_key_rules(MART, "order_id"),
    NotNull(MART, "recon_status"),
    AcceptedValues(MART, "recon_status", STATUSES),
)

# Maps each child model of orders to its (sequence number column, amount expression).
_CHILD_DETAILS = {
    "stg_order_items": ("item_number", "price + freight"),
    "stg_order_payments": ("payment_number", "payment_value"),
}


def rules_of(model_names: Iterable[str], rules: Iterable[Rule] = RULES) -> list[Rule]:
    """Return the rules declared on the given models."""
    model_names = set(model_names)
    return [rule for rule in rules if rule.model in model_names]


def validate_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules as a list, raising ``ValueError`` if any references an unknown model.

    Without this check, a rule with a misspelled model name would never run.
    """
    rules = list(rules)
    referenced_models = {rule.model for rule in rules} | {
        rule.parent_model for rule in rules if isinstance(rule, Relationship)
    }
    if unknown := referenced_models - STAGING_MODELS.keys() - DERIVED_MODELS.keys():
        raise ValueError(f"There is no model {', '.join(sorted(unknown))}")
    return rules


def dq_suite(
    spark: SparkSession, root: str, rules: Iterable[Rule] = RULES
) -> DataFrame:
    """Run every rule against the landed sources and their models, without stopping on failures."""
    rules, models = validate_rules(rules), Models.landed(spark, root)
    # Reuse the rollups, which are needed by both their own rules and the mart's.
    shared_models = [
        name
        for name in DERIVED_MODELS[MART].needs
        if name in DERIVED_MODELS and rules_of([name], rules)
    ]
    models.update(
        zip(
            shared_models,
            run_concurrently(spark, reusable, [models[name] for name in shared_models]),
        )
    )
    return check_rules(models, rules).drop("rows_checked")


def _find_violations(
    spark: SparkSession, root: str, rule_type: type[Rule]
) -> dict[Rule, DataFrame]:
    """Return the violations of every rule of a type, registering each as the temp view ``<rule>_<model>_<column>``."""
    models = Models.landed(spark, root)
    violations = {
        rule: rule.violations(models) for rule in RULES if isinstance(rule, rule_type)
    }
    for rule, df in violations.items():
        df.createOrReplaceTempView(f"{rule.kind}_{rule.model}_{rule.column}")
    return violations


def _format_violations(rule: Rule, df: DataFrame, *detail_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"'{rule.model}' AS model", f"'{rule.column}' AS column_name", *detail_exprs
    )


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """List the duplicate values that violate the uniqueness rules, with their row counts."""
    violations = _find_violations(spark, root, Unique)
    return union_by_name(
        _format_violations(rule, df, f"{rule.column} AS key_value", "occurrences")
        for rule, df in violations.items()
    )


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """List the rows that violate the not-null rules. ``row_hint``, a row's first non-null string, helps locate it."""

    def row_hint_sql(df: DataFrame) -> str:
        return f"coalesce({', '.join(name for name, dtype in df.dtypes if dtype == 'string')}) AS row_hint"

    return union_by_name(
        _format_violations(rule, df, row_hint_sql(df))
        for rule, df in _find_violations(spark, root, NotNull).items()
    )


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """List the payment types and reconciliation statuses that are not among the accepted values."""
    violations = _find_violations(spark, root, AcceptedValues)
    return union_by_name(
        _format_violations(rule, df, f"{rule.column} AS bad_value", "occurrences")
        for rule, df in violations.items()
    )


def dq_between(spark: SparkSession, root: str) -> DataFrame:
    """List the review scores and order totals that are outside their allowed ranges."""
    violations = _find_violations(spark, root, Between)
    return union_by_name(
        _format_violations(rule, df, "order_id", f"double({rule.column}) AS bad_value")
        for rule, df in violations.items()
    )


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    """List the orphaned line items and payments that have no matching order, with their amounts."""

    def format_orphans(rule: Rule, df: DataFrame) -> DataFrame:
        sequence_column, amount_sql = _CHILD_DETAILS[rule.model]
        with_amount = df.withColumn("amount", money.round_to_cents(amount_sql))
        return with_amount.selectExpr(
            f"'{rule.model}' AS model",
            "order_id",
            f"{sequence_column} AS child_number",
            "amount",
        )

    return union_by_name(
        format_orphans(rule, df)
        for rule, df in _find_violations(spark, root, Relationship).items()
    )
