"""Build and write the mart from landed sources, with or without the data quality gate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from paytally.models.catalog import DERIVED_MODELS, MART, STAGING_MODELS, Models
from paytally.operators.rows import create_report_df
from paytally.plans.landing import land_sources
from paytally.quality.rules import RESULT_SCHEMA, Rule, check_rules
from paytally.quality.suite import RULES, rules_of, validate_rules
from paytally.session import run_concurrently
from paytally.sources.files import Location
from paytally.sources.landed import read_landed_sources
from paytally.sources.schemas import SOURCES, get_schema_ddl
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table
from paytally.sources.versions import Versions

STATUS_SCHEMA = (
    "model string, layer string, status string, rule_count int, failed_rules int"
)

# Each layer's models and their dependencies, which are always in earlier layers.
LAYERS = {"bronze": dict.fromkeys(STAGING_MODELS, ())} | {
    layer: {
        name: model.needs
        for name, model in DERIVED_MODELS.items()
        if model.layer == layer
    }
    for layer in ("silver", "gold")
}


def fill_missing_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return all eight sources, substituting an empty DataFrame for any that are missing."""
    return {
        name: (
            sources[name]
            if name in sources
            else create_report_df(spark, [], get_schema_ddl(name))
        )
        for name in SOURCES
    }


def build_and_test(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    out: str,
    rules: Sequence[Rule] = RULES,
) -> dict[str, str]:
    """Build and test the models layer by layer, and return each model's status.

    A model is ``skipped`` unless all of its dependencies have ``passed``. It is marked ``failed`` if it violates
    a rule or its source is missing. Bronze and silver models are registered as views. The mart is written under
    ``out`` and tested there, alongside the ``model_statuses`` and ``rule_results`` tables. If the mart is
    skipped, the previous run's mart is left in place.
    """
    rules = validate_rules(rules)
    models = Models.over(fill_missing_sources(spark, sources))
    missing_models = {
        model for model, source in STAGING_MODELS.items() if source not in sources
    }
    statuses, status_rows, rule_results = {}, [], []
    for layer, layer_models in LAYERS.items():
        ready_models = [
            name
            for name, deps in layer_models.items()
            if all(statuses[dep] == "passed" for dep in deps)
        ]
        if MART in ready_models:
            models[MART] = Table(spark, f"{out}/{MART}").replace(models[MART]).read()
        models.expose(set(ready_models) - missing_models)
        if layer_rules := rules_of(ready_models, rules):
            rule_results += check_rules(models, layer_rules).collect()
        for name in layer_models:
            if name in ready_models:
                failure_count = sum(
                    result.model == name and not result.passed
                    for result in rule_results
                )
                statuses[name] = (
                    "failed" if failure_count or name in missing_models else "passed"
                )
            else:
                failure_count, statuses[name] = None, "skipped"
            status_rows.append(
                (
                    name,
                    layer,
                    statuses[name],
                    len(rules_of([name], rules)),
                    failure_count,
                )
            )
    reports = {
        "rule_results": create_report_df(spark, rule_results, RESULT_SCHEMA),
        "model_statuses": create_report_df(spark, status_rows, STATUS_SCHEMA),
    }
    run_concurrently(
        spark,
        lambda name: Table(spark, f"{out}/{name}").replace(reports[name]),
        reports,
    )
    return statuses


def _record_landing_root(spark: SparkSession, root: str, build_path: str) -> None:
    versions = Versions(spark, f"{build_path}/sources")
    versions.publish(versions.latest(), root=Location(spark, root).qualified())


def get_landing_root(spark: SparkSession, build_path: str) -> str:
    """Return the landing root used for the latest build at ``build_path``."""
    root = Versions(spark, f"{build_path}/sources").latest().get("root")
    if root is None:
        raise FileNotFoundError(f"No models are built at {build_path}")
    return root


def build_without_tests(spark: SparkSession, root: str, out: str) -> None:
    """Build all models at ``out`` without running data quality checks."""
    Table(spark, f"{out}/{MART}").replace(Models.landed(spark, root)[MART])
    _record_landing_root(spark, root, out)


def fct_order_reconciliation(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write the mart to ``out`` without quality checks and return it. Its dependencies are registered as views."""
    models = Models.landed(spark, root)
    models.expose(
        ["stg_order_items", "stg_order_payments", *DERIVED_MODELS[MART].needs]
    )
    return (
        Table(spark, out or new_scratch_path(spark, "mart"))
        .replace(models[MART])
        .read()
    )


def gated_model_build(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Build and test all models, skipping those downstream of a failure, and return their statuses."""
    out = out or new_scratch_path(spark, "build")
    build_and_test(spark, read_landed_sources(spark, root), out, rules)
    _record_landing_root(spark, root, out)
    return Table(spark, f"{out}/model_statuses").read()


def csv_to_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the full pipeline: land the raw files, build and test the models, and return the mart (empty if skipped)."""
    out = out or new_scratch_path(spark, "run")
    land_sources(spark, root, f"{out}/landing")
    statuses = build_and_test(spark, read_landed_sources(spark, f"{out}/landing"), out)
    _record_landing_root(spark, f"{out}/landing", out)
    if statuses[MART] == "skipped":
        return Models.over(fill_missing_sources(spark, {}))[MART]
    return Table(spark, f"{out}/{MART}").read()
