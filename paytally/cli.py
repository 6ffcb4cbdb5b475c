"""Command-line interface: ``python -m paytally COMMAND``.

Commands exit with status 1 if a data-quality check fails, and with status 2 on a recognised input error.
"""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from paytally.plans import (
    build,
    extracts,
    handover,
    landing,
    mart_audit,
    model_sql,
    refresh,
    reporting,
    retention,
)
from paytally.quality.audits import FRESHNESS_COLUMNS, source_freshness
from paytally.quality.rules import Rule, create_rule
from paytally.quality.suite import RULES, dq_suite, validate_rules
from paytally.queries import QUERIES
from paytally.reports.dashboard import FACETS, FacetSelection
from paytally.session import build_session
from paytally.sources.scratch import materialize
from paytally.sources.tables import Table

MAX_DISPLAY_ROWS = 50
# In local mode all tasks share one JVM, so Spark's default of 1 GB is not enough.
LOCAL_MEMORY = "4g"


def _show_result(result: DataFrame) -> int:
    result.show(MAX_DISPLAY_ROWS, truncate=100)
    return 0


def _report_and_check(results: DataFrame, failure_condition: str) -> int:
    """Show a job's report (one row per rule, model or source) and return 1 if any row matches ``failure_condition``."""
    results = materialize(results)
    results.show(results.count(), truncate=False)
    return 0 if results.where(failure_condition).isEmpty() else 1


def _load_rules(path: str) -> list[Rule]:
    try:
        return validate_rules(
            create_rule(**rule_config)
            for rule_config in json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _selection_from_args(args: argparse.Namespace) -> FacetSelection:
    return FacetSelection(**{facet: getattr(args, facet) for facet in FACETS})


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest a directory of raw CSV files as typed Parquet tables and profile them."""
    return _show_result(landing.land_sources(spark, args.raw, args.landing))


def _cmd_mart(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and write the reconciliation mart without running data-quality rules."""
    return _show_result(build.fct_order_reconciliation(spark, args.landing, args.mart))


def _cmd_test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run every data-quality rule."""
    return _report_and_check(
        dq_suite(spark, args.landing, [*RULES, *args.rules]), "NOT passed"
    )


def _cmd_freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that every timestamped source and feed exists and has recent rows."""
    freshness = source_freshness(
        spark, args.landing, args.at, timedelta(hours=args.hours), args.tables
    )
    return _report_and_check(freshness, "NOT is_fresh")


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and test all models, skipping those downstream of a failed rule."""
    statuses = build.gated_model_build(
        spark, args.landing, args.out, [*RULES, *args.rules]
    )
    return _report_and_check(statuses, "status != 'passed'")


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest a raw directory, then build and test all models."""
    build.csv_to_mart(spark, args.raw, args.out)
    return _report_and_check(
        Table(spark, f"{args.out}/model_statuses").read(), "status != 'passed'"
    )


def _cmd_sample(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export a referentially consistent sample of a raw directory or landing root as CSV."""
    return _show_result(
        extracts.sample_manifest(spark, args.source, args.out, args.orders, args.seed)
    )


def _cmd_check_sample(spark: SparkSession, args: argparse.Namespace) -> int:
    """Sample a raw directory, ingest the sample, build every model and run all rules."""
    return _report_and_check(
        extracts.sample_build_check(spark, args.raw, args.out, args.orders, args.seed),
        "NOT passed",
    )


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the dashboard's panels from a stored mart."""
    return _show_result(
        reporting.publish_dashboard(
            spark, args.mart, args.out, _selection_from_args(args)
        )["headline"]
    )


def _cmd_reports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish named reports from a stored mart without rebuilding it."""
    for name, report in reporting.publish_reports(
        spark, args.mart, args.names, args.out, _selection_from_args(args)
    ).items():
        print(name)
        _show_result(report)
    return 0


def _cmd_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate each order in a stored mart against the sources with their change logs applied."""
    audit = mart_audit.audit_mart(spark, args.mart, args.landing)
    findings = (
        Table(spark, args.out).replace(audit.findings).read()
        if args.out
        else materialize(audit.findings)
    )
    _show_result(audit.control_totals)
    _show_result(findings)
    return 0 if findings.isEmpty() else 1


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a SQL query against the models of a previous build."""
    return _show_result(
        model_sql.run_model_query(spark, args.build, args.query, args.out)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish landed or sampled sources and a stored mart to stable, unversioned paths."""
    tables = handover.load_tables_to_publish(spark, args.sources, args.mart)
    if not tables:
        raise FileNotFoundError("Name the tables to publish with --sources or --mart")
    handover.publish_tables(tables, args.out, args.formats)
    return _show_result(
        handover.summarize_published_tables(spark, args.out, tables, args.formats)
    )


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write customers and reviews to a new directory with the data of long-inactive buyers erased."""
    return _show_result(
        retention.buyer_data_retention(spark, args.landing, args.out, args.cutoff)
    )


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill a range of months (yyyy-MM) in a month-partitioned mart from corrected payments."""
    return _show_result(
        refresh.backfill_mart_months(
            spark, args.landing, args.mart, args.first_month, args.last_month
        )
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact a table after many appends or upserts. Do not run while another job is writing to it."""
    (data_dir,) = Table(spark, args.table).compact().folders_in_use()
    print(data_dir)
    return 0


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query and show its first rows."""
    query = QUERIES[args.name]
    if "out" in inspect.signature(query).parameters:
        return _show_result(query(spark, args.root, out=args.out))
    result = query(spark, args.root)
    return _show_result(
        Table(spark, args.out).replace(result).read() if args.out else result
    )


def _list_queries() -> int:
    for name, query in QUERIES.items():
        print(f"{name:<28} {inspect.getdoc(query).splitlines()[0].replace('``', '')}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paytally", description="Order-to-payment reconciliation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., int], *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("land", _cmd_land, "raw", "landing")
    add_command("mart", _cmd_mart, "landing", "mart")
    for rules_parser in (
        add_command("test", _cmd_test, "landing"),
        add_command("build", _cmd_build, "landing", "out"),
    ):
        rules_parser.add_argument(
            "--rules",
            type=_load_rules,
            default=[],
            metavar="FILE",
            help="a JSON list of further rules",
        )
    freshness_parser = add_command("freshness", _cmd_freshness, "landing")
    freshness_parser.add_argument(
        "--at", type=datetime.fromisoformat, default=datetime.now(), help="default: now"
    )
    freshness_parser.add_argument(
        "--hours", type=float, default=24, help="the allowed age; default: %(default)s"
    )
    freshness_parser.add_argument(
        "--tables",
        nargs="+",
        choices=FRESHNESS_COLUMNS,
        default=list(FRESHNESS_COLUMNS),
        help="default: all",
    )
    add_command("run", _cmd_run, "raw", "out")
    add_command(
        "backfill", _cmd_backfill, "landing", "mart", "first_month", "last_month"
    )
    add_command("compact", _cmd_compact, "table")
    for sample_parser in (
        add_command("sample", _cmd_sample, "source", "out"),
        add_command("check-sample", _cmd_check_sample, "raw", "out"),
    ):
        sample_parser.add_argument("--orders", type=int, default=extracts.SAMPLE_ORDERS)
        sample_parser.add_argument("--seed", type=int, default=extracts.SEED)
    reports_parser = add_command("reports", _cmd_reports, "mart", "out")
    reports_parser.add_argument(
        "names",
        nargs="+",
        choices=reporting.REPORTS,
        metavar="name",
        help="any of %(choices)s",
    )
    for facet_parser in (
        add_command("dashboard", _cmd_dashboard, "mart", "out"),
        reports_parser,
    ):
        for facet in FACETS:
            facet_parser.add_argument(
                f"--{facet.replace('_', '-')}",
                nargs="*",
                help="default: every non-null value",
            )
    add_command("audit", _cmd_audit, "mart", "landing").add_argument(
        "--out", help="where to store all findings"
    )
    add_command("sql", _cmd_sql, "build", "query").add_argument(
        "--out", help="a new folder for the result, as plain Parquet"
    )
    publish_parser = add_command("publish", _publish, "out")
    publish_parser.add_argument(
        "--sources", help="a landing root or an exported sample"
    )
    publish_parser.add_argument("--mart", help="the location of a stored mart")
    publish_parser.add_argument(
        "--formats", nargs="+", choices=handover.FORMATS, default=handover.FORMATS
    )
    add_command("erase", _cmd_erase, "landing", "out").add_argument(
        "cutoff", type=datetime.fromisoformat
    )
    subparsers.add_parser("list", help="List the named queries and their purposes.")
    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help="as the command list shows it",
    )
    query_parser.add_argument("root")
    query_parser.add_argument(
        "--out",
        help="where a job keeps its tables, or where to store another query's result",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        return _list_queries()
    os.environ.setdefault("SPARK_DRIVER_MEMORY", LOCAL_MEMORY)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, FileExistsError) as error:
        error_message = str(error)
    except AnalysisException as error:
        if args.command != "sql":
            raise
        error_message = error.getMessage()
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        error_message = error.getMessageParameters()["errorMessage"]
    print(f"paytally: {error_message}", file=sys.stderr)
    return 2
