"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtide.business import DEFAULT_AS_OF, DEFAULT_PERIOD, Period
from subtide.operators.product.semantic import FEATURE_RETENTION
from subtide.plans import ingest, quality, reporting, restatement, tickets
from subtide.plans.catalog import discover_jobs
from subtide.plans.models import PUBLISHED_MODELS
from subtide.plans.ticket_inputs import lexicon_of
from subtide.plans.warehouse import Warehouse, build_warehouse
from subtide.runtime import open_session
from subtide.sources.crm import read_table

log = logging.getLogger("subtide")

_SOURCE_HELP = "folder of the raw tables, or catalog:DATABASE"
_PERIOD_HELP = (
    "the reporting period as START:END, or START alone to end with the as-of date"
)
_JOB_OPTIONS = (
    "target",
    "database",
    "as_of",
    "period",
    "start",
    "account_id",
    "follow",
    "table",
    "column",
)


def _parse_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split(":", 1)))


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.order_by:
        result_df = result_df.sparkSession.sql(
            "SELECT * FROM {result} ORDER BY " + options.order_by, result=result_df
        )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=60)


def _load_dump(spark: SparkSession, options: argparse.Namespace) -> bool:
    """load the CRM's CSV dump into the raw tables"""
    _output_result(
        ingest.load_dump(
            spark, options.dump, options.target, "\r\n" if options.crlf else "\n"
        ),
        options,
    )
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """rebuild the staging views and mart tables"""
    summary_df = build_warehouse(
        spark,
        options.source,
        options.target,
        options.as_of,
        options.database,
        options.select,
        options.period,
    )
    _output_result(summary_df, options)
    return True


def _restate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """carry subscription changes through a built warehouse"""
    updates_df = read_table(spark, options.source, "subscription_updates")
    _output_result(
        restatement.restate(
            Warehouse.open(spark, options.target, options.database), updates_df
        ),
        options,
    )
    return True


def _document(spark: SparkSession, options: argparse.Namespace) -> bool:
    """describe a built warehouse in the catalog and give its data dictionary"""
    warehouse = Warehouse.open(spark, options.target, options.database)
    warehouse.document()
    _output_result(reporting.build_data_dictionary(warehouse), options)
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """run the data tests on a built warehouse"""
    results_df = quality.run_warehouse_checks(Warehouse.open(spark, options.target))
    _output_result(results_df, options)
    return not quality.has_failures(results_df)


def _metrics(spark: SparkSession, options: argparse.Namespace) -> bool:
    """ask a built warehouse for feature retention measures by dimensions"""
    mart_df = Warehouse.open(spark, options.target).read("retention_metrics")
    _output_result(
        FEATURE_RETENTION.rollup(
            mart_df, options.measures, options.dimensions, options.where
        ),
        options,
    )
    return True


def _classify(spark: SparkSession, options: argparse.Namespace) -> bool:
    """give every support ticket a topic and write the classified table"""
    if options.self_test:
        return tickets.self_test(
            spark, lexicon_of(spark, options.source) if options.source else None
        )
    if not options.source or not (options.target or options.dry_run):
        raise ValueError("classify needs --source, and either --target or --dry-run")
    tickets_df = tickets.classify_tickets(
        spark,
        options.source,
        options.target,
        options.table,
        options.database,
        options.dry_run,
    )
    _output_result(
        tickets_df.select(
            "ticket_id", "subject", "predicted_topic", "confidence", "used_fallback"
        ),
        options,
    )
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """run any job by name"""
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := [
        name for name in job_kwargs if name not in inspect.signature(job).parameters
    ]:
        raise ValueError(
            f"{options.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    _output_result(job(spark, options.source, **job_kwargs), options)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="subtide", description="Subscription-business analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(
        name: str, action: Callable[[SparkSession, argparse.Namespace], bool]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--order-by",
            metavar="COLUMNS",
            help="for example 'month_start, mrr DESC NULLS LAST'",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=60,
            metavar="ROWS",
            help="rows to print without --output",
        )
        return subparser

    load = add_command("load-dump", _load_dump)
    load.add_argument(
        "--dump",
        required=True,
        help="folder with a subfolder of CSV files for each table",
    )
    load.add_argument("--target", required=True, help="folder of the raw tables")
    load.add_argument(
        "--crlf",
        action="store_true",
        help="records end in carriage return and line feed",
    )

    build = add_command("build", _build)
    build.add_argument("--source", required=True, help=_SOURCE_HELP)
    build.add_argument("--target", required=True, help="folder of the warehouse")
    build.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="default: %(default)s",
    )
    build.add_argument(
        "--period", type=_parse_period, default=DEFAULT_PERIOD, help=_PERIOD_HELP
    )
    build.add_argument(
        "--database", help="catalog database that lists the tables and views"
    )
    build.add_argument(
        "--select",
        nargs="+",
        choices=PUBLISHED_MODELS,
        default=PUBLISHED_MODELS,
        metavar="MODEL",
        help="only these",
    )

    restate = add_command("restate", _restate)
    restate.add_argument(
        "--source",
        required=True,
        help="folder that holds subscription_updates, or catalog:DATABASE",
    )
    restate.add_argument("--target", required=True, help="folder of the warehouse")
    restate.add_argument(
        "--database", help="catalog database that lists the tables and views"
    )

    add_command("test", _test).add_argument(
        "--target", required=True, help="folder of the warehouse"
    )

    document = add_command("document", _document)
    document.add_argument("--target", required=True, help="folder of the warehouse")
    document.add_argument(
        "--database",
        required=True,
        help="catalog database that lists the tables and views",
    )

    metrics = add_command("metrics", _metrics)
    metrics.add_argument("--target", required=True, help="folder of the warehouse")
    metrics.add_argument(
        "--measures", nargs="+", choices=list(FEATURE_RETENTION.measures)
    )
    metrics.add_argument(
        "--dimensions", nargs="+", choices=FEATURE_RETENTION.dimensions, default=()
    )
    metrics.add_argument(
        "--where", help="a SQL condition on the dimensions and measures"
    )

    classify = add_command("classify", _classify)
    classify.add_argument("--source", help=_SOURCE_HELP)
    classify.add_argument("--target", help="folder that holds the classified table")
    classify.add_argument(
        "--table",
        default="support_tickets",
        help="name of the table; default: %(default)s",
    )
    classify.add_argument("--database", help="catalog database that lists the table")
    classify.add_argument(
        "--dry-run", action="store_true", help="classify, but leave the table alone"
    )
    classify.add_argument(
        "--self-test",
        action="store_true",
        help="only check the classifier on five known tickets",
    )

    run = add_command("run", _run)
    run.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run.add_argument("--source", required=True, help=_SOURCE_HELP)
    run.add_argument(
        "--target", help="folder for what the job stores; a stream resumes from it"
    )
    run.add_argument("--as-of", type=date.fromisoformat)
    run.add_argument("--period", type=_parse_period, help=_PERIOD_HELP)
    run.add_argument(
        "--start", type=date.fromisoformat, help="the first day of a daily report"
    )
    run.add_argument(
        "--database", help="catalog database that lists what the job publishes"
    )
    run.add_argument("--account-id", help="the account to investigate")
    run.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep a stream running, for example every '1 minute'",
    )
    run.add_argument("--table", help="the table that the job checks or writes")
    run.add_argument("--column", help="the column that the job checks")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            0
            if options.action(open_session(f"subtide {options.command}"), options)
            else 1
        )
    except Exception:
        log.exception("%s failed", options.command)
        return 1
