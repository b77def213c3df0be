"""Command-line interface with one subcommand per job, for schedulers and `spark-submit`."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators.segments import rules_from_table
from tillmark.operators.validation import validation_report
from tillmark.plans import training
from tillmark.plans.backfill import backfill_snapshots
from tillmark.plans.catalog import TablesExistError, build_namespace
from tillmark.plans.customer_value import read_stages, run_customer_value
from tillmark.plans.dashboard import reconcile_dashboard, refresh_dashboard
from tillmark.plans.incremental import CustomerStore
from tillmark.plans.landing import run_from_files
from tillmark.plans.revisions import RevisableLines
from tillmark.queries.registry import all_queries
from tillmark.schemas import INVOICE_REVISIONS, TRANSACTION_FEED
from tillmark.session import build_session
from tillmark.sources import files
from tillmark.sources.tables import (
    RAW_FORMATS,
    read_raw,
    read_table,
    quarantine_malformed_records,
    write_table,
)
from tillmark.streaming import churn, ingest, totals
from tillmark.streaming.feed import stream_feed
from tillmark.streaming.job import StreamJob

_STREAM_NAMES = (
    "landing",
    "clean",
    "quality",
    "revenue",
    "customers",
    "winback",
    "churn",
)

_NUMERIC_OPTIONS = ("churn_days", "lifespan_months", "floor_days")

_PATH_HELP = {
    "input": "raw invoice lines: a file, a folder or a glob pattern",
    "output": "folder to write the results to",
    "tables": "folder of the stage tables",
    "exports": "folder of the two CSV exports",
    "datasets": "folder of the dashboard's datasets",
    "landing": "folder of delivered CSV files",
    "feed": "Parquet files of new invoice lines",
    "revisions": "Parquet files of invoice revisions",
    "models": "folder of the stored models",
    "source": "folder to watch: feed files, or CSV files for the landing job",
    "data": "folder that holds each input table as NAME.parquet",
}


def _assumptions(spark: SparkSession, args: Namespace) -> Assumptions:
    params = {name: getattr(args, name) for name in _NUMERIC_OPTIONS}
    if args.rules is not None:
        files.require_exists(spark, args.rules)
        params["segment_rules"] = rules_from_table(
            spark.read.parquet(args.rules), args.rule_set
        )
    elif args.rule_set is not None:
        raise ValueError("--rule-set needs --rules, the table that holds it")
    return Assumptions(**params)


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    quarantine_malformed_records(spark, args.input, args.format, args.output)
    return read_raw(spark, args.input, args.format)


def _read_clean_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.tables is None:
        raise ValueError("this job needs --tables, the stage tables of an earlier run")
    return read_table(spark, args.tables, "clean_transactions")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Build the nine stage tables and the two CSV exports, or finish an interrupted run."""
    options = {"file_format": args.format, "assumptions": _assumptions(spark, args)}
    run_customer_value(spark, args.input, args.exports, args.tables, **options)


def _run_files(spark: SparkSession, args: Namespace) -> None:
    """Make the two CSV exports from a folder of delivered CSV files."""
    run_from_files(spark, args.landing, args.exports, _assumptions(spark, args))


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Create the stages as catalog tables that SQL can query, and the two CSV exports."""
    options = {"file_format": args.format, "assumptions": _assumptions(spark, args)}
    locations = args.input, args.exports, args.namespace
    build_namespace(spark, *locations, replace=args.replace, **options)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Print the cross-checks between the stored stages."""
    stages = read_stages(spark, args.tables)
    validation_report(stages, args.first_day, args.last_day).show(truncate=False)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's datasets from the two CSV exports."""
    refresh_dashboard(spark, args.exports, args.output).show(truncate=False)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard's total measures beside those of the stored stages."""
    reconcile_dashboard(spark, args.tables, args.datasets).show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the customer table as of past month ends."""
    lines_df = _read_clean_lines(spark, args)
    assumptions = _assumptions(spark, args)
    backfill_snapshots(lines_df, args.tables, args.months, args.last_month, assumptions)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge new lines into a customer store, loading the history on first use."""
    store = CustomerStore(spark, args.output, _assumptions(spark, args))
    if store.batches_done() == 0:
        store.load_history(_read_history(spark, args))
    store.apply_feed(spark.read.schema(TRANSACTION_FEED).parquet(args.feed))


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Merge restated and voided invoices into stored lines, loading the history on first use."""
    table = RevisableLines(spark, args.output)
    table.load(_read_history(spark, args))
    table.merge(spark.read.schema(INVOICE_REVISIONS).parquet(args.revisions))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit and store the churn and spend models, with their quality on the last quarter."""
    lines_df = _read_clean_lines(spark, args)
    training.train_churn_model(lines_df, args.models)
    training.train_spend_model(lines_df, args.models)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict each customer's churn and spend in the coming quarter with the stored models."""
    predictions_df = training.score_outlook(_read_clean_lines(spark, args), args.models)
    write_table(predictions_df, args.tables, "next_quarter_outlook")


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job == "landing":
        return ingest.landing_job(spark, args.source, args.output)
    feed_df = stream_feed(spark, args.source)
    match args.job:
        case "clean":
            return ingest.clean_lines_job(feed_df, args.output)
        case "quality":
            return ingest.quality_monitor_job(feed_df, args.output)
        case "revenue":
            return totals.daily_revenue_job(feed_df, args.output)
        case "customers":
            return totals.customer_totals_job(
                feed_df, _read_clean_lines(spark, args), args.output
            )
    job_factory = churn.winback_job if args.job == "winback" else churn.churn_events_job
    return job_factory(
        feed_df, _read_clean_lines(spark, args), args.output, _assumptions(spark, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_job(spark, args).run(**trigger)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and store its result or print the first rows."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output, args.name)
    else:
        result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillmark", description="Customer value from raw invoice lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    assumptions_parser = ArgumentParser(add_help=False)
    for name in _NUMERIC_OPTIONS:
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_ASSUMPTIONS, name)
        assumptions_parser.add_argument(
            option, type=int, default=default, help="default: %(default)s"
        )
    assumptions_parser.add_argument(
        "--rules", help="Parquet table of segment rule sets, or of tuned rules"
    )
    assumptions_parser.add_argument(
        "--rule-set", help="the set to take from a table of rule sets"
    )
    format_parser = ArgumentParser(add_help=False)
    format_parser.add_argument("--format", default="parquet", choices=list(RAW_FORMATS))

    def add_command(
        name: str,
        handler: Callable[..., None],
        path_options: Sequence[str],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(action=handler)
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}", required=True, help=_PATH_HELP[path_option]
            )
        return subparser

    add_command(
        "run", _run, ["input", "tables", "exports"], format_parser, assumptions_parser
    )
    add_command("run-files", _run_files, ["landing", "exports"], assumptions_parser)
    add_command("dashboard", _dashboard, ["exports", "output"])
    add_command("reconcile", _reconcile, ["tables", "datasets"])
    add_command(
        "update",
        _update,
        ["input", "feed", "output"],
        format_parser,
        assumptions_parser,
    )
    add_command("revise", _revise, ["input", "revisions", "output"], format_parser)
    add_command("train", _train, ["tables", "models"])
    add_command("score", _score, ["tables", "models"])

    catalog_parser = add_command(
        "catalog", _catalog, ["input", "exports"], format_parser, assumptions_parser
    )
    catalog_parser.add_argument(
        "--namespace", required=True, help="where the tables get their names"
    )
    catalog_parser.add_argument(
        "--replace", action="store_true", help="replace earlier stage tables"
    )

    validate_parser = add_command("validate", _validate, ["tables"])
    for date_option in ("--first-day", "--last-day"):
        validate_parser.add_argument(
            date_option, type=date.fromisoformat, required=True, help="of the input"
        )

    backfill_parser = add_command("backfill", _backfill, ["tables"], assumptions_parser)
    backfill_parser.add_argument(
        "--months", type=int, default=12, help="default: %(default)s"
    )
    backfill_parser.add_argument(
        "--last-month", type=date.fromisoformat, help="any day of that month"
    )

    stream_parser = add_command(
        "stream", _stream, ["source", "output"], assumptions_parser
    )
    stream_parser.add_argument("job", choices=_STREAM_NAMES)
    stream_parser.add_argument(
        "--tables", help="stage tables, the history that the last three jobs need"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    query_parser = add_command("query", _query, ["data"])
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--output", help=_PATH_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, reporting invalid input without a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, TablesExistError, ValueError) as error:
        print(f"tillmark: {error}", file=sys.stderr)
        return 1
    return 0
