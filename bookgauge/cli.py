"""Load, build, validate and analyze a portfolio of customers, accounts and loans.

The exit status is 1 if data quality checks failed, and 2 if a job could not run as requested.
"""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bookgauge.dashboard.refresh import refresh_page
from bookgauge.dashboard.selections import Selection
from bookgauge.directory import PACKAGES, get_all_queries, get_package_queries
from bookgauge.errors import BookgaugeError, ChecksFailedError
from bookgauge.feeds.editions import update_monthly_risk_kpis
from bookgauge.feeds.monthly import merge_by_month
from bookgauge.feeds.snapshot import Snapshot
from bookgauge.functions.csv_text import CRLF, LF
from bookgauge.plans import build, intake
from bookgauge.plans.models import (
    LAYERS,
    MODEL_NAMES,
    MODELS,
    get_downstream_models,
    get_models_in_layers,
)
from bookgauge.plans.views import create_views
from bookgauge.quality.quarantine import quarantine
from bookgauge.quality.report import require_passed
from bookgauge.quality.rules import MODEL_CHECKS
from bookgauge.schema import FILTERS, UPDATE_SCHEMA
from bookgauge.session import get_or_create_session
from bookgauge.sources.deliveries import SOURCE_TABLE, CsvFormat, load_deliveries
from bookgauge.sources.warehouse import Warehouse, read_table
from bookgauge.streaming.arrivals import (
    FILES_PER_BATCH,
    read_feed_stream,
    read_file_path_stream,
)
from bookgauge.streaming.deliveries import CsvIngest
from bookgauge.streaming.postings import DailyNetFlow, ThresholdAlerts
from bookgauge.streaming.updates import LiveAccounts, QualityMonitor, SegmentOverview

MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its input feed and a factory that takes a warehouse.
FEED_JOBS = {
    LiveAccounts.name: ("account_updates", LiveAccounts),
    QualityMonitor.name: ("account_updates", QualityMonitor),
    SegmentOverview.name: (
        "account_updates",
        lambda w: SegmentOverview(w, w.read("staging")),
    ),
    DailyNetFlow.name: (
        "account_postings",
        lambda w: DailyNetFlow(w, w.read("staging")),
    ),
    ThresholdAlerts.name: (
        "account_postings",
        lambda w: ThresholdAlerts(w, w.read("staging")),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except BookgaugeError as error:
        print(f"bookgauge: {error}", file=sys.stderr)
        return 1 if isinstance(error, ChecksFailedError) else 2
    return 0


def _load(options: Namespace) -> None:
    """Overwrite the source table from a folder of CSV files, quarantining bad records."""
    _show(load_deliveries(options.folder, _warehouse(options), _csv_format(options)))


def _append(options: Namespace) -> None:
    """Append CSV files to staging, skipping those already ingested."""
    staging_df = intake.append_csv_files(
        options.folder, _warehouse(options), _csv_format(options)
    )
    _show(intake.summarize_combined_book(staging_df))


def _run(options: Namespace) -> None:
    """Load a folder of CSV files, then build and check all models."""
    _show(
        intake.build_from_csv_files(
            options.folder, _warehouse(options), _csv_format(options)
        )
    )


def _build(options: Namespace) -> None:
    """Materialize the models as tables."""
    warehouse, models = _warehouse(options), MODELS
    if options.start:
        models = get_downstream_models(options.start)
    elif options.layers:
        models = get_models_in_layers(*options.layers)
    elif options.resume:
        models = build.unfinished(warehouse)
    checks = MODEL_CHECKS if options.gated else None
    result = build.build(
        _resolve_source_table(options, warehouse), warehouse, models, checks
    )
    _show(result.report())
    result.raise_if_failed()


def _views(options: Namespace) -> None:
    """Publish the models as views."""
    warehouse = _warehouse(options)
    create_views(_resolve_source_table(options, warehouse), warehouse)


def _check(options: Namespace) -> None:
    """Run the data quality checks on the stored models."""
    report_df = build.check_stored_models(_warehouse(options))
    _show(report_df.orderBy("passed", "model", "check_name", "column_name"))
    require_passed(report_df)


def _quarantine(options: Namespace) -> None:
    """Split the source into the tables accepted_rows and rejected_rows."""
    warehouse = _warehouse(options)
    rejected_df = quarantine(
        read_table(warehouse.spark, _resolve_source_table(options, warehouse)),
        warehouse,
    )
    _show(rejected_df.groupBy("reasons").count().orderBy("count", ascending=False))


def _page(options: Namespace) -> None:
    """Write the portfolio dashboard tables for one filter selection."""
    warehouse = _warehouse(options)
    selection = Selection(*(getattr(options, spec.list_column) for spec in FILTERS))
    refresh_page(warehouse.qualified("account_metrics"), selection, warehouse)
    print(warehouse.read("portfolio_narrative").first().summary)
    _show(warehouse.read("kpi_cards").orderBy("position"))
    _show(warehouse.read("decile_report").orderBy("position"))


def _merge(options: Namespace) -> None:
    """Merge the update feed into the accounts snapshot (seeded from staging) and monthly KPIs."""
    warehouse = _warehouse(options)
    staging_df = warehouse.read("staging")
    updates_df = warehouse.spark.read.schema(UPDATE_SCHEMA).parquet(options.updates)
    merge_by_month(Snapshot(warehouse, "accounts", staging_df), updates_df)
    _show(
        update_monthly_risk_kpis(staging_df, updates_df, warehouse).orderBy(
            "batch_month", ascending=False
        )
    )


def _watch(options: Namespace) -> None:
    """Stream CSV files from a folder into staging, ingesting each file once."""
    job = CsvIngest(_warehouse(options), _csv_format(options))
    file_paths_df = read_file_path_stream(
        job.warehouse.spark, options.folder, options.files_per_batch
    )
    job.start(file_paths_df, options.every).awaitTermination()
    _show(job.result())


def _follow(options: Namespace) -> None:
    """Update a live table by streaming a feed's Parquet files from a folder."""
    feed, job_factory = FEED_JOBS[options.job]
    job = job_factory(_warehouse(options))
    stream_df = read_feed_stream(
        job.warehouse.spark, options.folder, feed, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()
    _show(job.result())


def _sql(options: Namespace) -> None:
    """Run a SQL statement in the schema."""
    warehouse = _warehouse(options)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.schema)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(options: Namespace) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(
        get_all_queries()[options.name](_get_session(), options.data_dir), options
    )


def _list(options: Namespace) -> None:
    """List the predefined queries."""
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name}: {inspect.getdoc(query)}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_or_create_session()


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse.open(_get_session(), options.schema, options.location)


def _resolve_source_table(options: Namespace, warehouse: Warehouse) -> str:
    if options.source_path:
        return warehouse.register("external_source", options.source_path)
    return options.source or warehouse.qualified(SOURCE_TABLE)


def _csv_format(options: Namespace) -> CsvFormat:
    return CsvFormat(line_ending=CRLF if options.crlf else LF)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _build_parser() -> ArgumentParser:
    target_parser = ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--schema", default="book", help="catalog schema (default: %(default)s)"
    )
    target_parser.add_argument(
        "--location", help="folder of the schema, if the catalog does not know it"
    )

    source_parser = ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source", help="qualified source table (default: what load wrote)"
    )
    source_group.add_argument(
        "--source-path", help="Parquet files to use as the source table"
    )

    csv_parser = ArgumentParser(add_help=False)
    csv_parser.add_argument("folder", help="folder of CSV files")
    csv_parser.add_argument(
        "--crlf", action="store_true", help="only CRLF ends a record"
    )

    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    parser = ArgumentParser(prog="bookgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, csv_parser, target_parser)
    add_command("append", _append, csv_parser, target_parser)
    add_command("run", _run, csv_parser, target_parser)

    build_parser = add_command("build", _build, source_parser, target_parser)
    build_parser.add_argument(
        "--gated", action="store_true", help="build nothing on a failed model"
    )
    scope_group = build_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--start", choices=MODEL_NAMES, help="only this model and its dependants"
    )
    scope_group.add_argument(
        "--layers", choices=LAYERS, nargs="+", help="only these layers"
    )
    scope_group.add_argument(
        "--resume", action="store_true", help="only what is not complete"
    )

    add_command("views", _views, source_parser, target_parser)
    add_command("check", _check, target_parser)
    add_command("quarantine", _quarantine, source_parser, target_parser)

    page_parser = add_command("page", _page, target_parser)
    for _, list_column, label, flag in FILTERS:
        page_parser.add_argument(
            flag,
            dest=list_column,
            nargs="+",
            default=(),
            help=f"{label} (default: all)",
        )

    add_command("merge", _merge, target_parser).add_argument(
        "updates", help="Parquet files of updates"
    )
    add_command("watch", _watch, csv_parser, stream_parser, target_parser)
    follow_parser = add_command("follow", _follow, stream_parser, target_parser)
    follow_parser.add_argument("job", choices=FEED_JOBS)
    follow_parser.add_argument("folder", help="folder of the feed's Parquet files")

    add_command("sql", _sql, target_parser, output_parser).add_argument("statement")

    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="folder of the input tables")
    add_command("list", _list)
    return parser
