"""Command-line interface. See ``python -m tillbook --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tillbook.days import ALL_DAYS, ONE_DAY, DayRange, parse_date
from tillbook.files import size_in_bytes
from tillbook.jobs import closing, exports, ingest, nightly, nights, restatement
from tillbook.jobs.history import CustomerHistory
from tillbook.jobs.run import Run
from tillbook.operators.production import CREATED, PRODUCTION, CostRule
from tillbook.operators.sessions import DEFAULT_SHOP_DOMAIN
from tillbook.plans import all_queries
from tillbook.session import build_session, scale_shuffle_partitions
from tillbook.sinks import layout
from tillbook.sinks.buckets import estimate_bucket_count
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.raw import RawData, WithWarehouse
from tillbook.sources.responses import read_response_files
from tillbook.streaming.facts import (
    FulfilmentStream,
    OrderStream,
    PayoutStream,
    SessionStream,
)
from tillbook.streaming.health import FetchAlertStream
from tillbook.streaming.sales import ClosedDayStream, LiveSalesStream
from tillbook.streaming.watch import FulfilmentMonitor

STREAMS = {
    job.name: job
    for job in (
        OrderStream,
        SessionStream,
        FulfilmentStream,
        PayoutStream,
        ClosedDayStream,
        LiveSalesStream,
        FulfilmentMonitor,
        FetchAlertStream,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        days = _parse_day_range(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = spark or build_session()
    raw_bytes = size_in_bytes(spark, options.raw)
    with scale_shuffle_partitions(spark, raw_bytes):
        if options.command == "query":
            return _query(spark, options)
        resume_kwargs = {"run_id": options.run_id} if options.run_id else {}
        raw = RawData(spark, options.raw)
        warehouse = Warehouse(
            spark,
            options.warehouse,
            options.buckets or estimate_bucket_count(raw_bytes),
        )
        cost_rule = CostRule(options.cost_shipping, options.cost_tax, options.cost_date)
        run = Run(
            raw,
            warehouse,
            days,
            options.shop_id,
            options.shop_domain,
            cost_rule,
            **resume_kwargs,
        )
        return options.action(run, options)


def _build_parser() -> argparse.ArgumentParser:
    read_parser = argparse.ArgumentParser(add_help=False)
    read_parser.add_argument("--raw", required=True, help="folder of raw tables")
    write_parser = argparse.ArgumentParser(add_help=False, parents=[read_parser])
    write_parser.add_argument(
        "--warehouse", required=True, help="folder of output tables"
    )
    write_parser.add_argument(
        "--shop-id", type=int, help="fulfilment shop (default: the one listed first)"
    )
    write_parser.add_argument(
        "--shop-domain", default=DEFAULT_SHOP_DOMAIN, help="goes into session ids"
    )
    write_parser.add_argument(
        "--run-id", help="give the same id again to resume a run that was stopped"
    )
    write_parser.add_argument(
        "--buckets",
        type=int,
        help="for new or compacted lookup tables (default: by the raw size)",
    )
    cost_group = write_parser.add_argument_group("cost of goods in the daily KPIs")
    cost_group.add_argument(
        "--no-cost-shipping",
        dest="cost_shipping",
        action="store_false",
        help="count products only",
    )
    cost_group.add_argument(
        "--cost-tax", action="store_true", help="without shipping, still count the tax"
    )
    cost_group.add_argument(
        "--cost-date",
        choices=(CREATED, PRODUCTION),
        default=CREATED,
        help="the day a cost falls on",
    )
    date_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    date_group = date_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--days",
        nargs="+",
        metavar="DATE",
        help="a day, or a first and last day (default: yesterday)",
    )
    date_group.add_argument(
        "--all-days", action="store_true", help="every day there is data for"
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Commerce analytics on Spark."
    )
    parser.set_defaults(days=None, all_days=False)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "run", parents=[date_parser], help="load the six tables, or some of them"
    )
    command.add_argument(
        "--jobs", nargs="+", choices=nightly.JOB_NAMES, default=nightly.JOB_NAMES
    )
    command.set_defaults(action=_cmd_run)

    command = commands.add_parser(
        "nights",
        parents=[date_parser],
        help="load the six tables as each night saw them",
    )
    command.set_defaults(action=_cmd_nights)

    command = commands.add_parser(
        "export", parents=[date_parser], help="write the six tables as report pages"
    )
    command.set_defaults(action=_cmd_export)

    command = commands.add_parser(
        "restate",
        parents=[write_parser],
        help="recompute KPI days that were stored wrongly",
    )
    command.add_argument(
        "dates",
        nargs="*",
        type=parse_date,
        help="default: all days stored without sales",
    )
    command.add_argument(
        "--stale",
        action="store_true",
        help="also the days whose figures are no longer right",
    )
    command.set_defaults(action=_cmd_restate)

    command = commands.add_parser(
        "close",
        parents=[write_parser],
        help="close the books of the months that are still open",
    )
    command.add_argument(
        "--through",
        type=parse_date,
        help="a day of the last month to close (default: last month)",
    )
    command.set_defaults(action=_cmd_close)

    command = commands.add_parser(
        "ingest",
        parents=[write_parser],
        help="take saved responses in for the next run",
    )
    command.add_argument("responses", help="folder of JSON Lines files")
    command.set_defaults(action=_cmd_ingest)

    command = commands.add_parser(
        "update",
        parents=[write_parser],
        help="apply responses to orders, sales and products",
    )
    command.add_argument("responses", help="folder of JSON Lines files")
    command.set_defaults(action=_cmd_update)

    command = commands.add_parser(
        "compact",
        parents=[write_parser],
        help="fold revisions away and re-sort the lookup tables",
    )
    command.set_defaults(action=_cmd_compact)

    command = commands.add_parser(
        "stream", parents=[write_parser], help="follow raw tables as their files arrive"
    )
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--inbox",
        required=True,
        help="folder with a sub-folder of Parquet files per raw table",
    )
    command.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' (default: catch up and stop)",
    )
    command.set_defaults(action=_cmd_stream)

    command = commands.add_parser(
        "query", parents=[read_parser], help="preview or save a ready-made query"
    )
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--warehouse", help="also see this warehouse's ingested records and stored KPIs"
    )
    command.add_argument("--out", help="new folder to write the result to as Parquet")
    return parser


def _parse_day_range(options: argparse.Namespace) -> DayRange:
    if options.all_days:
        return ALL_DAYS
    if options.days and len(options.days) > 2:
        raise ValueError("--days takes one day, or a first and a last day.")
    return DayRange.parse(*options.days) if options.days else DayRange.yesterday()


def _cmd_run(run: Run, options: argparse.Namespace) -> int:
    statuses = nightly.run_nightly(run, options.jobs)
    return 0 if set(statuses.values()) == {nightly.SUCCEEDED} else 1


def _cmd_nights(run: Run, options: argparse.Namespace) -> int:
    if days := run.days if run.days.bounded else nights.order_span(run.raw):
        nights.replay_nightly_runs(replace(run, days=days))
    return 0


def _cmd_export(run: Run, options: argparse.Namespace) -> int:
    exports.export_tables(run)
    return 0


def _cmd_restate(run: Run, options: argparse.Namespace) -> int:
    if options.stale:
        restatement.restate_days(
            run,
            [
                *options.dates,
                *restatement.find_days_to_restate(replace(run, days=ALL_DAYS)),
            ],
        )
    else:
        restatement.restate_days(run, options.dates or None)
    return 0


def _cmd_close(run: Run, options: argparse.Namespace) -> int:
    today = DayRange.yesterday().last + ONE_DAY
    closing.close_books(run, options.through or today.replace(day=1) - ONE_DAY)
    return 0


def _cmd_ingest(run: Run, options: argparse.Namespace) -> int:
    ingest.ingest_all(run, read_response_files(run.spark, options.responses))
    return 0


def _cmd_update(run: Run, options: argparse.Namespace) -> int:
    responses_df = read_response_files(run.spark, options.responses)
    ingest.update_orders_and_sales(run, responses_df)
    ingest.merge_products(run, responses_df)
    return 0


def _cmd_compact(run: Run, options: argparse.Namespace) -> int:
    for spec in layout.UPSERT_TABLES:
        run.warehouse.revised(spec).compact()
    CustomerHistory(run.warehouse).compact()
    run.warehouse.insert_only(layout.SESSION_FACTS).index.compact()
    return 0


def _cmd_stream(run: Run, options: argparse.Namespace) -> int:
    STREAMS[options.job](run, options.inbox).start(options.every).awaitTermination()
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    data_dir = (
        WithWarehouse(options.raw, options.warehouse)
        if options.warehouse
        else options.raw
    )
    result_df = all_queries()[options.name](spark, data_dir)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=False)
    return 0
