"""Command-line interface with one subcommand per job. Exits with status 1 if a check fails or an input is missing."""

import argparse
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from taplake.functions.dates import parse_run_date
from taplake.jobs import checks, daily
from taplake.jobs.extract import MAX_ATTEMPTS, Extractor
from taplake.jobs.load import load_days
from taplake.jobs.transform import transform_days
from taplake.lake import Lake
from taplake.operators.pages import CorruptFileMode
from taplake.operators.paging import MAX_PAGES
from taplake.plans import discover_queries
from taplake.runtime import create_session, create_small_df
from taplake.schema import DATE, EXTRACT_REQUEST, LONG, columns
from taplake.sources import files
from taplake.sources.api import HttpApi
from taplake.sources.gold import MissingTableError
from taplake.streaming.service import QueueService

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="taplake", description="Daily snapshots of a brewery directory."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(
        name: str, summary: str, requires_dates: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--lake", required=True, help="the folder that holds all layers"
        )
        subparser.add_argument(
            "--database", default=Lake.database, help="the database of the gold table"
        )
        if requires_dates:
            subparser.add_argument(
                "dates", nargs="+", type=parse_run_date, metavar="YYYY-MM-DD"
            )
        return subparser

    add_job_parser("init", "declare the gold table and its views", requires_dates=False)
    extract_parser = add_job_parser("extract", "pull feeds from the API into bronze")
    serve_parser = add_job_parser(
        "serve",
        "carry out the request queue, from the API all the way to gold",
        requires_dates=False,
    )
    for subparser in (extract_parser, serve_parser):
        subparser.add_argument(
            "--meta-url", required=True, help="may use {feed_id} and {source_date}"
        )
        subparser.add_argument(
            "--page-url",
            required=True,
            help="may also use {page_number} and {per_page}",
        )
        subparser.add_argument("--connections", type=int, default=HttpApi.connections)
        subparser.add_argument(
            "--max-pages",
            type=int,
            default=MAX_PAGES,
            help="a feed that announces more fails",
        )
    serve_parser.add_argument(
        "--queue",
        required=True,
        help="the folder in which requests arrive as Parquet files",
    )
    serve_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when done",
    )
    extract_parser.add_argument("--feeds", nargs="+", type=int, default=[1])
    extract_parser.add_argument(
        "--attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="how often a page or a total is tried",
    )
    extract_parser.add_argument(
        "--page", type=int, help="fetch only this page of the current runs again"
    )
    add_job_parser("load", "bronze to silver").add_argument(
        "--broken-files", choices=get_args(CorruptFileMode), default="keep"
    )
    add_job_parser("transform", "silver to gold")
    run_parser = add_job_parser("run", "load, then transform")
    migrate_parser = add_job_parser(
        "migrate",
        "adopt new fields of the API, and run the given days again to recover their values",
    )
    migrate_parser.add_argument(
        "--add", required=True, help="such as 'verified boolean, tags array<string>'"
    )
    for subparser in (run_parser, migrate_parser):
        subparser.add_argument(
            "--gated", action="store_true", help="only runs that are complete"
        )
    add_job_parser("delete", "withdraw days from gold")
    add_job_parser(
        "accept", "fail unless each day has rows and a quality score of at least 0.9"
    )
    add_job_parser("validate", "profile each day; fail if one has no rows")

    subparsers.add_parser("queries", help="list the named queries and what they return")
    query_parser = subparsers.add_parser(
        "query", help="run a named query on a dataset folder"
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the dataset's tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _api(args: argparse.Namespace) -> HttpApi:
    return HttpApi(args.meta_url, args.page_url, args.connections)


def _run_service(lake: Lake, args: argparse.Namespace) -> None:
    service = QueueService(lake, _api(args), args.max_pages)
    reader = lake.spark.readStream.schema(EXTRACT_REQUEST).option(
        "maxFileAge", files.MAX_FILE_AGE
    )
    if args.every:
        service.start(reader.parquet(args.queue), args.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        extractor = service.drain(reader.parquet(args.queue)).extractor
        for report_df in (
            extractor.rejected(),
            extractor.failed_requests(),
            extractor.run_summary(),
        ):
            _show(report_df)


def _run_extract(lake: Lake, args: argparse.Namespace) -> bool:
    extractor = Extractor(lake, _api(args), args.max_pages)
    feed_day_pairs = [(feed_id, day) for feed_id in args.feeds for day in args.dates]
    feed_days_df = create_small_df(
        lake.spark, feed_day_pairs, columns(feed_id=LONG, source_date=DATE)
    )
    unsettled_rows = []
    if args.page is None:
        outcomes_df = extractor.extract_until_settled(feed_days_df, args.attempts)
        unsettled_rows = outcomes_df.filter("outcome <> 'settled'").collect()
    else:
        extractor.extract_pages(
            feed_days_df.selectExpr("*", f"{args.page} AS page_number")
        )
    ready_df = daily.ready_runs(lake, args.dates).withColumnRenamed(
        "job_date", "source_date"
    )
    incomplete_rows = feed_days_df.join(
        ready_df, feed_days_df.columns, "left_anti"
    ).collect()
    for feed_id, day, outcome, *_ in unsettled_rows:
        print(f"feed {feed_id} did not settle for {day}: {outcome}")
    for feed_id, day in incomplete_rows:
        print(f"feed {feed_id} is not complete for {day}")
    return not incomplete_rows and not unsettled_rows


def _run_job(lake: Lake, args: argparse.Namespace) -> bool:
    spark, gold_table = lake.spark, lake.gold.name
    match args.command:
        case "init":
            lake.declare().gold.create_views()
        case "extract":
            return _run_extract(lake, args)
        case "serve":
            _run_service(lake, args)
        case "load":
            options = {"broken_files": args.broken_files, "added": lake.added_fields()}
            load_days(spark, args.dates, lake.bronze.root, lake.silver.root, **options)
        case "transform":
            transform_days(spark, args.dates, lake.silver.root, gold_table)
        case "run" | "migrate":
            if args.command == "migrate":
                lake.gold.add_fields(args.add)
            (daily.run_ready_days if args.gated else daily.run_days)(lake, args.dates)
        case "delete":
            lake.gold.delete_days(args.dates)
        case "accept":
            reports = [
                checks.run_acceptance_checks(spark, gold_table, day)
                for day in args.dates
            ]
            for report in reports:
                print("passed" if report.passed else "FAILED", report)
            return all(report.passed for report in reports)
        case "validate":
            validations = [
                checks.validate_day(spark, gold_table, day) for day in args.dates
            ]
            for validation in validations:
                _show(validation.report)
            return all(validation.passed for validation in validations)
    return True


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:<30}{query.__doc__.splitlines()[0]}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("taplake").setLevel(logging.INFO)
    spark = spark or create_session(f"taplake {args.command}")
    if args.command != "query":
        try:
            return (
                0
                if _run_job(Lake(spark, args.lake, args.database).attach(), args)
                else 1
            )
        except (FileNotFoundError, MissingTableError) as error:
            log.error("%s", error)
            return 1
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)
    return 0
