"""The command line: ``python -m histmart <command>``.

The session takes its master and settings from the usual Spark configuration. A warehouse's salt is
read from the environment variable HISTMART_SALT, so that it shows in no list of processes.
"""

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from histmart.jobs import privacy
from histmart.jobs.ingest import Ingest, create_crawls
from histmart.jobs.star import rebuild_from_bronze
from histmart.jobs.withdrawal import withdraw_snapshots
from histmart.model import STRING, struct_type
from histmart.queries import discover_queries
from histmart.runtime import create_local_df
from histmart.sources.documents import DECLARED_SCHEMA
from histmart.sources.landing import Landing
from histmart.sources.service import LiveService
from histmart.streaming.bronze import BronzeOptions
from histmart.streaming.etl import FreeRunningLayers, landing_to_star
from histmart.warehouse import Warehouse

SALT_ENV_VAR = "HISTMART_SALT"


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Crawl listings of the live service and land their creatures as one snapshot."""
    listings = create_local_df(
        spark, [(uri,) for uri in args.start_uri], struct_type(start_uri=STRING)
    )
    job = Ingest(
        LiveService(workers=args.workers), Landing(spark, args.landing), args.state
    )
    crawls = create_crawls(listings, args.run_at)
    for folder in job.run(crawls):
        print(f"landed {folder}")
    failed = job.failures.read().groupBy("crawl_id").count()
    outcomes = (
        job.landed_crawls.read()
        .join(crawls, "crawl_id", "left_semi")
        .join(failed, "crawl_id", "left")
    )
    report = outcomes.selectExpr(
        "start_uri",
        "end_reason",
        "visited_pages",
        "zeroifnull(count) as failed_fetches",
    )
    report.show(len(args.start_uri), truncate=False)


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask the live service again for failed pages and creatures, and land them under their crawls' stamps."""
    job = Ingest(
        LiveService(workers=args.workers), Landing(spark, args.landing), args.state
    )
    for folder in job.retry():
        print(f"landed {folder}")
    job.failures.read().groupBy("reason").count().show()


def etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry the files that have landed since the last run through bronze, silver and gold."""
    job = landing_to_star(*_set_up_etl(spark, args))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.run()


def layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stream running for each of the eight tables, until one fails or the process is stopped."""
    with FreeRunningLayers(*_set_up_etl(spark, args), args.every):
        spark.streams.awaitAnyTermination()


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the snapshots of one day back out of all layers, and keep them from being loaded again."""
    withdraw_snapshots(
        Landing(spark, args.landing),
        Warehouse(spark, args.warehouse),
        args.day,
        _build_bronze_options(args),
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive silver and the star from bronze again, after a backfill or a change of rules."""
    rebuild_from_bronze(Warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold each table's commits into one base."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [table for table in warehouse.tables().values() if table.exists()]
    for table in tables:
        table.compact()
    _print_superseded_folders(
        [folder for table in tables for folder in table.superseded()]
        + warehouse.superseded_stars()
    )


def mask_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mask every stored identity."""
    _print_superseded_folders(
        privacy.mask_all_identities(Warehouse(spark, args.warehouse))
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out erasure requests."""
    _print_superseded_folders(
        privacy.process_erasure_requests(
            Warehouse(spark, args.warehouse),
            spark.read.parquet(args.requests),
            _get_salt(),
        )
    )


def receipts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the erasure receipts that are final and pending, and list the folders that they wait for."""
    found = privacy.read_erasure_receipts(Warehouse(spark, args.warehouse))
    found.groupBy("is_pending").count().show()
    _print_superseded_folders(
        sorted(
            folder
            for (folder,) in found.selectExpr("explode(folders)").distinct().collect()
        )
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of recorded tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_salt() -> str:
    return os.environ.get(SALT_ENV_VAR, "")


def _build_bronze_options(args: argparse.Namespace) -> BronzeOptions:
    return BronzeOptions(
        null_blind=args.null_blind, salt=_get_salt(), rescue_nested=args.rescue_nested
    )


def _set_up_etl(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Landing, Warehouse, BronzeOptions]:
    landing = Landing(spark, args.landing)
    if args.new_files_only:
        landing = landing.without_backlog(args.warehouse)
    first_schema = DECLARED_SCHEMA if args.evolve_schema else None
    options = replace(
        _build_bronze_options(args),
        pseudonymise=args.pseudonymise,
        evolve_from=first_schema,
    )
    return landing, Warehouse(spark, args.warehouse), options


def _print_superseded_folders(folders: Sequence[str]) -> None:
    if folders:
        print(
            "These folders of earlier runs still hold the old rows. Delete them once all streams have caught up:"
        )
        print("\n".join(folders))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="histmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, **folders: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, purpose in folders.items():
            command.add_argument(
                f"--{name}", required=True, metavar="PATH", help=purpose
            )
        return command

    landing = {"landing": "the landing folder"}
    warehouse = {"warehouse": "the root folder of the tables"}

    for run in (retry, ingest):
        command = add(
            run,
            **landing,
            state="the folder that keeps landed crawls and failed fetches",
        )
        command.add_argument(
            "--workers",
            type=int,
            default=LiveService.workers,
            help="tasks that fetch side by side",
        )
    command.add_argument("start_uri", nargs="+", help="the first page of a listing")
    command.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the snapshot's time in UTC (default: now)",
    )

    def add_merging(run: Callable) -> argparse.ArgumentParser:
        command = add(run, **landing, **warehouse)
        command.add_argument(
            "--null-blind", action="store_true", help="ignore changes from or to null"
        )
        command.add_argument(
            "--rescue-nested",
            action="store_true",
            help="also rescue values inside lists and structs",
        )
        return command

    for run, interval in ((etl, None), (layers, "1 minute")):
        command = add_merging(run)
        command.add_argument(
            "--every",
            default=interval,
            help="keep running and look this often, as in '1 minute'",
        )
        command.add_argument(
            "--new-files-only",
            action="store_true",
            help="skip files older than the first start",
        )
        command.add_argument(
            "--pseudonymise", action="store_true", help="mask the creatures that arrive"
        )
        command.add_argument(
            "--evolve-schema",
            action="store_true",
            help="from now on, add unknown keys to the schema",
        )
    add_merging(withdraw).add_argument(
        "day", type=date.fromisoformat, help="the date of the snapshots, in UTC"
    )

    for run in (rebuild, compact, mask_all, receipts):
        add(run, **warehouse)
    add(erase, **warehouse, requests="a Parquet table of request_id and id")

    command = add(query, data="the folder of recorded tables")
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    command.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in discover_queries().items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("histmart").getOrCreate(), args)
