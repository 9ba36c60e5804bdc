"""The `ordermart` command: one subcommand for each job that a scheduler or an operator starts.

A refused request, or a failed quality gate, script or stream, ends with exit status 1.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ordermart.dates import today
from ordermart.errors import InvalidRequestError, OrderMartError
from ordermart.operators.orders import filter_valid_orders
from ordermart.plans import (
    audit,
    erasure,
    metrics,
    rebuilds,
    recovery,
    repairs,
    scripts,
    staging,
    star,
    upkeep,
    uploads,
)
from ordermart.plans.runs import DEFAULT_JOB, RunRequest, WarehouseRun
from ordermart.quality.gate import enforce_gate
from ordermart.registry import QUERIES, STREAMS, TRAININGS
from ordermart.reports.dashboard import dashboard, publish_dashboard
from ordermart.schemas import (
    DAILY_SALES_METRICS,
    ERASURE_REQUESTS,
    FACT_ORDERS,
    ORDER_UPLOADS,
)
from ordermart.session import build_session
from ordermart.sources.lake import Lake, check_schema
from ordermart.sources.snapshot import SplitSnapshot
from ordermart.sources.table import new_load_id, read_parquet
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.feed import Feed

log = logging.getLogger(__name__)


class Commands:
    """The subcommands. Each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.lake = Lake(spark, args.lake or args.root)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.open(self.spark, self.args.root)

    def init(self) -> None:
        """Create the warehouse's missing tables."""
        Warehouse.create(self.spark, self.args.root, self.args.drop)

    def upload(self) -> None:
        """Make a Parquet file of orders the content of one lake day."""
        uploads.upload_file(self.lake, self.args.file, self.args.date)

    def run(self) -> None:
        """Load, transform, check, publish the metrics and log the run. Two dates backfill."""
        self._execute(
            WarehouseRun(self.lake, self.warehouse, self._request(self.args.job))
        )

    def load(self) -> None:
        """Append new lake days to staging. Two dates replace staging by that range instead."""
        request = self._request()
        if request.backfill_from:
            staging.load_backfill(
                self.lake, self.warehouse, request.days, self._load_id()
            )
        else:
            staging.load_incremental(self.lake, self.warehouse, self._load_id())

    def transform(self) -> None:
        """Move staging into the dimensions and the fact."""
        star.transform_staging(self.warehouse, self._load_id())

    def check(self) -> None:
        """Run the quality gate on the fact, for today or a given day."""
        enforce_gate(self.warehouse.read(FACT_ORDERS), self.args.date)

    def metrics(self) -> None:
        """Recompute the daily sales metrics from the fact."""
        metrics.refresh_metrics(self.warehouse, self.warehouse.read(FACT_ORDERS))

    def dashboard(self) -> None:
        """Store the dashboard's datasets and show its headline figures."""
        data = dashboard(
            self.warehouse.read(DAILY_SALES_METRICS), self.warehouse.read(FACT_ORDERS)
        )
        publish_dashboard(self.warehouse, data).headline.show(truncate=False)

    def cleanse(self) -> None:
        """Fill an empty warehouse from the whole lake, quarantining what would fail the gate."""
        self._execute(rebuilds.CleansedRun(self.lake, self.warehouse))

    def rebuild(self) -> None:
        """Replace the star schema by what loading the lake day by day would have produced."""
        rebuilds.rebuild_history(self.warehouse, self.lake.read())

    def repair(self) -> None:
        """Restore the star schema's keys: one row per order, customer, product and date."""
        repairs.repair_star(self.warehouse, self._load_id())

    def recover(self) -> None:
        """Repair, check for today or a given day, publish the metrics and log the run."""
        self._execute(recovery.RecoveryRun(self.warehouse, self.args.date or today()))

    def erase(self) -> None:
        """Forget the customers in Parquet with erasure requests, in the lake and the warehouse."""
        check_schema(self.spark, [self.args.file], ERASURE_REQUESTS.types)
        requests = read_parquet(self.spark, ERASURE_REQUESTS, self.args.file)
        erasure.erase_customers(self.lake, self.warehouse, requests)
        log.warning(
            "the erasure is complete once the folders that `obsolete` lists are removed"
        )

    def correct(self) -> None:
        """Merge Parquet with uploaded orders into the fact, updating those that it knows."""
        check_schema(self.spark, [self.args.file], ORDER_UPLOADS.types)
        corrections = read_parquet(self.spark, ORDER_UPLOADS, self.args.file)
        load_id = self._load_id()
        star.append_dimensions(
            self.warehouse, filter_valid_orders(corrections), load_id
        )
        outcomes = repairs.merge_corrections(self.warehouse, corrections, load_id)
        outcomes.groupBy("outcome").count().show()

    def prune(self) -> None:
        """Drop the staged rows that have nothing left to add, keeping the watermark."""
        upkeep.prune_staging(self.warehouse)

    def compact(self) -> None:
        """Rewrite the fact's days that have been split into small files."""
        days = upkeep.compact_fact(self.warehouse, self.args.target_mb << 20)
        log.info("compacted %d days", len(days))

    def obsolete(self) -> None:
        """List the superseded folders, which may be removed once no job is reading them."""
        for folder in self.warehouse.obsolete_folders():
            print(folder)

    def stream(self) -> None:
        """Run a stream over the files that have arrived, or with an interval until stopped."""
        args = self.args
        feed = Feed(
            self.lake,
            self.warehouse,
            args.interval,
            args.max_files,
            restart=args.restart,
        )
        STREAMS[args.name].start(feed).awaitTermination()

    def live(self) -> None:
        """Deliver what a stream has stored so far."""
        self._deliver(STREAMS[self.args.name].read(self.warehouse))

    def train(self) -> None:
        """Fit a model to the fact up to a cutoff, and store it with its predictions and quality."""
        fact = self.warehouse.read(FACT_ORDERS)
        self._deliver(
            TRAININGS[self.args.name](self.warehouse, fact, self.args.cutoff or today())
        )

    def sql(self) -> None:
        """Run Spark SQL against the warehouse tables and deliver the last statement's rows."""
        text = self.args.text or self.args.file.read_text(encoding="utf-8")
        self._deliver(scripts.run_sql(self.warehouse, text))

    def query(self) -> None:
        """Run a named report, check, model or trial run. It never changes what is under ROOT."""
        query, args = QUERIES[self.args.name], self.args
        days = self._request().days if args.start or args.end else None
        offered = {
            "run_day": args.date,
            "days": days,
            "cutoff": args.cutoff,
            "count": args.count,
        }
        options = {name: value for name, value in offered.items() if value is not None}
        if unwanted := options.keys() - inspect.signature(query).parameters.keys():
            raise InvalidRequestError(
                f"{args.name} takes no {', '.join(sorted(unwanted))}"
            )
        snapshot = SplitSnapshot(args.root, args.lake) if args.lake else args.root
        self._deliver(query(self.spark, snapshot, **options))

    def _execute(self, run: WarehouseRun) -> None:
        result = run.execute()
        for reason, count in audit.count_rejections(
            self.warehouse, result.run_id
        ).items():
            log.warning("set aside %d rows: %s", count, reason)
        result.raise_if_failed()

    def _load_id(self) -> str:
        load_id = self.args.retry or new_load_id()
        log.info("if this job is interrupted, finish it with --retry %s", load_id)
        return load_id

    def _request(self, job: str = DEFAULT_JOB) -> RunRequest:
        return RunRequest.from_dates(self.args.start, self.args.end, job)

    def _deliver(self, rows: DataFrame | None) -> None:
        if rows is None or not rows.columns:
            return
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(self.args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    parser.add_argument("root", metavar="ROOT", help="the folder of the warehouse")
    parser.add_argument(
        "--lake", help="the folder that holds orders/, if that is not ROOT"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument("--start", type=date.fromisoformat, help="first day, YYYY-MM-DD")
    dates.add_argument("--end", type=date.fromisoformat, help="last day, YYYY-MM-DD")
    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    delivery.add_argument(
        "--show", type=int, default=20, help="otherwise, how many to print"
    )
    day = argparse.ArgumentParser(add_help=False)
    day.add_argument("--date", type=date.fromisoformat, help="the run day, YYYY-MM-DD")
    cutoff = argparse.ArgumentParser(add_help=False)
    cutoff.add_argument(
        "--cutoff", type=date.fromisoformat, help="the last day to learn from"
    )
    retry = argparse.ArgumentParser(add_help=False)
    retry.add_argument(
        "--retry", metavar="LOAD_ID", help="finish an interrupted attempt"
    )

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, text = command.__name__, command.__doc__
        added = subcommands.add_parser(
            name, help=text, description=text, parents=shared
        )
        added.set_defaults(command=command)
        return added

    init = add(Commands.init)
    init.add_argument("--drop", action="store_true", help="start all seven tables anew")
    upload = add(Commands.upload)
    upload.add_argument("file")
    upload.add_argument("--date", type=date.fromisoformat, required=True)
    run = add(Commands.run, dates)
    run.add_argument(
        "--job", default=DEFAULT_JOB, help="the run's name in the audit log"
    )
    add(Commands.load, dates, retry)
    add(Commands.transform, retry)
    add(Commands.check, day)
    add(Commands.metrics)
    add(Commands.dashboard)
    add(Commands.cleanse)
    add(Commands.rebuild)
    add(Commands.repair, retry)
    add(Commands.recover, day)
    add(Commands.erase).add_argument("file")
    add(Commands.correct, retry).add_argument("file")
    add(Commands.prune)
    compact = add(Commands.compact)
    compact.add_argument(
        "--target-mb", type=int, default=upkeep.TARGET_FILE_BYTES >> 20
    )
    add(Commands.obsolete)
    stream = add(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--interval", help="such as '5 minutes'")
    stream.add_argument("--max-files", type=int, help="the most files to a batch")
    stream.add_argument(
        "--restart", action="store_true", help="begin anew from the whole lake"
    )
    add(Commands.live, delivery).add_argument("name", choices=STREAMS)
    add(Commands.train, cutoff, delivery).add_argument("name", choices=TRAININGS)
    source = add(Commands.sql, delivery).add_mutually_exclusive_group(required=True)
    source.add_argument("text", nargs="?")
    source.add_argument("--file", type=Path)
    query = add(Commands.query, day, dates, cutoff, delivery)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--count", type=int, help="the length of a top list or history")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        args.command(Commands(build_session(), args))
    except (OrderMartError, StreamingQueryException) as error:
        log.error("%s", error)
        return 1
    return 0
