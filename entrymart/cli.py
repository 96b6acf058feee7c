"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from entrymart import schemas
from entrymart.maintenance.airports import AirportTable
from entrymart.maintenance.code_lists import apply_revision, diff_code_lists
from entrymart.maintenance.compaction import compact
from entrymart.maintenance.current_fact import CurrentFact
from entrymart.maintenance.reload import reload_late_partitions, reload_month
from entrymart.quality.gate import QualityError, enforce_quality
from entrymart.quality.quarantine import (
    REJECTS_TABLE,
    quarantine_lines,
    quarantine_records,
)
from entrymart.queries import named_queries
from entrymart.reports import REPORTS, run_report
from entrymart.session import create_session
from entrymart.settings import Settings
from entrymart.sources.inputs import DeliveredInputs, read_code_list
from entrymart.sources.records import resolve_record_source
from entrymart.sources.text_lines import read_text_lines
from entrymart.storage.keyed import ROWS_PER_BUCKET, Buckets
from entrymart.storage.partitioned import FactTable
from entrymart.streaming import live_tables
from entrymart.streaming.fact_ingest import FactIngest
from entrymart.streaming.run import StreamRun, read_parquet_stream, read_text_stream
from entrymart.warehouse.build import build_star_schema
from entrymart.warehouse.conform import ConformedStar
from entrymart.warehouse.daily import run_day
from entrymart.warehouse.lease import RunInProgress
from entrymart.warehouse.refresh import load_all, publish
from entrymart.warehouse.store import StarStore
from entrymart.warehouse.targets import open_warehouse

_STREAMS = (
    "fact",
    "port-arrivals",
    "destination-windows",
    "open-stays",
    "rejects",
    "cities",
)


class Commands:
    """The subcommands. The first line of each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args

    @cached_property
    def settings(self) -> Settings:
        return Settings.from_file(self.args.settings)

    @cached_property
    def inputs(self) -> DeliveredInputs:
        return DeliveredInputs(self.spark, self.settings.inputs)

    @cached_property
    def store(self) -> StarStore:
        return StarStore(self.spark, self.settings.star)

    def build(self) -> None:
        """Build, check and store the star schema."""
        build_star_schema(self.spark, self.settings.inputs, self.settings.star)

    def refresh(self) -> None:
        """Publish the stored star schema and reload all warehouse tables."""
        load_all(
            publish(self.store, self.settings.published),
            open_warehouse(self.spark, self.settings.warehouse),
        )

    def daily(self) -> None:
        """Do what a day's run still lacks of build, publishing and loads."""
        run_day(self.spark, self.settings, self.args.day, self.args.max_steps)

    def check(self) -> None:
        """Fail unless the stored star schema passes the quality checks."""
        enforce_quality(self.store.tables())

    def conform(self) -> None:
        """Store a copy of the star schema that fits the warehouse's documented types, text width and keys."""
        ConformedStar(self.spark, self.args.target).write(self.store)

    def quarantine_records(self) -> None:
        """Store the records that the fact drops, beside the star schema."""
        quarantine_records(
            self.inputs.records, self.store.dims(), self.store.path(REJECTS_TABLE)
        )

    def quarantine_lines(self) -> None:
        """Store the malformed lines of delivered city and airport files, beside the star schema."""
        lines = [
            read_text_lines(self.spark, path)
            for path in (self.args.cities, self.args.airports)
        ]
        separators = (
            self.settings.inputs.city_separator,
            self.settings.inputs.airport_separator,
        )
        quarantine_lines(*lines, self.store.path("faulty_lines"), *separators)

    def reload_month(self) -> None:
        """Replace one month of the stored fact from the raw records."""
        reload_month(
            self.store.fact,
            self.inputs.records,
            self.store.dims(),
            self.args.year,
            self.args.month,
        )

    def reload_late(self) -> None:
        """Replace the partitions of the stored fact that have records filed since a day, and show them."""
        self._deliver(
            reload_late_partitions(
                self.store.fact, self.inputs.records, self.store.dims(), self.args.since
            )
        )

    def compact(self) -> None:
        """Merge the small files of the stored fact."""
        compact(self.store.fact, self.args.target_mb << 20)

    def diff_codes(self) -> None:
        """Show what a new edition of the code list changes."""
        self._deliver(
            diff_code_lists(
                self.inputs.label_lines, read_code_list(self.spark, self.args.code_list)
            )
        )

    def revise_codes(self) -> None:
        """Bring the stored tables up to a new edition of the code list, and show the records that moved."""
        revised = read_code_list(self.spark, self.args.code_list)
        self._deliver(
            apply_revision(self.store, self.inputs.records, revised, self.inputs.cities)
        )

    def merge_filings(self) -> None:
        """Merge a batch of records in Parquet into the table of each visit's latest version."""
        filings = resolve_record_source(self.spark, self.args.filings).records
        table = CurrentFact(
            self.spark, self.args.table, Buckets(self.args.buckets, ROWS_PER_BUCKET)
        )
        table.merge(filings, self.store.dims())

    def merge_airports(self) -> None:
        """Merge delivered airport files into a table that starts as the stored airport dimension."""
        table = AirportTable(self.spark, self.args.table, Buckets(self.args.buckets))
        if table.is_empty():
            table.overwrite(self.store.read("dim_airport"))
        table.merge(
            read_text_lines(self.spark, self.args.files),
            self.settings.inputs.airport_separator,
        )

    def stream(self) -> None:
        """Keep a table current from a landing folder of records in Parquet, or of city files."""
        spark, args = self.spark, self.args
        is_text = args.job == "cities"
        rows = (
            read_text_stream(spark, args.landing)
            if is_text
            else read_parquet_stream(spark, args.landing, schemas.RECORDS)
        )
        self._stream_job().start(
            rows, StreamRun(spark, args.checkpoint, args.interval)
        ).awaitTermination()

    def report(self) -> None:
        """Run a report on the stored star schema."""
        self._deliver(
            run_report(
                self.args.name, self.store, self.inputs, self.args.day, self.args.where
            )
        )

    def sql(self) -> None:
        """Run a SQL query on the stored star schema."""
        self.store.register_views()
        self._deliver(self.spark.sql(self.args.query))

    def query(self) -> None:
        """Run any job from start to end on a folder of input tables; needs no settings."""
        self._deliver(named_queries()[self.args.name](self.spark, self.args.folder))

    def _stream_job(self) -> FactIngest | live_tables.LiveTable:
        spark = self.spark
        path = self.args.table
        buckets = Buckets(self.args.buckets)
        match self.args.job:
            case "fact":
                return FactIngest(FactTable(spark, path), self.store.dims())
            case "port-arrivals":
                return live_tables.PortDailyArrivals(spark, path, buckets)
            case "destination-windows":
                return live_tables.DestinationWindows(
                    spark, path, self.store.dims(), buckets
                )
            case "open-stays":
                return live_tables.OpenStays(
                    spark, path, Buckets(buckets.count, ROWS_PER_BUCKET)
                )
            case "rejects":
                return live_tables.RejectMonitor(
                    spark, path, self.store.dims(), buckets
                )
        return live_tables.NewestCityFigures(
            spark, path, buckets, self.settings.inputs.city_separator
        )

    def _deliver(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(self.args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        "entrymart",
        description="Build, maintain and query the immigration star schema.",
    )
    parser.add_argument(
        "--settings",
        default="entrymart.ini",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, *positional: str, delivers: bool = False
    ) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        sub.set_defaults(run=method)
        for name in positional:
            sub.add_argument(name)
        if "table" in positional:
            sub.add_argument(
                "--buckets",
                type=int,
                default=Buckets.count,
                help="the folders of a new table",
            )
        if delivers:
            sub.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            sub.add_argument(
                "--show",
                type=int,
                default=40,
                metavar="ROWS",
                help="how many rows to print otherwise",
            )
        return sub

    day = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "as YYYY-MM-DD (default: today)",
    }
    command(Commands.build)
    command(Commands.refresh)
    daily = command(Commands.daily)
    daily.add_argument("--day", **day)
    daily.add_argument(
        "--max-steps",
        type=int,
        help="stop after this many steps; a later start goes on",
    )
    command(Commands.check)
    command(Commands.conform, "target")
    command(Commands.quarantine_records)
    command(Commands.quarantine_lines, "cities", "airports")
    reload = command(Commands.reload_month)
    reload.add_argument("year", type=int)
    reload.add_argument("month", type=int)
    command(Commands.reload_late, delivers=True).add_argument(
        "since", type=date.fromisoformat, help="as YYYY-MM-DD"
    )
    command(Commands.compact).add_argument("--target-mb", type=int, default=128)
    command(Commands.diff_codes, "code_list", delivers=True)
    command(Commands.revise_codes, "code_list", delivers=True)
    command(Commands.merge_filings, "filings", "table")
    command(Commands.merge_airports, "files", "table")
    stream = command(Commands.stream, "landing", "table", "checkpoint")
    stream.add_argument("--job", choices=_STREAMS, required=True)
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends when it has caught up",
    )
    report = command(Commands.report, delivers=True)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument(
        "--where",
        default="true",
        help="a condition on the fact, such as 'entry_month = 4'",
    )
    report.add_argument("--day", **day)
    command(Commands.sql, "query", delivers=True)
    query = command(Commands.query, delivers=True)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Failures that need no stack trace are printed and give exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("entrymart").setLevel(logging.INFO)
    try:
        args.run(Commands(create_session(args.master), args))
    except (
        AnalysisException,
        FileNotFoundError,
        QualityError,
        RunInProgress,
        ValueError,
    ) as error:
        print(f"entrymart: {error}", file=sys.stderr)
        return 1
    return 0
