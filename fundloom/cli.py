"""Clean, load and analyse mutual-fund data with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics.market import MarketData
from fundloom.functions.expressions import identifier
from fundloom.plans import get_named_queries
from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.quality.cleaning import clean_folder
from fundloom.quality.profile import profile_folder
from fundloom.quality.quick_clean import quick_clean_folder
from fundloom.quality.screening import validate_and_stage_csv
from fundloom.session import build_session
from fundloom.sources import files, folders, nav_feed
from fundloom.sources.csv_files import CSV_OPTIONS
from fundloom.sources.datasets import DATASETS, INVESTOR_TRANSACTIONS, NAV_FEED_SCHEMA
from fundloom.streaming import flows, prices
from fundloom.streaming.upsert import read_landing_stream
from fundloom.warehouse import star_schema
from fundloom.warehouse.catalog import Catalog
from fundloom.warehouse.core_tables import rebuild_core_tables
from fundloom.warehouse.dashboard import refresh_dashboard
from fundloom.warehouse.feed_merge import merge_feed
from fundloom.warehouse.intake import take_in
from fundloom.warehouse.loading import load_folder
from fundloom.warehouse.periods import period_report
from fundloom.warehouse.report_library import run_reports
from fundloom.warehouse.scheme_changes import read_requests
from fundloom.warehouse.statements import account_statements, price_trends
from fundloom.warehouse.stored_changes import apply_changes
from fundloom.warehouse.tables import WRITE_MODES, Warehouse
from fundloom.warehouse.upkeep import recluster

STREAMS = {
    "prices": (prices.ingest_prices, NAV_FEED_SCHEMA),
    "board": (prices.track_latest_prices, NAV_FEED_SCHEMA),
    "flows": (flows.track_daily_flows, INVESTOR_TRANSACTIONS.raw_schema),
}


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the shape, types, missing values and sample rows of every CSV dataset in a folder."""
    return profile_folder(spark, args.raw_dir, args.report_dir)


def _validate_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage each valid CSV file in a folder in full, and reject malformed files with a reason."""
    return validate_and_stage_csv(spark, args.raw_dir, args.out_dir)


def _quick_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse dates and drop duplicate rows in every CSV dataset in a folder."""
    return quick_clean_folder(spark, args.raw_dir, args.out_dir)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the cleaning rules to the source datasets, and write the audit log and quality report."""
    cleaners = get_standard_cleaners(args.run_date)
    return clean_folder(
        spark, args.raw_dir, args.out_dir, args.report_dir, cleaners, args.format
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load cleaned datasets into the warehouse and quarantine rejected rows."""
    return load_folder(
        spark, args.cleaned_dir, args.warehouse, args.batch, args.mode, args.strict
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the scheme, price and performance tables from raw data."""
    market = MarketData(spark, args.raw_dir)
    return rebuild_core_tables(
        market.funds, market.prices, market.performance, args.warehouse
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean raw transactions and append them as one batch, skipping load validation."""
    table = Warehouse(spark, args.warehouse).table(INVESTOR_TRANSACTIONS.name)
    table.write(MarketData(spark, args.raw_dir).transactions, args.batch, args.mode)
    return table.read().groupBy("batch_no").count().orderBy("batch_no")


def _apply_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply new scheme delete and recode requests to the warehouse."""
    outcomes_df = apply_changes(
        Warehouse(spark, args.warehouse), read_requests(spark, args.requests)
    )
    return outcomes_df.groupBy("delete_outcome", "recode_status").count()


def _report_period(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each scheme's prices and transactions for a date range, scanning only the years it covers."""
    return period_report(
        Warehouse(spark, args.warehouse), args.first_day, args.last_day
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally clean and load new CSV files from a folder, and report the status of every file."""
    return take_in(Warehouse(spark, args.warehouse), args.raw_dir).orderBy(
        "batch_no", "file_name", ascending=[0, 1]
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the warehouse tables so that applied changes are visible to plain Parquet readers."""
    for name in DATASETS:
        Warehouse(spark, args.warehouse).table(name).compact()


def _recluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge files across batches to keep lookups by scheme or investor efficient."""
    return recluster(Warehouse(spark, args.warehouse))


def _statements(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate account statements for the given investors from the warehouse."""
    statements_df = account_statements(Warehouse(spark, args.warehouse), args.investors)
    return statements_df.orderBy("investor_id", "amfi_code", "transaction_date")


def _trends(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the price series of the given schemes from the warehouse."""
    return price_trends(
        Warehouse(spark, args.warehouse), args.codes, args.first_day, args.last_day
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the warehouse as catalog tables, bucketed by scheme."""
    Catalog(spark, args.database, args.out_dir).publish(
        Warehouse(spark, args.warehouse), buckets=args.buckets
    )
    return spark.sql(f"SHOW TABLES IN {identifier(args.database)}")


def _star(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the warehouse as a star schema, writing only new batches."""
    star = star_schema.StarSchema(spark, args.out_dir)
    star.follow(Warehouse(spark, args.warehouse))
    return star_schema.star_schema_totals(star.read())


def _star_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw datasets in a folder into a star schema as one numbered batch."""
    paths = files.discover_datasets(spark, args.raw_dir)
    raw = {
        name: files.read_raw(spark, paths[name], DATASETS[name])
        for name in star_schema.SOURCES
        if name in paths
    }
    star = star_schema.StarSchema(spark, args.star_dir)
    star.apply(args.number, star_schema.prepare_sources(raw))
    return star_schema.star_schema_totals(star.read())


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL report script against the warehouse, defaulting to the thirty standard reports."""
    script = folders.read_text(spark, args.sql) if args.sql else None
    return run_reports(Warehouse(spark, args.warehouse), args.out_dir, script)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline from raw data to dashboard metrics."""
    return refresh_dashboard(spark, args.raw_dir, args.out_dir, args.run_id)


def _land_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert NAV feed responses into one CSV output per scheme."""
    return nav_feed.land_responses(
        nav_feed.read_responses(spark, args.responses), args.out_dir
    )


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert NAV feed prices that are not yet in the warehouse."""
    merged_df = merge_feed(
        Warehouse(spark, args.warehouse), nav_feed.read_responses(spark, args.responses)
    )
    return merged_df.groupBy("origin").count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from the Parquet files in a landing folder."""
    start_stream, schema = STREAMS[args.kind]
    stream_df = read_landing_stream(
        spark, args.landing_dir, schema, args.files_per_batch
    )
    start_stream(stream_df, args.table, args.checkpoint, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a named query over a folder of raw tables."""
    query = get_named_queries()[args.name]
    result_df = query(spark, args.raw_dir, **_query_options(query, args))
    if not args.save:
        return result_df
    if args.save.endswith(".csv"):
        result_df.write.options(**CSV_OPTIONS).csv(args.save)
    else:
        result_df.write.parquet(args.save)
    return None


def _query_options(query: Callable, args: argparse.Namespace) -> dict:
    parameters = inspect.signature(query).parameters
    options = {}
    if args.out_dir:
        if "out_dir" not in parameters:
            raise SystemExit(
                f"{args.name} writes no files of its own; use --save to keep its result"
            )
        options["out_dir"] = args.out_dir
    if args.date:
        date_params = [
            name
            for name, parameter in parameters.items()
            if parameter.annotation is date
        ]
        if not date_params:
            raise SystemExit(f"{args.name} does not depend on a date")
        options[date_params[0]] = args.date
    return options


def _list_queries() -> None:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fundloom", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, /, *paths: str, **choice_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument, choices in choice_args.items():
            subparser.add_argument(
                argument, choices=choices, metavar=argument, help="one of: %(choices)s"
            )
        for path in paths:
            subparser.add_argument(path)
        return subparser

    add_command("profile", _profile, "raw_dir", "report_dir")
    add_command("screen", _validate_csv, "raw_dir", "out_dir")
    add_command("quick-clean", _quick_clean, "raw_dir", "out_dir")
    clean = add_command("clean", _clean, "raw_dir", "out_dir", "report_dir")
    clean.add_argument(
        "--format",
        choices=files.FORMATS,
        default="parquet",
        help="of the cleaned files",
    )
    clean.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="later dates are reported; default today",
    )

    load = add_command("load", _load, "cleaned_dir", "warehouse")
    load.add_argument("--strict", action="store_true", help="fail on a refused row")
    append = add_command("append", _append, "raw_dir", "warehouse")
    for writer in (load, append):
        writer.add_argument(
            "--batch",
            type=int,
            default=1,
            help="number of this delivery; a repeat adds nothing",
        )
        writer.add_argument(
            "--mode",
            choices=WRITE_MODES,
            default="append",
            help="what to do with existing tables",
        )

    add_command("intake", _ingest, "raw_dir", "warehouse")
    add_command("rebuild", _rebuild, "raw_dir", "warehouse")
    add_command("apply-changes", _apply_changes, "requests", "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("recluster", _recluster, "warehouse")
    period = add_command("period", _report_period, "warehouse")
    for date_arg in ("first_day", "last_day"):
        period.add_argument(date_arg, type=date.fromisoformat)
    add_command("statements", _statements, "warehouse").add_argument(
        "investors", nargs="+"
    )
    trends = add_command("trends", _trends, "warehouse")
    trends.add_argument("codes", nargs="+", type=int)
    for date_arg, default in {"--first-day": date.min, "--last-day": date.max}.items():
        trends.add_argument(date_arg, type=date.fromisoformat, default=default)
    catalog = add_command("catalog", _catalog, "warehouse", "out_dir")
    catalog.add_argument("--database", default="fundloom")
    catalog.add_argument(
        "--buckets", type=int, help="default: the partitions of a shuffle"
    )
    add_command("star", _star, "warehouse", "out_dir")
    add_command("star-delivery", _star_delivery, "raw_dir", "star_dir").add_argument(
        "number", type=int
    )
    add_command("reports", _reports, "warehouse", "out_dir").add_argument(
        "--sql", help="a script of your own"
    )
    dashboard = add_command("dashboard", _dashboard, "raw_dir", "out_dir")
    dashboard.add_argument(
        "--run-id", help="give the id of a stopped run again to resume it"
    )
    add_command("land-feed", _land_feed, "responses", "out_dir")
    add_command("merge-feed", _merge_feed, "responses", "warehouse")

    stream = add_command(
        "stream", _stream, "landing_dir", "table", "checkpoint", kind=list(STREAMS)
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; default: until done",
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _query, "raw_dir", name=sorted(get_named_queries()))
    query.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the valuation, run or cut-off date, if it has one",
    )
    query.add_argument("--out-dir", help="keep the files that the query writes here")
    query.add_argument(
        "--save",
        help="write the result to this new path, as CSV if it ends in .csv, else Parquet",
    )
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(args.rows, truncate=60)
