"""Command-line entry point for a shell, a scheduler or spark-submit. Failed jobs exit with status 1."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.etl.daily_run import Feeds, run_daily
from marketloom.etl.features import DESK_KEYS
from marketloom.etl.load import load_staged_files, load_staging_tables
from marketloom.etl.refresh import append_new_features
from marketloom.etl.restate import restate
from marketloom.etl.staged import read_staged_lines, validate_lines
from marketloom.etl.transform import read_staging_tables, transform_to_csv
from marketloom.etl.watchlist import build_core_watchlist
from marketloom.plans.catalog import JOBS, settable_parameters, parse_job_arguments
from marketloom.plans.collection import collect_panel
from marketloom.session import build_session
from marketloom.sources.csv_files import PanelFiles
from marketloom.sources.folder import read_input, save_table
from marketloom.sources.jdbc import Database
from marketloom.streaming import feed_health, price_load, quotes
from marketloom.streaming.runner import (
    PERIODS,
    Sink,
    quote_feed_stream,
    staged_price_stream,
)
from marketloom.warehouse import brief, questions, routines
from marketloom.warehouse.compaction import compact_warehouse
from marketloom.warehouse.database import export_tables, import_tables
from marketloom.warehouse.sql import WarehouseSqlEngine
from marketloom.warehouse.storage import Warehouse, inventory
from marketloom.warehouse.tables import WarehouseTables

log = logging.getLogger("marketloom")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

QUOTE_STREAMS = {
    "closes": (quotes.upsert_closes, []),
    "latest_figures": (quotes.track_latest_figures, []),
    "feed_health": (feed_health.monitor_feed, []),
    "fund_ratios": (quotes.track_fund_ratios, ["watchlist"]),
    "event_returns": (quotes.track_event_returns, ["market_events"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master), args)
        if result is not None:
            (save_table(result, args.save, "result") if args.save else result).show(
                args.show, truncate=60
            )
    except (ValueError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The job failed.")
        return 1
    return 0


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, transform and load one day's run."""
    feeds = Feeds.from_folder(spark, args.data, args.core_only)
    run_daily(feeds, Warehouse(spark, args.warehouse), args.as_of, args.resume)


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the warehouse with the full feeds, including late and revised values, and list the changes."""
    feeds = Feeds.from_folder(spark, args.data, args.core_only)
    return restate(feeds, Warehouse(spark, args.warehouse), args.as_of)


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Align the core series of both feeds into a raw panel file."""
    return collect_panel(spark, args.data, args.as_of, args.out)


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform raw panel files into the four staging tables."""
    panels = _read_landed_panels(spark, args.landing, args.by_desk)
    return transform_to_csv(panels, args.out, DESK_KEYS if args.by_desk else ())


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four staging tables of one panel."""
    staging_tables = read_staging_tables(spark, args.landing)
    load_staging_tables(
        Warehouse(spark, args.warehouse), build_core_watchlist(spark), staging_tables
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append features for the new dates in each desk's panel files."""
    return append_new_features(
        _read_validated_rows(PanelFiles(spark, args.landing)), args.out
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split staged price files into valid and quarantined lines."""
    return (
        validate_lines(read_staged_lines(spark, args.landing), args.out)
        .groupBy("status")
        .count()
    )


def _load_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load staged price files, the watchlist and the house panel."""
    watchlist = read_input(spark, args.data, "watchlist")
    raw_panel = read_input(spark, args.data, "house_panel")
    load_staged_files(
        Warehouse(spark, args.warehouse), watchlist, args.landing, raw_panel
    )


def _events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse's market events with the manually maintained list."""
    with Warehouse(spark, args.warehouse).changing() as draft:
        row_count = draft.replace(
            "market_events", read_input(spark, args.data, "market_events")
        )
    log.info("market_events: %d rows", row_count)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact all price loads into one, dropping superseded rows."""
    log.info(
        "daily_prices: %d rows kept",
        compact_warehouse(Warehouse(spark, args.warehouse)),
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the warehouse's new rows to a relational database."""
    export_tables(Warehouse(spark, args.warehouse), _load_database_config(args))


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Populate a new warehouse from a relational database."""
    import_tables(_load_database_config(args), Warehouse(spark, args.warehouse))
    return _inventory(spark, args)


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the warehouse's tables with their sizes and date ranges."""
    return inventory(Warehouse(spark, args.warehouse).current())


def _brief(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the morning brief and its messages."""
    brief_df = brief.save_brief(_get_warehouse_tables(spark, args), args.out)
    brief.save_messages(brief_df, args.as_of, args.out)
    return brief_df


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and run a query over the tables and views, or a CALL of a routine."""
    return WarehouseSqlEngine(_get_warehouse_tables(spark, args), args.gold_only).run(
        args.text, dict(args.set)
    )


def _call(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Call a routine by name."""
    return routines.call_routine(
        _get_warehouse_tables(spark, args), args.routine, *args.arguments
    )


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a natural-language question."""
    return questions.answer(
        WarehouseSqlEngine(_get_warehouse_tables(spark, args)), args.question
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined job over a folder of landed tables."""
    common_args = {"as_of": str(args.as_of), "out_dir": args.out}
    raw_args = {
        name: value
        for name, value in common_args.items()
        if name in settable_parameters(args.name)
    } | dict(args.set)
    return JOBS[args.name](spark, args.data, **parse_job_arguments(args.name, raw_args))


def _stream_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date as quote feed files land."""
    start_query, lookup_names = QUOTE_STREAMS[args.table]
    lookup_dfs = [read_input(spark, args.data, name) for name in lookup_names]
    sink = Sink(args.out, args.interval, args.period)
    start_query(
        quote_feed_stream(spark, args.landing), *lookup_dfs, sink, args.until
    ).awaitTermination()


def _stream_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load staged price files as they land."""
    lines = staged_price_stream(spark, args.landing)
    price_load.load_landed_prices(
        lines, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _read_landed_panels(spark: SparkSession, landing: str, by_desk: bool) -> DataFrame:
    """Read the panels, dropping columns absent from the files so a missing column is not mistaken for an all-null one."""
    files = PanelFiles(spark, landing)
    if not by_desk and (desk_count := files.desk_count()) > 1:
        raise ValueError(
            f"{landing} holds the panels of {desk_count} desks. Pass --by-desk to keep them apart."
        )
    return _read_validated_rows(files).drop(*files.absent_columns())


def _read_validated_rows(files: PanelFiles) -> DataFrame:
    example = F.min(F.struct("text", "file_path"))
    for column, cell_count, (text, path) in (
        files.bad_cells().groupBy("column_name").agg(F.count("*"), example).collect()
    ):
        log.warning(
            "%d unreadable cells of %s count as empty, such as %r in %s",
            cell_count,
            column,
            text,
            path,
        )
    return files.rows()


def _load_database_config(args: argparse.Namespace) -> Database:
    """Load connection details from a file, which keeps the password out of the process list."""
    return Database(**json.loads(Path(args.database).read_text(encoding="utf-8")))


def _get_warehouse_tables(
    spark: SparkSession, args: argparse.Namespace
) -> WarehouseTables:
    if args.warehouse:
        tables = Warehouse(spark, args.warehouse).tables(args.as_of)
    else:
        tables = WarehouseTables.from_folder(spark, args.data, args.as_of)
    return tables.anchored_on(args.symbol) if args.symbol else tables


def _build_parser() -> argparse.ArgumentParser:
    path_help = {
        "--data": "folder of landed Parquet tables",
        "--warehouse": "folder of the stored warehouse",
        "--landing": "folder in which files arrive",
        "--out": "folder to write to",
        "--database": 'JSON file with the JDBC "url", and "options" such as the user and password',
    }
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Market and macro analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True, help=path_help[option])
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="run date",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the whole result as FOLDER/result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return subparser

    def add_query_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, *required_options)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        for option in ("--data", "--warehouse"):
            source_group.add_argument(option, help=path_help[option])
        subparser.add_argument("--symbol", help="report on this asset, not on all")
        return subparser

    etl_parser = add_command("etl", _etl, "--data", "--warehouse")
    etl_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the tables that a stopped run had staged",
    )
    for run_parser in (
        etl_parser,
        add_command("restate", _restate, "--data", "--warehouse"),
    ):
        run_parser.add_argument(
            "--core-only",
            action="store_true",
            help="load the core instruments, without a watchlist",
        )
    add_command("collect", _collect, "--data", "--out")
    transform_parser = add_command("transform", _transform, "--landing", "--out")
    transform_parser.add_argument(
        "--by-desk",
        action="store_true",
        help="the files are many desks' panels, not one panel",
    )
    add_command("load", _load, "--landing", "--warehouse")
    add_command("refresh", _refresh, "--landing", "--out")
    add_command("validate", _validate, "--landing", "--out")
    add_command("load-prices", _load_prices, "--data", "--landing", "--warehouse")
    add_command("events", _events, "--data", "--warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("export", _export, "--warehouse", "--database")
    add_command("import", _import, "--database", "--warehouse")
    add_command("inventory", _inventory, "--warehouse")
    add_query_command("brief", _brief, "--out")
    add_query_command("ask", _ask).add_argument("question")

    sql_parser = add_query_command("sql", _sql)
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )
    sql_parser.add_argument(
        "--gold-only",
        action="store_true",
        help="views of gold alone, with columns such as gold_price",
    )

    call_parser = add_query_command("call", _call)
    call_parser.add_argument("routine", help=", ".join(routines.ROUTINES))
    call_parser.add_argument("arguments", nargs="*")

    job_parser = add_command("job", _job, "--data")
    job_parser.add_argument(
        "name", choices=sorted(JOBS), metavar="name", help=", ".join(sorted(JOBS))
    )
    job_parser.add_argument("--out", default="", help=path_help["--out"])
    job_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set a parameter",
    )

    quotes_parser = add_command(
        "stream-quotes", _stream_quotes, "--data", "--landing", "--out"
    )
    quotes_parser.add_argument("table", choices=QUOTE_STREAMS)
    quotes_parser.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="how feed_health divides its state",
    )
    quotes_parser.add_argument(
        "--until",
        type=date.fromisoformat,
        default=date.max,
        help="ignore bars from this day on",
    )
    for stream_parser in (
        quotes_parser,
        add_command("stream-prices", _stream_prices, "--landing", "--warehouse"),
    ):
        stream_parser.add_argument(
            "--interval",
            help='keep running, with a batch every so often, such as "1 minute"',
        )
    return parser
