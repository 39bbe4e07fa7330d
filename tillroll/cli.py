"""Command-line interface with one subcommand per job. Paths may use any file system Spark supports."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.functions.dates import parse_day
from tillroll.models.factors import SOLVERS, FactorModel, Settings
from tillroll.operators.ranking import DEFAULT_TOP_K
from tillroll.operators.report import render_report
from tillroll.plans import (
    dump_jobs,
    exports,
    imports,
    incremental,
    model_jobs,
    window_jobs,
)
from tillroll.queries import get_all_queries
from tillroll.session import build_session
from tillroll.streaming import clients, counts, ingest, sales, suggestions
from tillroll.streaming.runner import Feed
from tillroll.workspace import save, short_lived_stages

# Row limit for console output, which indicates when rows are omitted. Tables are written in full.
MAX_DISPLAY_ROWS = 200

_TICKET_STREAMS = {
    "latest-tickets": ingest.LatestTickets,
    "item-stats": sales.ItemStats,
    "hourly-takings": sales.HourlyTakings,
    "best-sellers": sales.TrailingTopProducts,
    "counts": counts.InteractionCounts,
    "visits": clients.ClientVisits,
}

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Build the derived tables, sales report and recommendations from a raw dump."""
    result = dump_jobs.dump_to_recommendations(
        spark,
        _build_dump_source(args),
        args.output,
        args.end,
        args.days,
        _build_clients_df(spark, args),
        args.top,
        _build_als_settings(args),
        args.text,
    )
    _print_report(result.report)
    _show(result.suggestions.orderBy("client", "rank"))
    for row in result.unknown_clients.toLocalIterator():
        print(f"Client {row.client} has no ticket in the window.")


def preprocess(spark: SparkSession, args: Arguments) -> None:
    """Build the derived tables from a raw dump."""
    tables = dump_jobs.preprocess_dump(
        spark, _build_dump_source(args), args.output, args.end, args.days
    )
    if args.text:
        exports.export_tables(tables.for_text(), f"{args.output}/text")


def profile(spark: SparkSession, args: Arguments) -> None:
    """Profile a dump's fields and infer which hold the item name, units and amount."""
    source = dump_jobs.DumpSource(args.dump, in_parts=args.in_parts)
    _show(
        dump_jobs.profile_dump(spark, source, args.output).orderBy(
            "level", "field", "kind"
        )
    )


def clean_json(spark: SparkSession, args: Arguments) -> None:
    """Export a date window's cleaned tickets from a raw dump as valid JSON."""
    dump_jobs.dump_to_clean_json(
        spark, _build_dump_source(args), args.output, args.end, args.days
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Generate the sales report for a date window from a tickets table."""
    tickets_df = _read_tickets(spark, args)
    _print_report(
        exports.report_window(tickets_df, args.output, args.end, args.days, args.top)
    )


def recommend(spark: SparkSession, args: Arguments) -> None:
    """Fit the model on a counts file and recommend products from a catalog file."""
    clients_df = _build_clients_df(spark, args)
    settings = _build_als_settings(args)
    recommendations_df = model_jobs.recommend_from_files(
        spark, args.counts, args.catalog, clients_df, args.output, args.top, settings
    )
    _show(recommendations_df.orderBy("client", "rank"))


def answer(spark: SparkSession, args: Arguments) -> None:
    """Recommend products for each request using a model fitted on its date window."""
    requests_df = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests)
    recommendations_df = window_jobs.suggest_per_window(
        requests_df,
        _read_tickets(spark, args),
        args.output,
        args.top,
        Settings(seed=args.seed),
    )
    _show(recommendations_df.orderBy("request_id", "rank"))


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge one batch of tickets into the stored lines, catalog, counts and daily totals."""
    incremental.merge_delivery(_read_tickets(spark, args), args.output, args.run)


def watch_dump(spark: SparkSession, args: Arguments) -> None:
    """Append purchase lines from dump files as they arrive."""
    job = ingest.DumpIngest(spark, args.output, args.item_fields or schemas.ITEM_FIELDS)
    job.run(ingest.watch_dump(spark, Feed(args.dump)), every=args.every)


def watch_tickets(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the selected table as Parquet ticket files arrive."""
    job = _TICKET_STREAMS[args.table](spark, args.output)
    job.run(_read_ticket_stream(spark, args), every=args.every)


def follow_up(spark: SparkSession, args: Arguments) -> None:
    """Record whether each request is followed by a ticket from the same client."""
    job = clients.RequestFollowUp(spark, args.output)
    job.run(
        _read_request_stream(spark, args),
        _read_ticket_stream(spark, args),
        every=args.every,
    )


def serve(spark: SparkSession, args: Arguments) -> None:
    """Serve recommendations from a saved model as request files arrive."""
    job = suggestions.ServeRequests(
        spark, args.output, *_load_model_and_catalog(spark, args), args.top
    )
    job.run(_read_request_stream(spark, args), every=args.every)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Update a model and its published recommendations as tickets arrive."""
    job = suggestions.ModelRefresh(
        spark, args.output, *_load_model_and_catalog(spark, args), k=args.top
    )
    job.run(_read_ticket_stream(spark, args), every=args.every)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    _show(
        save(
            get_all_queries()[args.name](spark, args.tables),
            f"{args.output}/{args.name}",
        )
    )


def positive(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_ARGUMENTS = {
    "name": dict(
        choices=sorted(get_all_queries()), metavar="NAME", help="one of: %(choices)s"
    ),
    "table": dict(choices=list(_TICKET_STREAMS), help="the table to keep current"),
    "--dump": dict(required=True, help="file or folder of raw dump files"),
    "--tickets": dict(required=True, help="folder of tickets as Parquet"),
    "--requests": dict(required=True, help="folder of requests as Parquet"),
    "--counts": dict(
        required=True, help="file or folder of 'client item_id count' text"
    ),
    "--catalog": dict(required=True, help="file or folder of 'item_id     name' text"),
    "--model": dict(required=True, help="folder of a saved model"),
    "--tables": dict(required=True, help="folder with the input tables"),
    "--output": dict(required=True, help="folder under which results are written"),
    "--end": dict(
        required=True, type=parse_day, help="last day of the window, yyyy-MM-dd"
    ),
    "--days": dict(
        required=True, type=positive, help="days in the window, the last included"
    ),
    "--clients": dict(
        required=True, type=int, nargs="+", help="card numbers to suggest for"
    ),
    "--run": dict(
        required=True, type=positive, help="number of this delivery, rising from 1"
    ),
    "--top": dict(
        type=positive,
        default=DEFAULT_TOP_K,
        help="ranks per list (default: %(default)s)",
    ),
    "--seed": dict(
        type=int, default=Settings().seed, help="seed of the model's random start"
    ),
    "--solver": dict(
        choices=SOLVERS, default=Settings().solver, help="how the model is fitted"
    ),
    "--blocks": dict(
        type=positive, default=Settings().blocks, help="tasks that share MLlib's fit"
    ),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "--text": dict(
        action="store_true", help="also write every table as headerless text"
    ),
    "--json": dict(
        action="store_true", help="each file of the dump is a plain JSON array"
    ),
    "--in-parts": dict(
        action="store_true", help="the files are the numbered parts of one dump"
    ),
    "--fill-clients": dict(
        action="store_true", help="give anonymous tickets the last client"
    ),
    "--item-fields": dict(
        nargs=3,
        metavar=("NAME", "UNITS", "AMOUNT"),
        help="the dump's keys for these fields of an item, which batch jobs can also discover",
    ),
}

_DUMP_OPTIONS = ["--dump", "--in-parts"]
_DUMP_WINDOW_OPTIONS = [
    *_DUMP_OPTIONS,
    "--json",
    "--item-fields",
    "--fill-clients",
    "--end",
    "--days",
]
_RECOMMENDATION_OPTIONS = ["--clients", "--top", "--seed", "--solver", "--blocks"]
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], list[str]] = {
    run: [*_DUMP_WINDOW_OPTIONS, *_RECOMMENDATION_OPTIONS, "--text"],
    preprocess: [*_DUMP_WINDOW_OPTIONS, "--text"],
    profile: _DUMP_OPTIONS,
    clean_json: _DUMP_WINDOW_OPTIONS,
    report: ["--tickets", "--end", "--days", "--top"],
    recommend: ["--counts", "--catalog", *_RECOMMENDATION_OPTIONS],
    answer: ["--requests", "--tickets", "--top", "--seed"],
    merge: ["--tickets", "--run"],
    watch_dump: ["--dump", "--item-fields", "--every"],
    watch_tickets: ["table", "--tickets", "--every"],
    follow_up: ["--requests", "--tickets", "--every"],
    serve: ["--requests", "--model", "--catalog", "--top", "--every"],
    refresh: ["--tickets", "--model", "--catalog", "--top", "--every"],
    query: ["name", "--tables"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected job."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in [*arguments, "--output"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    with short_lived_stages():
        args.command(build_session(), args)


def _build_dump_source(args: Arguments) -> dump_jobs.DumpSource:
    return dump_jobs.DumpSource(
        args.dump, args.item_fields, args.json, args.fill_clients, args.in_parts
    )


def _build_als_settings(args: Arguments) -> Settings:
    return Settings(seed=args.seed, solver=args.solver, blocks=args.blocks)


def _build_clients_df(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.createDataFrame(
        [(client,) for client in args.clients], "client bigint"
    )


def _read_tickets(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.TICKETS_SCHEMA).parquet(args.tickets)


def _read_ticket_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return Feed(args.tickets).parquet(spark, schemas.TICKETS_SCHEMA)


def _read_request_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return Feed(args.requests).parquet(spark, schemas.REQUESTS_SCHEMA)


def _load_model_and_catalog(
    spark: SparkSession, args: Arguments
) -> tuple[FactorModel, DataFrame]:
    catalog_df = imports.load_catalog(spark, args.catalog, args.output)
    return FactorModel.load(spark, args.model), catalog_df


def _print_report(report_df: DataFrame) -> None:
    section = None
    for row in render_report(report_df).toLocalIterator():
        if row.section != section:
            section = row.section
            print(f"\n== {section} ==")
        print(row.line)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
