"""The command line: one subcommand for each job that a scheduler would start."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date
from textwrap import fill, indent

from pyspark.sql import DataFrame, Row, SparkSession

from tickloom.catalog import QUERIES
from tickloom.plans import analytics, compaction, ingestion
from tickloom.plans.incremental import IncrementalLoader
from tickloom.plans.repairs import repair_lines
from tickloom.plans.stored_closes import closes_before, refresh_closes
from tickloom.plans.warehouse import JOB_PREFIX, Warehouse
from tickloom.schema import BAD, QUOTE, TICK_COLUMNS, TRADE
from tickloom.session import build_session
from tickloom.sources.feeds import SOURCES, FeedFolders
from tickloom.sources.job_status import SUCCESS
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.streaming.job import LiveJob
from tickloom.streaming.joined import LiveQuoteAnalytics, LiveQuoteMatches
from tickloom.streaming.loading import (
    LatestTicks,
    LiveIngestion,
    TickRouter,
    read_feed_stream,
)
from tickloom.streaming.quotes import LiveBestQuotes, MovementAlerts
from tickloom.streaming.trades import LiveAverages, LiveBars, LiveBursts

Command = Callable[[SparkSession, Namespace], int | None]

# The streaming jobs that need nothing but the feeds, and the record types that each takes.
LIVE_JOBS: dict[str, tuple[type[LiveJob], tuple[str, ...]]] = {
    "latest-ticks": (LatestTicks, (TRADE, QUOTE)),
    "routing": (TickRouter, (TRADE, QUOTE)),
    "analytics": (LiveQuoteAnalytics, (TRADE, QUOTE)),
    "quote-matches": (LiveQuoteMatches, (TRADE, QUOTE)),
    "bars": (LiveBars, (TRADE,)),
    "averages": (LiveAverages, (TRADE,)),
    "bursts": (LiveBursts, (TRADE,)),
    "best-quotes": (LiveBestQuotes, (QUOTE,)),
}


def stage(spark: SparkSession, options: Namespace) -> None:
    """Parse the feeds' files into the tick table and the quarantine."""
    warehouse = Warehouse.at(spark, options.warehouse)
    ingestion.ingest(_get_feed_folders(options), warehouse)
    print(
        f"Staged {warehouse.ticks.read().count()} lines and rejected {warehouse.ticks.read([BAD]).count()} of them"
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Merge the staged ticks into the trade and quote tables."""
    warehouse = Warehouse.at(spark, options.warehouse)
    ingestion.load_end_of_day(warehouse, merge=not options.replace)
    refresh_closes(warehouse)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stage the feeds' files and load them."""
    stage(spark, options)
    load(spark, options)


def analyse(spark: SparkSession, options: Namespace) -> int:
    """Write one session's quote analytics and record the outcome."""
    return _report_status(
        analytics.run_session(Warehouse.at(spark, options.warehouse), options.session)
    )


def schedule(spark: SparkSession, options: Namespace) -> int:
    """Run the analytics of several sessions side by side. A session without trades or quotes fails."""
    errors = analytics.run_scheduled(
        Warehouse.at(spark, options.warehouse), options.sessions
    )
    _report_sessions(sorted(set(options.sessions) - errors.keys()))
    for session, error in errors.items():
        print(f"Failed {session}: {error}")
    return 1 if errors else 0


def deliver(spark: SparkSession, options: Namespace) -> None:
    """Stage the feeds' files, merge them into the stored sessions and republish the analytics that they reach."""
    _report_sessions(
        analytics.take_deliveries(
            _get_feed_folders(options), Warehouse.at(spark, options.warehouse)
        )
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the small files of a tick table into large, ordered ones."""
    for kind, before, after in compaction.compact_ticks(
        spark, options.table, options.max_file_rows
    ):
        print(
            f"{kind}: {before.rows} rows in {before.files} files, now {after.rows} rows in {after.files} files"
        )


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Write the analytics of every session that is not recorded as successful."""
    _report_sessions(analytics.catch_up(Warehouse.at(spark, options.warehouse)))


def correct(spark: SparkSession, options: Namespace) -> None:
    """Merge the staged ticks into the stored sessions and republish the analytics that they reach."""
    warehouse = Warehouse.at(spark, options.warehouse)
    _report_sessions(analytics.merge_and_republish(warehouse.ticks.read(), warehouse))


def repair(spark: SparkSession, options: Namespace) -> None:
    """Merge the quarantined lines that are only misspelt and republish the analytics that they reach."""
    warehouse = Warehouse.at(spark, options.warehouse)
    ticks = materialize(
        repair_lines(warehouse.quarantine.read()).select(*TICK_COLUMNS), "repaired"
    )
    _report_sessions(analytics.merge_and_republish(ticks, warehouse))


def run(spark: SparkSession, options: Namespace) -> None:
    """Stage, load and analyse the feeds' files, skipping the stages that this run has finished before."""
    warehouse = Warehouse.at(spark, options.warehouse)
    analytics.run_all_stages(
        _get_feed_folders(options), warehouse, options.run_id, merge=not options.replace
    )


def status(spark: SparkSession, options: Namespace) -> int:
    """Show how a job ended. The exit code is 0 only for success."""
    return _report_status(
        Warehouse.at(spark, options.warehouse).job_status.lookup(options.job_id)
    )


def load_new_files(spark: SparkSession, options: Namespace) -> None:
    """Append the files that the log's ledger does not list yet."""
    print(
        f"Loaded {IncrementalLoader(spark, options.log).load_new_files(_get_feed_folders(options))} files"
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Append the feeds' files to a log as they land."""
    _run_live(
        LiveIngestion(spark, options.log),
        read_feed_stream(spark, _get_feed_folders(options)),
        options,
    )


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a streaming job's result up to date as the feeds' files land."""
    job, kinds = LIVE_JOBS[options.job]
    _run_live(
        job(spark, options.state), _read_tick_stream(spark, options, *kinds), options
    )


def alert(spark: SparkSession, options: Namespace) -> None:
    """Record the symbols whose live quotes move over five percent from their last close in the warehouse."""
    closes = closes_before(Warehouse.at(spark, options.warehouse), date.max)
    job = MovementAlerts(spark, options.state, materialize(closes, "closes"))
    _run_live(job, _read_tick_stream(spark, options, QUOTE), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a warehouse or data folder."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables."""
    Warehouse.at(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options)


def _read_tick_stream(
    spark: SparkSession, options: Namespace, *kinds: str
) -> DataFrame:
    staged = read_feed_stream(spark, _get_feed_folders(options))
    return staged.filter(staged.rec_type.isin(*kinds)).select(*TICK_COLUMNS)


def _run_live(job: LiveJob, stream: DataFrame, options: Namespace) -> None:
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        job.drain(stream)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _get_feed_folders(options: Namespace) -> FeedFolders:
    return {
        source: getattr(options, source)
        for source in SOURCES
        if getattr(options, source)
    }


def _report_status(row: Row | None) -> int:
    print(
        *(value for value in row or ["The job has not reported"] if value is not None)
    )
    return 0 if row and row.status == SUCCESS else 1


def _report_sessions(sessions: Sequence[date]) -> None:
    print("Wrote", ", ".join(map(str, sessions)) or "nothing")


def _format_query_list() -> str:
    descriptions = {
        name: fill(" ".join(function.__doc__.split()), 100)
        for name, function in QUERIES.items()
    }
    return "\n".join(
        f"{name}\n{indent(description, '    ')}"
        for name, description in descriptions.items()
    )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. It leaves the function to call in ``command``."""
    common, feeds, warehouse, log, state, trigger, output, loading = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    for source in SOURCES:
        feeds.add_argument(
            f"--{source}",
            metavar="URI",
            help=f"the folder or glob of the {source.upper()} feed",
        )
    warehouse.add_argument(
        "--warehouse",
        metavar="URI",
        required=True,
        help="the folder of the stored tables",
    )
    log.add_argument(
        "--log", metavar="URI", required=True, help="the folder of the growing tick log"
    )
    state.add_argument(
        "--state",
        metavar="URI",
        required=True,
        help="the folder of the job's result and checkpoint",
    )
    trigger.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    output.add_argument(
        "--output",
        metavar="URI",
        help="a new Parquet folder; without it, show the first rows",
    )
    loading.add_argument(
        "--replace",
        action="store_true",
        help="drop what is stored for the sessions of these ticks",
    )

    parser = ArgumentParser(
        prog="tickloom", description="Load and analyse trades and quotes on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        own = commands.add_parser(
            name, parents=[*parents, common], help=summary, description=summary
        )
        own.set_defaults(command=command, needs_feeds=feeds in parents)
        return own

    add(stage, feeds, warehouse)
    add(load, warehouse, loading)
    add(ingest, feeds, warehouse, loading)
    add(deliver, feeds, warehouse)
    add(analyse, warehouse).add_argument(
        "session", type=date.fromisoformat, help="the date, as YYYY-MM-DD"
    )
    add(schedule, warehouse).add_argument(
        "sessions", type=date.fromisoformat, nargs="+", help="dates, as YYYY-MM-DD"
    )
    add(catch_up, warehouse)
    add(correct, warehouse)
    add(repair, warehouse)
    add(run, feeds, warehouse, loading).add_argument(
        "run_id", help="a name for this run; give it again to resume"
    )
    add(status, warehouse).add_argument(
        "job_id", help=f"such as {JOB_PREFIX}2024-03-18"
    )
    compacting = add(compact)
    compacting.add_argument(
        "table", metavar="URI", help="the folder of a tick table stored by record type"
    )
    compacting.add_argument(
        "--max-file-rows",
        type=int,
        default=compaction.MAX_FILE_ROWS,
        help="%(default)s if unset",
    )
    add(load_new_files, feeds, log)
    add(watch, feeds, log, trigger)
    add(follow, feeds, state, trigger).add_argument("job", choices=LIVE_JOBS)
    add(alert, feeds, warehouse, state, trigger)
    add(sql, warehouse, output).add_argument(
        "statement", help="such as 'SELECT count(*) FROM analytics'"
    )
    ready_made = add(query, output)
    ready_made.formatter_class, ready_made.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    ready_made.add_argument(
        "--data", metavar="URI", required=True, help="the folder of the input tables"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.needs_feeds and not _get_feed_folders(options):
        parser.error("name at least one feed with --csv or --json")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session(f"tickloom {options.command.__name__}", dict(options.conf))
    with scratch_scope(spark):
        return options.command(spark, options) or 0
