"""Portfolio valuation and concentration jobs on Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heftbook.functions.times import epoch_seconds
from heftbook.jobs.daily_report import backfill_report, report_day, report_deliveries
from heftbook.jobs.dates import DayRange
from heftbook.jobs.day_close import DayClose
from heftbook.jobs.hourly_replay import replay_hourly
from heftbook.jobs.loading import load_day_folders
from heftbook.jobs.price_history import PriceHistory
from heftbook.jobs.restatement import RestatedReport
from heftbook.jobs.roll_forward import HoldingsBook
from heftbook.plans.intraday import IntradaySettings
from heftbook.queries import (
    daily,
    estimates,
    feeds,
    intraday,
    live,
    portfolios,
    trading,
)
from heftbook.session import build_session, own_scratch
from heftbook.sources.archive import Archive
from heftbook.sources.console import print_rows
from heftbook.sources.csv_feeds import stream_session
from heftbook.sources.schemas import FEEDS, PRICE_TICKS, TRADES
from heftbook.streaming import valuation
from heftbook.streaming.clock import Clock
from heftbook.streaming.current import LiveConcentration
from heftbook.streaming.job import StreamJob
from heftbook.streaming.loading import load_feed, load_opening_events
from heftbook.streaming.sessions import SessionRollover

# Built-in reports by name. Each takes a SparkSession and an archive path.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in (daily, intraday, trading, portfolios, estimates, feeds, live)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_FIGURES = {
    "holding-values": valuation.LiveValuation,
    "snapshots": valuation.live_snapshots,
    "market-values": valuation.live_market_values,
    "top-weights": valuation.live_top_weights,
    "window-values": valuation.live_window_values,
    "window-concentration": valuation.live_window_concentration,
    "alerts": valuation.ConcentrationAlerts,
    "current-concentration": LiveConcentration,
}


def iso_day(text: str) -> str:
    """Normalize an ISO date to the partition format, yyyy-MM-dd."""
    return date.fromisoformat(text).isoformat()


def event_time(text: str) -> str:
    """Validate a timestamp string against the feed format and return it unchanged."""
    epoch_seconds(text)
    return text


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not above zero")
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form NAME=VALUE."""
    name, value = text.split("=", 1)
    return name, value


def _build_settings(options: Namespace) -> IntradaySettings:
    return IntradaySettings(
        options.session_open,
        options.top_n,
        options.step,
        options.window,
        options.signed_opening,
        options.tolerance,
    )


def _run_stream(job: StreamJob, options: Namespace) -> None:
    if options.follow:
        job.follow(options.follow).awaitTermination()
    elif options.final:
        job.run_to_end()
    else:
        job.run_once()


def daily_report(spark: SparkSession, options: Namespace) -> None:
    """Report each account's market value and top-N weight for one day, from date-partitioned CSV."""
    report_df = report_day(
        spark,
        options.holdings,
        options.prices,
        options.day,
        options.top_n,
        options.output,
    )
    if options.output is None:
        print_rows(report_df.orderBy("account_id"), options.rows)


def checked_report(spark: SparkSession, options: Namespace) -> None:
    """Validate raw daily partitions, quarantine malformed lines and write the daily report from the valid ones."""
    report_deliveries(
        spark,
        options.holdings,
        options.prices,
        options.output,
        options.top_n,
        options.days,
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily report from the archive for a date range; rerun to resume."""
    holdings, prices = Archive(spark, options.archive).daily_tables()
    backfill_report(
        holdings,
        prices,
        options.output,
        options.first_day,
        options.last_day,
        options.top_n,
        options.run,
    )


def restate(spark: SparkSession, options: Namespace) -> None:
    """Publish a daily report using closing prices as of the cutoff, then restate it for late-arriving ticks."""
    archive = Archive(spark, options.archive)
    restated_report = RestatedReport(
        spark, options.output, options.day, options.cutoff, options.top_n
    )
    restated_report.publish(archive.daily_holdings, archive.price_ticks)
    restated_report.correct(archive.daily_holdings, archive.price_ticks)


def roll_forward(spark: SparkSession, options: Namespace) -> None:
    """Merge the archived trades into the stored holdings, and export the next session's opening holdings."""
    archive = Archive(spark, options.archive)
    book = HoldingsBook(spark, options.output)
    book.open(archive.opening_holdings)
    book.merge_trades(archive.trades)
    if options.export is not None:
        book.export(options.export)


def price_history(spark: SparkSession, options: Namespace) -> None:
    """Merge the archived ticks into the versioned price table."""
    PriceHistory(spark, options.output).merge_ticks(
        Archive(spark, options.archive).price_ticks
    )


def hourly_replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the hourly weights and market values in batch from the archive, for a date range."""
    day_range = DayRange(options.first_day, options.last_day)
    replay_hourly(
        Archive(spark, options.archive).session_tables(),
        options.output,
        _build_settings(options),
        day_range,
    )


def close_days(spark: SparkSession, options: Namespace) -> None:
    """Build daily holdings and price partitions from the archived live feeds, and print the daily report."""
    day_close = DayClose(spark, options.output, options.opening_day)
    day_range = DayRange(options.first_day, options.last_day)
    day_close.close(Archive(spark, options.archive).session_tables(), day_range)
    day_close.print_report(day_range, options.top_n)


def live_hourly(spark: SparkSession, options: Namespace) -> None:
    """Stream three CSV feeds, then write and print each account's hourly top-N weight and market value."""
    streams = stream_session(
        spark, options.opening, options.trades, options.ticks, options.files_per_batch
    )
    print_batch = partial(print_rows, preview=options.rows)
    _run_stream(
        SessionRollover(
            streams,
            options.output,
            _build_settings(options),
            options.reopen,
            print_batch,
        ),
        options,
    )


def live_figure(spark: SparkSession, options: Namespace) -> None:
    """Stream three CSV feeds and write the selected intraday metric to a table."""
    streams = stream_session(
        spark, options.opening, options.trades, options.ticks, options.files_per_batch
    )
    _run_stream(
        LIVE_FIGURES[options.figure](streams, options.output, _build_settings(options)),
        options,
    )


def advance_clock(spark: SparkSession, options: Namespace) -> None:
    """Mark a streaming job's feeds as complete up to an event time, so that it finalizes earlier windows."""
    Clock(spark, options.output).advance(epoch_seconds(options.until))


def load_days(spark: SparkSession, options: Namespace) -> None:
    """Load daily CSV partitions into a typed table and quarantine malformed lines."""
    load_day_folders(
        spark, FEEDS[options.feed], options.source, options.output, options.days
    )


def load_stream(spark: SparkSession, options: Namespace) -> None:
    """Append each new CSV file of trades or ticks to a typed table exactly once, and quarantine malformed lines."""
    _run_stream(
        load_feed(
            spark,
            FEEDS[options.feed],
            options.source,
            options.output,
            options.files_per_batch,
        ),
        options,
    )


def load_opening(spark: SparkSession, options: Namespace) -> None:
    """Append each new CSV file of opening holdings exactly once to a table of the session's initial position events."""
    job = load_opening_events(
        spark,
        options.source,
        options.output,
        options.session_open,
        options.files_per_batch,
    )
    _run_stream(job, options)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report on the archive."""
    report_df = REPORTS[options.name](spark, options.archive)
    if options.output is None:
        print_rows(report_df, options.rows)
    else:
        report_df.write.parquet(options.output)


def _option_parser(*names: str, **kwargs: object) -> ArgumentParser:
    parent = ArgumentParser(add_help=False)
    parent.add_argument(*names, **kwargs)
    return parent


def _folder(name: str, help_text: str, required: bool = True) -> ArgumentParser:
    return _option_parser(name, metavar="FOLDER", required=required, help=help_text)


def _numeric_option_parser(
    name: str, help_text: str, default: int, arg_type: Callable[[str], int] = positive
) -> ArgumentParser:
    return _option_parser(
        name,
        metavar="N",
        type=arg_type,
        default=default,
        help=f"{help_text} (default: {default})",
    )


def _stream_options_parser() -> ArgumentParser:
    parent = _option_parser(
        "--files-per-batch",
        metavar="N",
        type=positive,
        help="most files of a feed in one micro-batch",
    )
    mode = parent.add_mutually_exclusive_group()
    mode.add_argument(
        "--follow",
        metavar="SECONDS",
        type=positive,
        help="keep running, with this trigger interval",
    )
    mode.add_argument(
        "--final",
        action="store_true",
        help="no more input will ever come: close every window",
    )
    return parent


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, named after its handler function."""
    archive = _folder("--archive", "holds one Parquet table per feed")
    source = _folder("--source", "the feed's CSV files")
    output = _folder("--output", "where the job keeps its tables")
    optional_output = _folder(
        "--output", "store the result here rather than print it", required=False
    )
    rows = _option_parser(
        "--rows",
        metavar="N",
        type=int,
        help="print only a preview of so many rows (default: print all)",
    )
    day = _option_parser("--day", type=iso_day, required=True, help="yyyy-MM-dd")
    days = _option_parser(
        "--days",
        type=iso_day,
        nargs="+",
        help="only these days (default: all that were delivered)",
    )
    top_n = _numeric_option_parser("--top-n", "how many holdings make the top", 2)
    daily_inputs = [
        _folder(f"--{name}", f"dt=DAY folders of {name} CSV")
        for name in ("holdings", "prices")
    ]
    live_inputs = [
        _folder(f"--{name}", f"CSV files of the {name} feed")
        for name in ("opening", "trades", "ticks")
    ]
    session_open = _option_parser(
        "--session-open", type=event_time, required=True, help="yyyy-MM-dd HH:mm:ss"
    )
    session = [
        session_open,
        _numeric_option_parser(
            "--top-n", "how many holdings make the top", IntradaySettings.top_n
        ),
        _numeric_option_parser(
            "--step", "seconds between snapshots", IntradaySettings.step
        ),
        _numeric_option_parser(
            "--window", "seconds in a window", IntradaySettings.window
        ),
        _numeric_option_parser(
            "--tolerance",
            "seconds that a stream waits for rows out of order",
            IntradaySettings.tolerance,
            int,
        ),
        _option_parser(
            "--signed-opening",
            action="store_true",
            help="count short opening holdings as negative positions",
        ),
    ]
    stream = _stream_options_parser()
    day_range = [
        _option_parser(
            f"--{bound}-day", type=iso_day, help=f"default: the {bound} of all"
        )
        for bound in ("first", "last")
    ]
    run = _option_parser(
        "--run",
        default="initial",
        help="a run with a new name computes finished days again",
    )
    cutoff = _option_parser(
        "--cutoff",
        default="15:00:05",
        help="the early report uses ticks that arrived by then",
    )
    reopen = _option_parser(
        "--reopen",
        type=event_time,
        action="append",
        default=[],
        help="when a later session opens",
    )
    opening_day = _option_parser(
        "--opening-day",
        type=iso_day,
        required=True,
        help="the day of the opening holdings",
    )
    export = _folder("--export", "a new folder for the holdings as CSV", required=False)

    commands = {
        daily_report: [*daily_inputs, day, top_n, optional_output, rows],
        live_hourly: [*live_inputs, output, *session, reopen, stream, rows],
        live_figure: [
            _option_parser("figure", choices=LIVE_FIGURES),
            *live_inputs,
            output,
            *session,
            stream,
        ],
        advance_clock: [
            output,
            _option_parser(
                "--until", type=event_time, required=True, help="yyyy-MM-dd HH:mm:ss"
            ),
        ],
        hourly_replay: [archive, output, *session, *day_range],
        close_days: [archive, output, opening_day, *day_range, top_n],
        checked_report: [*daily_inputs, output, days, top_n],
        backfill: [archive, output, *day_range, top_n, run],
        restate: [archive, output, day, cutoff, top_n],
        roll_forward: [archive, output, export],
        price_history: [archive, output],
        load_days: [
            _option_parser(
                "feed", choices=[name for name in FEEDS if FEEDS[name].daily]
            ),
            source,
            output,
            days,
        ],
        load_stream: [
            _option_parser("feed", choices=[TRADES.name, PRICE_TICKS.name]),
            source,
            output,
            stream,
        ],
        load_opening: [source, output, session_open, stream],
        report: [
            _option_parser("name", metavar="NAME", choices=REPORTS, help="%(choices)s"),
            archive,
            optional_output,
            rows,
        ],
    }
    conf = _option_parser(
        "--conf",
        metavar="NAME=VALUE",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting",
    )
    parser = ArgumentParser(prog="heftbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command, options in commands.items():
        name, help_text = command.__name__.replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[*options, conf]
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heftbook").setLevel(logging.INFO)
    spark = build_session(dict(options.conf))
    with own_scratch(spark):
        options.command(spark, options)
