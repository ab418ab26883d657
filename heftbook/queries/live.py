"""Streaming queries, each run to completion over a replay of the archived feeds."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.times import parse_time, time_literal
from heftbook.plans.intraday import IntradaySettings
from heftbook.queries import NEXT_SESSION_OPEN, SESSION
from heftbook.sources.archive import Archive
from heftbook.sources.console import print_rows
from heftbook.sources.csv_feeds import stream_session
from heftbook.sources.schemas import OPENING_HOLDINGS, PRICE_TICKS, TRADES, SessionFeeds
from heftbook.streaming import arrivals, current, market, sessions, valuation
from heftbook.streaming.job import StreamJob
from heftbook.streaming.replay import Replay

TOP_TWO_SETTINGS = replace(SESSION, top_n=2)


def _build_session_streams(
    replay: Replay, archive: Archive, settings: IntradaySettings
) -> SessionFeeds:
    opening = replay.stream(
        archive.opening_holdings, time_literal(settings.session_open)
    )
    return SessionFeeds(
        opening, replay.stream(archive.trades), replay.stream(archive.price_ticks)
    )


def _replay_session(
    archive: Archive,
    job: Callable[[SessionFeeds, str, IntradaySettings], StreamJob],
    settings: IntradaySettings,
    deliveries: int = 2,
) -> DataFrame:
    replay = Replay.in_event_order(
        archive.trades, archive.price_ticks, deliveries=deliveries
    )
    return replay.drive(
        job(
            _build_session_streams(replay, archive, settings),
            replay.job_folder,
            settings,
        )
    )


def stream_hourly_weight_and_value(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Run the end-to-end streaming job, from three CSV feeds to each account's hourly weight and market value."""
    archive = Archive(spark, data_dir)
    replay = Replay.in_event_order(archive.trades, archive.price_ticks)
    feeds = stream_session(
        spark,
        replay.csv_folder(
            archive.opening_holdings,
            OPENING_HOLDINGS,
            time_literal(settings.session_open),
        ),
        replay.csv_folder(archive.trades, TRADES, by_day=True),
        replay.csv_folder(archive.price_ticks, PRICE_TICKS),
        multiline=True,
    )
    return replay.drive(valuation.LiveHourlyReport(feeds, replay.job_folder, settings))


def stream_hourly_value_restart(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Compute each account's hourly market value, stopping and restarting the job mid-session."""
    return _replay_session(
        Archive(spark, data_dir), valuation.live_window_values, settings, deliveries=3
    )


def stream_hourly_carry_late_trades(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Store and print hourly metrics from trades in arrival order. Late trades still update their positions."""
    opening, trades, ticks = Archive(spark, data_dir).session_tables()
    replay = Replay.in_arrival_order(trades, ticks)
    null_time = F.lit(None).cast("timestamp")
    event_time = parse_time(F.col("ts"))
    feeds = SessionFeeds(
        replay.stream(opening, null_time),
        replay.stream(trades),
        replay.stream(ticks, event_time),
    )
    return replay.drive(
        sessions.HourlyByArrival(feeds, replay.job_folder, settings, print_rows)
    )


def stream_session_rollover(
    spark: SparkSession,
    data_dir: str,
    settings: IntradaySettings = SESSION,
    later_opens: Sequence[str] = (NEXT_SESSION_OPEN,),
) -> DataFrame:
    """Compute hourly metrics across sessions, carrying each session's closing positions into the next."""
    job = partial(sessions.SessionRollover, later_opens=later_opens)
    return _replay_session(Archive(spark, data_dir), job, settings, deliveries=3)


def stream_hourly_top_ten_concentration(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Emit the mean and peak combined weight of each account's ten largest holdings every hour."""
    return _replay_session(
        Archive(spark, data_dir), valuation.live_window_concentration, settings
    )


def stream_holding_values(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Value each position change at the latest price as of its event time."""
    return _replay_session(Archive(spark, data_dir), valuation.LiveValuation, settings)


def stream_minute_snapshots(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Emit each holding's last known value every minute."""
    return _replay_session(Archive(spark, data_dir), valuation.live_snapshots, settings)


def stream_minute_market_value(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Emit each account's market value every minute."""
    return _replay_session(
        Archive(spark, data_dir), valuation.live_market_values, settings
    )


def stream_minute_top_ten_weights(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Emit each account's top ten instruments by value, with their weights, every minute."""
    return _replay_session(
        Archive(spark, data_dir), valuation.live_top_weights, settings
    )


def stream_concentration_alerts(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = TOP_TWO_SETTINGS
) -> DataFrame:
    """Raise an alert when an account's top-two weight exceeds 80%, and clear it when the weight drops back."""
    return _replay_session(
        Archive(spark, data_dir), valuation.ConcentrationAlerts, settings
    )


def stream_live_concentration(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Track each account's current market value and top-ten concentration."""
    archive = Archive(spark, data_dir)
    replay = Replay.in_arrival_order(archive.trades, archive.price_ticks)
    feeds = _build_session_streams(replay, archive, settings)
    return replay.drive(current.LiveConcentration(feeds, replay.job_folder, settings))


def stream_current_holdings_upsert(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Upsert the current position for each account and instrument."""
    archive = Archive(spark, data_dir)
    replay = Replay.in_arrival_order(archive.trades)
    opening = replay.stream(
        archive.opening_holdings, time_literal(settings.session_open)
    )
    return replay.drive(
        current.track_current_holdings(
            opening, replay.stream(archive.trades), replay.job_folder, settings
        )
    )


def stream_latest_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each instrument's latest price from ticks replayed in arrival order."""
    ticks = Archive(spark, data_dir).price_ticks
    replay = Replay.in_arrival_order(ticks)
    return replay.drive(
        current.track_latest_prices(replay.stream(ticks), replay.job_folder)
    )


def stream_repeated_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate fills in the trade stream."""
    trades = Archive(spark, data_dir).trades
    replay = Replay.in_arrival_order(trades)
    return replay.drive(
        current.track_duplicate_fills(replay.stream(trades), replay.job_folder)
    )


def stream_position_changelog(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Emit every position update with its old and new volume, in arrival order."""
    archive = Archive(spark, data_dir)
    replay = Replay.in_arrival_order(archive.trades)
    trades = replay.stream(archive.trades)
    return replay.drive(
        arrivals.PositionChangelog(
            archive.opening_holdings, trades, replay.job_folder, settings
        )
    )


def stream_minute_flow_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net traded volume per account and minute, dropping trades more than five seconds late."""
    trades = Archive(spark, data_dir).trades
    replay = Replay.in_arrival_order(trades)
    return replay.drive(arrivals.OnTimeFlow(replay.stream(trades), replay.job_folder))


def stream_minute_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each instrument's ticks into one-minute OHLC bars."""
    ticks = Archive(spark, data_dir).price_ticks
    replay = Replay.in_event_order(ticks)
    return replay.drive(
        market.build_price_bars(replay.stream(ticks), replay.job_folder)
    )


def stream_top_ten_traded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten instruments by traded volume for each minute."""
    trades = Archive(spark, data_dir).trades
    replay = Replay.in_event_order(trades)
    return replay.drive(market.MostTraded(replay.stream(trades), replay.job_folder))


def stream_approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts and positions with trades in each hour."""
    trades = Archive(spark, data_dir).trades
    replay = Replay.in_event_order(trades)
    return replay.drive(
        market.estimate_active_accounts(replay.stream(trades), replay.job_folder)
    )


def stream_off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fills priced outside the range of tick prices within one second of the fill."""
    archive = Archive(spark, data_dir)
    replay = Replay.in_event_order(archive.trades, archive.price_ticks)
    trades = replay.stream(archive.trades)
    ticks = replay.stream(archive.price_ticks)
    return replay.drive(market.flag_off_market_trades(trades, ticks, replay.job_folder))
