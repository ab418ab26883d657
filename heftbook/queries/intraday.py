"""Positions and their intraday value, computed in batch from the archived live feeds."""

from pyspark.sql import DataFrame, SparkSession

from heftbook.jobs.hourly_replay import replay_hourly
from heftbook.jobs.price_history import PriceHistory
from heftbook.jobs.roll_forward import HoldingsBook
from heftbook.plans import intraday, lateness, marking, positions
from heftbook.plans.intraday import IntradaySettings
from heftbook.queries import REPORT_DAY, SESSION, SESSION_OPEN
from heftbook.session import create_scratch_folder
from heftbook.sources.archive import Archive


def _build_snapshots(
    spark: SparkSession, data_dir: str, settings: IntradaySettings
) -> DataFrame:
    return intraday.session_snapshots(
        Archive(spark, data_dir).session_tables(), settings
    )


def position_changes(
    spark: SparkSession, data_dir: str, session_open: str = SESSION_OPEN
) -> DataFrame:
    """Return each position's history as a running total of signed volume."""
    archive = Archive(spark, data_dir)
    return positions.position_changes(
        positions.movements(archive.opening_holdings, archive.trades, session_open)
    )


def holding_values_asof(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Value each position change at the latest price as of its timestamp."""
    return intraday.holding_values(Archive(spark, data_dir).session_tables(), settings)


def minute_snapshots(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Forward-fill each holding's last known value to every minute until midnight."""
    holding_values = intraday.holding_values(
        Archive(spark, data_dir).session_tables(), settings
    )
    return intraday.step_snapshots(
        intraday.snapshot_spans(holding_values, settings), settings
    )


def minute_market_value(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Return each account's market value per minute."""
    return intraday.step_market_values(
        _build_snapshots(spark, data_dir, settings), settings
    )


def minute_top_ten_weights(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Return the top ten instruments by value and their weights, per account and minute."""
    return intraday.step_top_weights(
        _build_snapshots(spark, data_dir, settings), settings
    )


def hourly_top_ten_concentration(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Return the hourly mean and maximum combined weight of each account's ten largest holdings."""
    return intraday.window_concentration(
        _build_snapshots(spark, data_dir, settings), settings
    )


def sliding_hour_concentration(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Return each account's mean top-ten concentration over a 60-minute window that slides every minute."""
    return intraday.sliding_concentration(
        _build_snapshots(spark, data_dir, settings), settings
    )


def hourly_weight_and_value_replay(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Rebuild the streaming job's two hourly output tables in batch and return their contents."""
    feeds = Archive(spark, data_dir).session_tables()
    return replay_hourly(
        feeds, create_scratch_folder(spark, "hourly").path, settings
    ).read()


def hourly_late_row_impact(
    spark: SparkSession,
    data_dir: str,
    settings: IntradaySettings = SESSION,
    rule: lateness.LatenessRule = lateness.dropped_when_behind,
) -> DataFrame:
    """Compare each account's hourly market value with and without a lateness rule (default: drop late rows)."""
    return lateness.late_row_impact(
        Archive(spark, data_dir).session_tables(), settings, rule
    )


def hourly_replay_differences(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Compare each account's hourly market value from a batch replay with the value the streaming job published."""
    comparison = hourly_late_row_impact(
        spark, data_dir, settings, lateness.carried_when_closed
    )
    return comparison.withColumnRenamed("on_time_value", "published_value")


def mark_to_market_minutes(
    spark: SparkSession, data_dir: str, settings: IntradaySettings = SESSION
) -> DataFrame:
    """Return market value and top-ten concentration for each session minute, marked to the latest ticks."""
    return marking.mark_to_market(Archive(spark, data_dir).session_tables(), settings)


def position_reconciliation(
    spark: SparkSession, data_dir: str, first_day: str = REPORT_DAY
) -> DataFrame:
    """Return mismatches between trade-derived positions and the end-of-day holdings."""
    archive = Archive(spark, data_dir)
    return positions.reconcile(
        archive.opening_holdings, archive.trades, archive.daily_holdings, first_day
    )


def holdings_roll_forward_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each date's trades into a holdings table and export it as the next session's opening holdings CSV."""
    archive = Archive(spark, data_dir)
    output_dir = create_scratch_folder(spark, "holdings").path
    book = HoldingsBook(spark, f"{output_dir}/book")
    book.open(archive.opening_holdings)
    book.merge_trades(archive.trades)
    book.export(f"{output_dir}/next_opening")
    return book.table.read()


def price_versions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ticks into the versioned price table one arrival date at a time and return its contents."""
    history = PriceHistory(spark, create_scratch_folder(spark, "price_history").path)
    history.merge_ticks(Archive(spark, data_dir).price_ticks)
    return history.versions.read()
