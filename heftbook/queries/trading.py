"""Queries for orders, execution quality, and profit and loss."""

from pyspark.sql import DataFrame, SparkSession

from heftbook.plans import trading
from heftbook.sources.archive import Archive


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled volume, average price and duration of each order."""
    return trading.order_fills(Archive(spark, data_dir).trades)


def cumulative_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cumulative daily turnover at every minute."""
    return trading.cumulative_turnover(Archive(spark, data_dir).trades)


def trade_slippage_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily slippage against the latest price as of each fill."""
    archive = Archive(spark, data_dir)
    return trading.slippage(archive.trades, archive.price_ticks)


def trade_tick_interval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fill to the ticks within one second before or after it."""
    archive = Archive(spark, data_dir)
    return trading.fills_with_nearby_ticks(archive.trades, archive.price_ticks)


def marked_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's P&L since the open, marked to market at the latest prices."""
    return trading.marked_profit(Archive(spark, data_dir).session_tables())


def fifo_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's realized profit using FIFO lot matching."""
    return trading.fifo_profit(Archive(spark, data_dir).trades)
