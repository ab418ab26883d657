"""Feed ingestion and data quality checks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heftbook.jobs.daily_report import report_deliveries
from heftbook.jobs.loading import load_day_folders
from heftbook.plans import quality
from heftbook.queries import SESSION_OPEN
from heftbook.session import create_scratch_folder
from heftbook.sources.archive import Archive
from heftbook.sources.delivered import restore_files
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    FEEDS,
    OPENING_HOLDINGS,
    PRICE_TICKS,
    TRADES,
    Feed,
)
from heftbook.streaming.loading import FeedLoader, load_feed, load_opening_events


@contextmanager
def _restored_feed_folder(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Iterator[str]:
    """Yield a temporary directory containing a feed's raw files, restored from its archived lines."""
    with create_scratch_folder(spark, "delivered") as feed_dir:
        restore_files(Archive(spark, data_dir).feed_lines, feed, feed_dir)
        yield feed_dir


def _output(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "loaded").path


def _run_loader(loader: FeedLoader) -> DataFrame:
    loader.run_once()
    return loader.result()


def load_daily_holding_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the raw holdings files into a typed table partitioned by day."""
    with _restored_feed_folder(spark, data_dir, DAILY_HOLDINGS) as source_dir:
        return load_day_folders(
            spark, DAILY_HOLDINGS, source_dir, _output(spark)
        ).table.read()


def load_daily_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the raw price files into a typed table, flagging quotes in the wrong date partition."""
    with _restored_feed_folder(spark, data_dir, DAILY_PRICES) as source_dir:
        return load_day_folders(
            spark, DAILY_PRICES, source_dir, _output(spark)
        ).table.read()


def daily_top_weight_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for every delivered day from the valid lines of the raw files."""
    with _restored_feed_folder(
        spark, data_dir, DAILY_HOLDINGS
    ) as holdings_dir, _restored_feed_folder(
        spark, data_dir, DAILY_PRICES
    ) as prices_dir:
        return report_deliveries(spark, holdings_dir, prices_dir, _output(spark)).read()


def stream_load_opening_files(
    spark: SparkSession, data_dir: str, session_open: str = SESSION_OPEN
) -> DataFrame:
    """Stream the raw opening holdings files into a table as the session's initial position events."""
    with _restored_feed_folder(spark, data_dir, OPENING_HOLDINGS) as source_dir:
        return _run_loader(
            load_opening_events(spark, source_dir, _output(spark), session_open)
        )


def stream_load_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw tick files into a typed table."""
    with _restored_feed_folder(spark, data_dir, PRICE_TICKS) as source_dir:
        return _run_loader(load_feed(spark, PRICE_TICKS, source_dir, _output(spark)))


def stream_load_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trade files from all date partitions into a typed table."""
    with _restored_feed_folder(spark, data_dir, TRADES) as source_dir:
        return _run_loader(load_feed(spark, TRADES, source_dir, _output(spark)))


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's valid lines, and its rejected lines by reason."""
    return quality.reject_report(Archive(spark, data_dir).feed_lines)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls and invalid values in each of the five input tables."""
    return quality.quality_report(Archive(spark, data_dir).by_name(*FEEDS.values()))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of trades and ticks that were more than five seconds late."""
    return quality.late_row_audit(Archive(spark, data_dir).by_name(TRADES, PRICE_TICKS))
