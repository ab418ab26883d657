"""Reader for the archive, a folder with one Parquet table per feed, named `<feed>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.sources import schemas
from heftbook.sources.schemas import Feed, SessionFeeds


@dataclass(frozen=True)
class Archive:
    """Reads archived feeds with their declared schemas. The timezone-naive `arrived_at` is read as UTC."""

    spark: SparkSession
    folder: str

    def read(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.archive_schema).parquet(
            f"{self.folder}/{feed.name}.parquet"
        )

    def by_name(self, *feeds: Feed) -> dict[str, DataFrame]:
        return {feed.name: self.read(feed) for feed in feeds}

    def daily_tables(self, day: str | None = None) -> tuple[DataFrame, DataFrame]:
        """Return daily holdings and daily prices, optionally filtered to one day."""
        day_filter = F.lit(True) if day is None else F.col("dt") == day
        return self.daily_holdings.filter(day_filter), self.daily_prices.filter(
            day_filter
        )

    def session_tables(self) -> SessionFeeds:
        """Return opening holdings, trades and price ticks."""
        return SessionFeeds(self.opening_holdings, self.trades, self.price_ticks)

    @property
    def daily_holdings(self) -> DataFrame:
        return self.read(schemas.DAILY_HOLDINGS)

    @property
    def daily_prices(self) -> DataFrame:
        return self.read(schemas.DAILY_PRICES)

    @property
    def opening_holdings(self) -> DataFrame:
        return self.read(schemas.OPENING_HOLDINGS)

    @property
    def price_ticks(self) -> DataFrame:
        return self.read(schemas.PRICE_TICKS)

    @property
    def trades(self) -> DataFrame:
        return self.read(schemas.TRADES)

    @property
    def feed_lines(self) -> DataFrame:
        return self.spark.read.schema(schemas.FEED_LINES_SCHEMA).parquet(
            f"{self.folder}/feed_lines.parquet"
        )
