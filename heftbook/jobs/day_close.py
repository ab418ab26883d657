"""End-of-day processing: build the daily feeds from the live feeds and print the daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from heftbook.functions.amounts import position_direction
from heftbook.functions.times import format_day, format_time
from heftbook.jobs.dates import DayRange
from heftbook.plans.positions import end_of_day_positions
from heftbook.plans.quotes import valid_ticks
from heftbook.plans.valuation import ACCOUNT_DAY, build_top_weight_report
from heftbook.session import materialize
from heftbook.sources.console import to_csv_lines, from_csv_lines, print_lines
from heftbook.sources.csv_feeds import CsvDayPartitionedTable
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    SessionFeeds,
    extend_schema,
)


class DayClose:
    """Maintains `holdings` and `prices` for closed trading days as date-partitioned CSV under `path`.

    `first_day` is the session date of the opening holdings. Any day with ticks on or after it can be closed.
    """

    def __init__(self, spark: SparkSession, path: str, first_day: str):
        self.first_day = first_day
        # A position is a sum of many 32-bit volumes, so use a long to avoid overflow.
        self.holdings = CsvDayPartitionedTable(
            spark,
            f"{path}/holdings",
            extend_schema(DAILY_HOLDINGS.row_schema, volume=LongType()),
        )
        self.prices = CsvDayPartitionedTable(
            spark, f"{path}/prices", DAILY_PRICES.row_schema
        )

    def close(self, feeds: SessionFeeds, day_range: DayRange = DayRange()) -> None:
        """Write daily ticks and closing positions from all available rows, overwriting only days in `day_range`."""
        ticks = valid_ticks(feeds.ticks).withColumns(
            {"dt": format_day("ts"), "ts": format_time("ts")}
        )
        day_filter = day_range.holds(F.col("dt")) & (F.col("dt") >= self.first_day)
        self.prices.replace_days(
            ticks.filter(day_filter), day_range.among(self.prices.days())
        )

        closed_days = F.lit(day_range.among(self.prices.days())).cast("array<string>")
        net_volume = F.col("total_volume")
        positions = end_of_day_positions(
            feeds.opening, feeds.trades, self.first_day, closed_days
        ).filter(net_volume != 0)
        holdings = positions.withColumns(
            {"direction": position_direction(net_volume), "volume": F.abs(net_volume)}
        )
        self.holdings.replace_days(holdings, day_range.among(self.holdings.days()))

    def print_report(
        self, day_range: DayRange = DayRange(), top_n: int = 2
    ) -> DataFrame:
        """Print the full daily report for closed days in `day_range`, and return the printed CSV as a DataFrame."""
        closed_days = day_range.among(self.prices.days())
        report_df = build_top_weight_report(
            self.holdings.read(closed_days), self.prices.read(closed_days), top_n
        )
        lines = materialize(to_csv_lines(report_df.orderBy(*ACCOUNT_DAY)))
        print_lines(lines, report_df.schema)
        return from_csv_lines(lines, report_df.schema)
