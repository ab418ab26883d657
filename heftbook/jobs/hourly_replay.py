"""Rebuild the streaming job's two hourly outputs in batch, for backfills or outage recovery."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.times import format_day
from heftbook.jobs.dates import DayRange
from heftbook.plans.intraday import (
    IntradaySettings,
    session_snapshots,
    window_weights_and_values,
)
from heftbook.session import run_concurrently, staged
from heftbook.sources.schemas import SessionFeeds
from heftbook.sources.tables import DayTable


class HourlyTables(NamedTuple):
    """The weight and market value tables, each partitioned by window start date."""

    weights: DayTable
    market_values: DayTable

    def read(self) -> DataFrame:
        """Read both tables and join them on account and timestamp."""
        return (
            self.weights.read()
            .drop("dt")
            .join(self.market_values.read().drop("dt"), ["account_id", "ts"])
        )


def replay_hourly(
    feeds: SessionFeeds,
    output_path: str,
    settings: IntradaySettings,
    day_range: DayRange = DayRange(),
) -> HourlyTables:
    """Write `output_path`/weights and `output_path`/market_values, overwriting only the partitions in `day_range`."""
    spark = feeds.trades.sparkSession

    def make_table(name: str, metric_col: str) -> DayTable:
        return DayTable(
            spark,
            f"{output_path}/{name}",
            f"account_id bigint, ts timestamp, {metric_col} double, dt string",
        )

    tables = HourlyTables(
        make_table("weights", settings.weight_column),
        make_table("market_values", "market_value"),
    )
    metrics_df = window_weights_and_values(session_snapshots(feeds, settings), settings)
    day = format_day(F.timestamp_seconds(F.unix_seconds("ts") - settings.window))
    with staged(
        spark,
        metrics_df.withColumn("dt", day)
        .filter(day_range.holds(F.col("dt")))
        .hint("rebalance", "dt"),
    ) as staged_df:
        run_concurrently(
            spark,
            lambda: tables.weights.replace_days(
                staged_df, day_range.among(tables.weights.days())
            ),
            lambda: tables.market_values.replace_days(
                staged_df, day_range.among(tables.market_values.days())
            ),
        )
    return tables
