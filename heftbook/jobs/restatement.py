"""Publish the daily report right after market close, then restate it once late ticks have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import time_literal
from heftbook.operators.joins import lookup_join
from heftbook.plans.quotes import last_price, valid_ticks
from heftbook.plans.valuation import (
    filter_day,
    aggregate_account_values,
    with_holding_value,
)
from heftbook.session import staged
from heftbook.sources.tables import KeyedTable

SCHEMA = "account_id bigint, top_n_weight double, market_value double, restated boolean"
_EARLY_VERSION = 0


class RestatedReport:
    """The report for `day`, stored under `folder`, with closing prices taken from the tick feed.

    The preliminary report uses the ticks that arrived by the `cutoff` time on that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day: str,
        cutoff: str = "15:00:05",
        n: int = 2,
    ):
        self.table = KeyedTable(spark, f"{folder}/{day}", SCHEMA, ["account_id"])
        self.day = day
        self.n = n
        self._is_early = F.col("arrived_at") <= time_literal(f"{day} {cutoff}")

    def publish(self, holdings: DataFrame, ticks: DataFrame) -> None:
        """Write the preliminary report using closing prices as of the cutoff. No-op if already published."""
        early_ticks = self._of_day(ticks).filter(self._is_early)
        closing_prices = early_ticks.groupBy("instrument_id").agg(
            last_price().alias("last_price")
        )
        self.table.merge(
            self._report(self._held(holdings), closing_prices, restated=False),
            _EARLY_VERSION,
        )

    def correct(self, holdings: DataFrame, ticks: DataFrame) -> None:
        """Upsert the accounts that hold an instrument whose closing price changed after the cutoff."""
        latest_version = self.table.latest_version()
        if latest_version is None:
            raise RuntimeError(
                f"the report of {self.day} has to be published before it is corrected"
            )
        is_revised = ~last_price().eqNullSafe(last_price(among=self._is_early))
        by_instrument = self._of_day(ticks).groupBy("instrument_id")
        final_prices = by_instrument.agg(
            last_price().alias("last_price"), is_revised.alias("revised")
        )
        with staged(self.table.spark, final_prices) as closing_prices:
            day_holdings = self._held(holdings)
            affected_accounts = (
                day_holdings.join(
                    closing_prices.filter("revised"), "instrument_id", "left_semi"
                )
                .select("account_id")
                .distinct()
            )
            to_revalue = lookup_join(
                day_holdings, affected_accounts, ["account_id"], "left_semi"
            )
            self.table.merge(
                self._report(to_revalue, closing_prices, restated=True),
                latest_version + 1,
            )

    def _of_day(self, ticks: DataFrame) -> DataFrame:
        return valid_ticks(ticks.filter(F.col("ts").startswith(self.day)))

    def _held(self, holdings: DataFrame) -> DataFrame:
        return filter_day(holdings, self.day).filter(
            all_not_null("account_id", "volume")
        )

    def _report(
        self, holdings: DataFrame, closing_prices: DataFrame, restated: bool
    ) -> DataFrame:
        valued_holdings = with_holding_value(
            lookup_join(holdings, closing_prices, ["instrument_id"])
        )
        return aggregate_account_values(valued_holdings, self.n).withColumn(
            "restated", F.lit(restated)
        )
