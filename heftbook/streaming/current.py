"""Current-state tables maintained by upserts.

The aggregates do not depend on row order, so these jobs need no watermark and include
every row, no matter how late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.operators.joins import lookup_join
from heftbook.operators.ranking import top_share
from heftbook.plans import positions, quotes
from heftbook.plans.intraday import IntradaySettings, session_movements
from heftbook.session import run_concurrently, staged
from heftbook.sources.schemas import POSITION_KEY, TRADES, SessionFeeds
from heftbook.streaming.job import ForeachBatchJob, UpsertJob, union_streams


def track_current_holdings(
    opening: DataFrame, trades: DataFrame, folder: str, settings: IntradaySettings
) -> UpsertJob:
    """Create a job that maintains every account's current position in each instrument."""
    movements_df = positions.movements(
        opening, trades, settings.session_open, settings.signed_opening
    )
    return UpsertJob(
        positions.current_positions(movements_df),
        folder,
        POSITION_KEY,
        **settings.opening_rules,
    )


def track_latest_prices(ticks: DataFrame, folder: str) -> UpsertJob:
    """Create a job that maintains each instrument's latest price. A late tick never overwrites a newer one."""
    return UpsertJob(
        quotes.latest_prices(quotes.valid_ticks(ticks)), folder, ["instrument_id"]
    )


def track_duplicate_fills(trades: DataFrame, folder: str) -> UpsertJob:
    """Create a job that tracks duplicate fills, which match on every field except arrival time.

    A duplicate can arrive at any time, so state retains every distinct fill. Use a new folder to reset the state.
    """
    fill_columns = TRADES.fields.names
    fill_counts_df = trades.groupBy(fill_columns).agg(
        F.count("*").alias("n_copies"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return UpsertJob(fill_counts_df.filter(F.col("n_copies") > 1), folder, fill_columns)


class LiveConcentration(ForeachBatchJob):
    """Maintains each account's market value and top-N concentration at the latest prices.

    Each micro-batch revalues the accounts that traded in it and those holding an instrument with a price update.
    The latter are looked up in `holders`, and position reads are pruned to the affected accounts' buckets.
    """

    HOLDERS_SCHEMA = "account_id bigint, instrument_id string"
    POSITIONS_SCHEMA = f"{HOLDERS_SCHEMA}, total_volume bigint"
    PRICES_SCHEMA = "instrument_id string, last_price double"
    ACCOUNTS_SCHEMA = "account_id bigint, market_value double, concentration double, n_unpriced bigint"

    output_mode = "update"

    def __init__(self, feeds: SessionFeeds, folder: str, settings: IntradaySettings):
        # A single aggregation handles both feeds: rows with a null account_id are instrument prices.
        ticks_df = quotes.valid_ticks(feeds.ticks).select(
            "instrument_id", "ts", "last_price"
        )
        latest_df = (
            session_movements(feeds, settings)
            .unionByName(ticks_df, allowMissingColumns=True)
            .groupBy(*POSITION_KEY)
            .agg(
                F.sum("volume_change").alias("total_volume"),
                quotes.last_price().alias("last_price"),
            )
        )
        malformed_dfs = [
            feed.filter(all_not_null("damage")).select("damage")
            for feed in feeds
            if "damage" in feed.columns
        ]
        super().__init__(
            union_streams(latest_df, *malformed_dfs),
            folder,
            top_n=settings.top_n,
            **settings.opening_rules,
        )
        self.top_n = settings.top_n
        account_key = ["account_id"]
        instrument_key = ["instrument_id"]
        self.positions = self._keyed_table(
            "positions", self.POSITIONS_SCHEMA, POSITION_KEY, bucket_by=account_key
        )
        self.holders = self._keyed_table(
            "holders", self.HOLDERS_SCHEMA, POSITION_KEY, bucket_by=instrument_key
        )
        self.prices = self._keyed_table(
            "prices", self.PRICES_SCHEMA, instrument_key, bucket_by=instrument_key
        )
        self.accounts = self._keyed_table("accounts", self.ACCOUNTS_SCHEMA, account_key)

    def result(self) -> DataFrame:
        return self.accounts.read()

    def _process(self, df: DataFrame, batch_id: int) -> None:
        position_updates_df = df.filter(all_not_null("account_id"))
        price_updates_df = df.filter(~all_not_null("account_id"))
        run_concurrently(
            self.spark,
            lambda: self.positions.merge(position_updates_df, batch_id),
            lambda: self.holders.merge(position_updates_df, batch_id),
            lambda: self.prices.merge(price_updates_df, batch_id),
        )

        affected_df = position_updates_df.select("account_id").union(
            self.holders.lookup(price_updates_df).select("account_id")
        )
        with staged(self.spark, self.positions.lookup(affected_df)) as positions_df:
            priced_df = lookup_join(
                positions_df,
                self.prices.lookup(positions_df),
                ["instrument_id"],
                "left",
            )
            values_df = priced_df.withColumn(
                "value", F.col("total_volume") * F.col("last_price")
            )
            n_unpriced = F.count_if(F.col("value").isNull()).alias("n_unpriced")
            metrics_df = top_share(
                values_df, ["account_id"], "value", self.top_n, of_all=[n_unpriced]
            )
            accounts_df = metrics_df.withColumnsRenamed(
                {"total": "market_value", "share": "concentration"}
            )
            self.accounts.merge(accounts_df, batch_id)
