"""Streaming market and trading analytics: windowed aggregations and off-market trade detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.amounts import is_positive
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import HOUR, MINUTE, SECOND, Period, with_event_time
from heftbook.operators.joins import band_join
from heftbook.operators.ranking import top_weights
from heftbook.plans.quality import LATENESS_TOLERANCE
from heftbook.plans.quotes import first_price, last_price, positive_ticks, valid_ticks
from heftbook.plans.sketches import distinct_estimate
from heftbook.plans.trading import FILL_COLUMNS
from heftbook.session import run_concurrently
from heftbook.sources.schemas import POSITION_KEY
from heftbook.streaming.clock import Clock
from heftbook.streaming.job import AppendJob, ForeachBatchJob, OrderedJob, Stretch


def _window(length: int) -> Column:
    return F.window("ts", f"{length} seconds")


def build_price_bars(
    ticks: DataFrame,
    folder: str,
    length: int = MINUTE,
    tolerance: int = LATENESS_TOLERANCE,
) -> AppendJob:
    """Aggregate ticks into OHLC bars, writing each finalized bar exactly once."""
    clock = Clock(ticks.sparkSession, folder, tolerance, length)
    aggregations = {
        "open_price": first_price(),
        "high_price": F.max("last_price"),
        "low_price": F.min("last_price"),
        "close_price": last_price(),
        "n_ticks": F.count("*"),
    }
    bars = (
        clock.watermarked(
            valid_ticks(ticks).select("instrument_id", "ts", "last_price")
        )
        .groupBy("instrument_id", _window(length))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    minute_end = clock.true_time("window.end").alias("minute_end")
    return AppendJob(
        bars.select("instrument_id", minute_end, *aggregations),
        folder,
        clock,
        length=length,
    )


def estimate_active_accounts(
    trades: DataFrame,
    folder: str,
    length: int = HOUR,
    tolerance: int = LATENESS_TOLERANCE,
) -> AppendJob:
    """Count trades and approximate the distinct accounts and positions per finalized window, using fixed-size state."""
    clock = Clock(trades.sparkSession, folder, tolerance, length)
    activity = (
        clock.watermarked(
            with_event_time(trades.filter(all_not_null(*POSITION_KEY))).select(
                *POSITION_KEY, "ts"
            )
        )
        .groupBy(_window(length))
        .agg(
            F.count("*").alias("n_trades"),
            distinct_estimate("account_id").alias("n_accounts"),
            distinct_estimate(F.xxhash64(*POSITION_KEY)).alias("n_positions"),
        )
        .select(
            clock.true_time("window.end").alias("hour_end"),
            "n_trades",
            "n_accounts",
            "n_positions",
        )
    )
    return AppendJob(activity, folder, clock, length=length)


class OffMarketTrades(OrderedJob):
    """Checks each fill once, when the next `reach` seconds are finalized, and appends off-market fills to `table`.

    Only the last few seconds of rows are retained between micro-batches, regardless of backlog size.
    A fill that arrives after its check was due is dropped, because its ticks have been evicted. Late ticks
    still apply to fills that have not been checked yet.
    """

    def __init__(
        self,
        trades: DataFrame,
        ticks: DataFrame,
        folder: str,
        reach: int,
        tolerance: int,
    ):
        valid_trades = trades.filter(
            all_not_null("instrument_id") & is_positive("trade_price")
        )
        fills = with_event_time(valid_trades).select(*FILL_COLUMNS)
        quotes = positive_ticks(ticks).select("instrument_id", "ts", "last_price")
        super().__init__(
            [fills, quotes], folder, tolerance, "ts", Period(SECOND), reach=reach
        )
        self.reach = reach
        self.recent = self._working_table("recent", self._waiting.schema)
        self.table = self._append_table(
            "table", f"{fills.schema.toDDL()}, low_price double, high_price double"
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _advance(self, rows: DataFrame, interval: Stretch) -> None:
        start = interval.start
        end = interval.end
        reach = self.reach
        events = rows.unionByName(self.recent.read(before=end))
        seconds = F.unix_seconds("ts")
        is_fill = all_not_null("trade_price")
        ready_fills = events.filter(
            is_fill & (seconds >= start - reach) & (seconds < end - reach)
        ).select(*FILL_COLUMNS)
        ticks = events.filter(all_not_null("last_price")).select(
            "instrument_id", "ts", "last_price"
        )
        price_bounds = F.min("last_price").alias("low_price"), F.max(
            "last_price"
        ).alias("high_price")
        matched = band_join(
            ready_fills, ticks, ["instrument_id"], "ts", reach, *price_bounds
        )
        should_retain = seconds >= end - F.when(is_fill, reach).otherwise(2 * reach)
        run_concurrently(
            self.spark,
            lambda: self.table.append(
                matched.filter("trade_price < low_price OR trade_price > high_price"),
                end,
            ),
            lambda: self.recent.replace(events.filter(should_retain), end),
        )


def flag_off_market_trades(
    trades: DataFrame,
    ticks: DataFrame,
    folder: str,
    reach: int = SECOND,
    tolerance: int = LATENESS_TOLERANCE,
) -> OffMarketTrades:
    """Flag fills priced outside the min/max of their instrument's ticks within `reach` seconds."""
    return OffMarketTrades(trades, ticks, folder, reach, tolerance)


class MostTraded(ForeachBatchJob):
    """Computes the top `n` instruments by traded volume in each finalized window, with their volume share.

    State holds one sum per window and instrument. All sums for a window are emitted in the same
    micro-batch, where they are ranked without shuffling the whole window to a single task.
    """

    SCHEMA = "minute_end timestamp, volume_rank int, instrument_id string, traded_volume bigint, volume_share double"

    def __init__(
        self,
        trades: DataFrame,
        folder: str,
        n: int = 10,
        length: int = MINUTE,
        tolerance: int = LATENESS_TOLERANCE,
    ):
        clock = Clock(trades.sparkSession, folder, tolerance, length)
        valid_trades = with_event_time(
            trades.filter(all_not_null("instrument_id") & (F.col("trade_volume") > 0))
        )
        volumes = (
            clock.watermarked(
                valid_trades.select("instrument_id", "ts", "trade_volume")
            )
            .groupBy("instrument_id", _window(length))
            .agg(F.sum("trade_volume").alias("traded_volume"))
            .select(
                clock.true_time("window.end").alias("minute_end"),
                "instrument_id",
                "traded_volume",
            )
        )
        super().__init__(volumes, folder, clock, n=n, length=length)
        self.n = n
        self.table = self._append_table("table", self.SCHEMA)

    def result(self) -> DataFrame:
        return self.table.read()

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        ranked = top_weights(
            rows,
            ["minute_end"],
            "traded_volume",
            self.n,
            ["instrument_id"],
            "volume_rank",
        )
        self.table.append(ranked.withColumnRenamed("weight", "volume_share"), batch_id)
