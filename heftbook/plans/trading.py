"""Trade analytics: order fills, turnover, slippage and profit and loss (P&L)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.amounts import (
    LONG,
    SHORT,
    is_positive,
    round_money,
    signed_volume,
    sum_where,
)
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import (
    MINUTE,
    SECOND,
    date_of,
    seconds_between,
    window_start,
    with_event_time,
)
from heftbook.operators import spans
from heftbook.operators.joins import asof_join, band_join, lookup_join
from heftbook.operators.running import SUM, running_aggregate
from heftbook.plans.positions import signed_holdings
from heftbook.plans.quotes import (
    first_price,
    last_price,
    positive_ticks,
    per_second_prices,
    valid_ticks,
)
from heftbook.sources.schemas import POSITION_KEY, SessionFeeds

FILL_COLUMNS = ("account_id", "order_id", "instrument_id", "ts", "trade_price")


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return buys and sells with an account, an instrument, a positive volume and price, and a valid event time."""
    is_valid = (
        F.col("direction").isin(LONG, SHORT)
        & (F.col("trade_volume") > 0)
        & is_positive("trade_price")
    )
    return with_event_time(trades.filter(all_not_null(*POSITION_KEY) & is_valid))


def _trade_amount() -> Column:
    return F.col("trade_volume") * F.col("trade_price")


def order_fills(trades: DataFrame) -> DataFrame:
    """Aggregate each order's fills into total volume, volume-weighted average price and first and last timestamps."""
    return (
        valid_trades(trades.filter(all_not_null("order_id")))
        .groupBy("account_id", "order_id", "instrument_id", "direction")
        .agg(
            F.count("*").alias("n_fills"),
            F.sum("trade_volume").alias("filled_volume"),
            (F.sum(_trade_amount()) / F.sum("trade_volume")).alias("average_price"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def cumulative_turnover(trades: DataFrame, step: int = MINUTE) -> DataFrame:
    """Compute each account's day-to-date fills, volume and amount at every step from its first trade to midnight."""
    metrics = {
        "n_fills": F.count("*"),
        "traded_volume": F.sum("trade_volume"),
        "traded_amount": F.sum(_trade_amount()),
    }
    per_step = (
        valid_trades(trades)
        .groupBy("account_id", window_start("ts", step).alias("ts"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    cumulative = spans.cumulative_windows(
        per_step, ["account_id"], "ts", step, **{name: F.sum(name) for name in metrics}
    )
    return spans.explode_steps(cumulative, ["account_id"], step, "minute_end").select(
        "account_id", "minute_end", *metrics
    )


def slippage(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each account's daily slippage against the market price as of each fill."""
    fills = valid_trades(trades).select(
        *POSITION_KEY,
        "ts",
        "trade_price",
        signed_volume("trade_volume").alias("bought")
    )
    quoted_fills = asof_join(
        fills,
        per_second_prices(positive_ticks(ticks)),
        ["instrument_id"],
        "ts",
        "quote_ts",
    )
    return quoted_fills.groupBy("account_id", date_of("ts").alias("trade_date")).agg(
        F.count("*").alias("n_fills"),
        F.count("last_price").alias("n_quoted"),
        round_money(
            F.sum(F.col("bought") * (F.col("trade_price") - F.col("last_price")))
        ).alias("slippage"),
        F.max(seconds_between("quote_ts", "ts")).alias("max_quote_age"),
    )


def fills_with_nearby_ticks(
    trades: DataFrame, ticks: DataFrame, tolerance: int = SECOND
) -> DataFrame:
    """Return fills that have ticks within +/- `tolerance` seconds, with the tick count and price range."""
    fills = with_event_time(trades.filter(all_not_null("instrument_id"))).select(
        *FILL_COLUMNS
    )
    tick_stats = (
        valid_ticks(ticks)
        .groupBy("instrument_id", "ts")
        .agg(
            F.count("*").alias("n"),
            F.min("last_price").alias("low"),
            F.max("last_price").alias("high"),
        )
    )
    agg_exprs = [
        F.sum("n").alias("n_ticks"),
        F.min("low").alias("low_price"),
        F.max("high").alias("high_price"),
    ]
    matched = band_join(
        fills, tick_stats, ["instrument_id"], "ts", tolerance, *agg_exprs
    )
    return matched.select(*FILL_COLUMNS, "n_ticks", "low_price", "high_price")


def marked_profit(feeds: SessionFeeds) -> DataFrame:
    """Compute each account's P&L from opening positions and trades, marked to market at the latest prices."""
    volume_change = signed_volume("trade_volume")
    zero = F.lit(0)
    opening_positions = signed_holdings(feeds.opening).select(
        *POSITION_KEY,
        F.col("volume_change").alias("opened"),
        zero.alias("bought"),
        zero.alias("paid")
    )
    net_trades = (
        valid_trades(feeds.trades)
        .groupBy(*POSITION_KEY)
        .agg(
            zero.alias("opened"),
            F.sum(volume_change).alias("bought"),
            F.sum(volume_change * F.col("trade_price")).alias("paid"),
        )
    )
    quotes = positive_ticks(feeds.ticks)
    marks = quotes.groupBy("instrument_id").agg(
        first_price().alias("first"), last_price().alias("last")
    )
    start_value = F.sum(F.col("opened") * F.col("first"))
    end_value = F.sum((F.col("opened") + F.col("bought")) * F.col("last"))
    return (
        lookup_join(opening_positions.unionByName(net_trades), marks, ["instrument_id"])
        .groupBy("account_id")
        .agg(
            round_money(start_value).alias("start_value"),
            round_money(F.sum("paid")).alias("net_bought"),
            round_money(end_value).alias("end_value"),
            round_money(end_value - start_value - F.sum("paid")).alias("profit"),
        )
    )


def fifo_profit(trades: DataFrame) -> DataFrame:
    """Compute realized P&L per position using first-in, first-out (FIFO) lot matching.

    No queue of lots is needed. If m shares are matched, they are the first m bought and the first m
    sold, so a running total of shares on each side determines how much of each lot is matched.
    """
    side_keys = [*POSITION_KEY, "is_buy"]
    order_cols = ["ts", "arrived_at", "trade_price"]
    is_buy, shares = F.col("is_buy"), F.col("shares")
    lots = (
        valid_trades(trades)
        .withColumn("is_buy", F.col("direction") == LONG)
        .groupBy(*side_keys, *order_cols)
        .agg(F.sum("trade_volume").alias("shares"))
    )
    buy_volume = sum_where(is_buy, shares)
    sell_volume = sum_where(~is_buy, shares)
    volumes = lots.groupBy(*POSITION_KEY).agg(
        F.least(buy_volume, sell_volume).alias("matched_volume"),
        (buy_volume - sell_volume).alias("open_volume"),
    )

    cumulative_lots = running_aggregate(
        lots.withColumn("shares_so_far", shares),
        side_keys,
        order_cols,
        {"shares_so_far": SUM},
        blocks=[MINUTE],
    )
    remaining_to_match = F.col("matched_volume") - (F.col("shares_so_far") - shares)
    matched_shares = F.greatest(F.least(shares, remaining_to_match), F.lit(0))
    proceeds = F.when(is_buy, -matched_shares).otherwise(matched_shares) * F.col(
        "trade_price"
    )
    return (
        lookup_join(cumulative_lots, volumes, POSITION_KEY)
        .groupBy(*POSITION_KEY, "matched_volume", "open_volume")
        .agg(round_money(F.sum(proceeds)).alias("realized_profit"))
    )
