"""Value change attribution and historical value at risk (VaR) from daily price moves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import round_money
from heftbook.functions.nulls import all_not_null
from heftbook.operators.joins import lookup_join
from heftbook.plans.calendar import day_list, trading_days
from heftbook.plans.valuation import (
    ACCOUNT_DAY,
    INSTRUMENT_DAY,
    closing_prices,
    filter_day,
    positions,
)


def price_moves(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Return `old_close` and `new_close` for instruments with positive closes on consecutive trading days."""
    day_window = Window.partitionBy("instrument_id").orderBy("dt")
    closes = closing_prices(prices).filter(F.col("last_price") > 0).join(days, "dt")
    old_close = F.when(
        F.lag("dt").over(day_window) == F.col("previous_dt"),
        F.lag("last_price").over(day_window),
    )
    moves = closes.select(
        *INSTRUMENT_DAY,
        old_close.alias("old_close"),
        F.col("last_price").alias("new_close"),
    )
    return moves.filter(all_not_null("old_close"))


def value_change_attribution(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Split each account's day-over-day change in market value into price and volume effects."""
    days = trading_days(holdings)
    volume = F.coalesce("volume", F.lit(0))
    zero = F.lit(0)
    # Each holding supplies `new_volume` for its own day and `old_volume` for the next trading day.
    volume_entries = F.array(
        F.struct(F.col("dt"), zero.alias("old_volume"), volume.alias("new_volume")),
        F.struct(
            F.col("next_dt").alias("dt"),
            volume.alias("old_volume"),
            zero.alias("new_volume"),
        ),
    )
    volumes = (
        holdings.filter(all_not_null("account_id"))
        .join(days, "dt")
        .select("account_id", "instrument_id", F.inline(volume_entries))
        .groupBy(*ACCOUNT_DAY, "instrument_id")
        .agg(
            F.sum("old_volume").alias("old_volume"),
            F.sum("new_volume").alias("new_volume"),
        )
    )
    old_volume, new_volume, old_close, new_close = map(
        F.col, ["old_volume", "new_volume", "old_close", "new_close"]
    )
    return (
        lookup_join(volumes, price_moves(prices, days), INSTRUMENT_DAY)
        .groupBy(*ACCOUNT_DAY)
        .agg(
            round_money(F.sum(old_volume * old_close)).alias("start_value"),
            round_money(F.sum(old_volume * (new_close - old_close))).alias(
                "price_effect"
            ),
            round_money(F.sum((new_volume - old_volume) * new_close)).alias(
                "volume_effect"
            ),
        )
    )


def historical_value_at_risk(
    holdings: DataFrame, prices: DataFrame, day: str, confidence: int = 95
) -> DataFrame:
    """Compute each account's worst loss and historical VaR at `confidence` percent for its positions on `day`.

    Each pair of consecutive price dates up to `day` is one scenario. Losses are null if there are no scenarios.
    """
    history = prices.filter(F.col("dt") <= day)
    # The per-instrument and per-account arrays stay small: there is at most one scenario per trading day.
    returns = (
        price_moves(history, trading_days(history))
        .groupBy("instrument_id")
        .agg(
            F.collect_list(
                F.struct(
                    "dt", (F.col("new_close") / F.col("old_close") - 1).alias("move")
                )
            ).alias("moves")
        )
    )
    positions_df = positions(filter_day(holdings, day), filter_day(prices, day)).select(
        "account_id", "instrument_id", "holding_value"
    )
    losses = (
        lookup_join(positions_df, returns, ["instrument_id"])
        .select("account_id", "holding_value", F.inline("moves"))
        .groupBy("account_id", "dt")
        .agg((0 - F.sum(F.col("holding_value") * F.col("move"))).alias("loss"))
        .groupBy("account_id")
        .agg(F.collect_list("loss").alias("losses"))
    )
    accounts = (
        positions_df.groupBy("account_id")
        .agg(F.sum("holding_value").alias("market_value"))
        .join(losses, "account_id", "left")
        .withColumn(
            "n_scenarios", day_list(history).select(F.size("days") - 1).scalar()
        )
    )
    scenario_losses = F.coalesce("losses", F.array())
    zero_padding = F.array_repeat(
        F.lit(0.0), F.col("n_scenarios") - F.size(scenario_losses)
    )
    losses_desc = F.sort_array(F.concat(scenario_losses, zero_padding), asc=False)
    var_rank = F.ceil(F.col("n_scenarios") * (100 - confidence) / 100).cast("int")
    return accounts.select(
        "account_id",
        "market_value",
        F.get(losses_desc, 0).alias("worst_loss"),
        F.get(losses_desc, var_rank - 1).alias(f"loss_{confidence}"),
    )
