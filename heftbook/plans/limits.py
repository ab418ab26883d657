"""Concentration limits: breach detection, breach duration and target weights that restore compliance."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import sum_where
from heftbook.functions.nulls import all_not_null
from heftbook.operators.joins import lookup_join
from heftbook.operators.ranking import top_rows
from heftbook.plans.calendar import trading_days
from heftbook.plans.valuation import (
    ACCOUNT_DAY,
    INSTRUMENT_DAY,
    closing_prices,
    positions,
    aggregate_account_values,
    build_top_weight_report,
    with_holding_value,
)
from heftbook.session import materialize

WEIGHT_LIMIT = 0.8
# Prevents floating-point error from turning a weight exactly at the limit into a breach.
_ROUNDING_MARGIN = 1e-9


def is_breach(weight: Column, limit: float = WEIGHT_LIMIT) -> Column:
    """Return whether a top-N weight exceeds the limit."""
    return weight > limit + _ROUNDING_MARGIN


def daily_weights(holdings: DataFrame, prices: DataFrame, n: int = 2) -> DataFrame:
    """Return the daily report's non-null top-N `weight` per day and account."""
    report = build_top_weight_report(holdings, prices, n)
    return report.select(*ACCOUNT_DAY, F.col("top_n_weight").alias("weight")).filter(
        all_not_null("weight")
    )


def breach_episodes(
    holdings: DataFrame, prices: DataFrame, n: int = 2, limit: float = WEIGHT_LIMIT
) -> DataFrame:
    """Return one row per run of consecutive trading days on which an account's top-N weight exceeded the limit."""
    breaches = daily_weights(holdings, prices, n).filter(
        is_breach(F.col("weight"), limit)
    )
    # Gaps and islands: day number minus row number stays constant only across consecutive breach days.
    episode_id = F.col("day_number") - F.row_number().over(
        Window.partitionBy("account_id").orderBy("day_number")
    )
    return (
        breaches.join(trading_days(holdings), "dt")
        .withColumn("run", episode_id)
        .groupBy("account_id", "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("n_days"),
            F.max("weight").alias("peak_weight"),
            F.bool_or(F.col("next_dt").isNull()).alias("ongoing"),
        )
        .drop("run")
    )


def breach_causes(
    holdings: DataFrame, prices: DataFrame, n: int = 2, limit: float = WEIGHT_LIMIT
) -> DataFrame:
    """Attribute a `cause` to each breach by an account that was within the limit on the previous trading day.

    `untraded_weight` is the counterfactual weight with the previous day's holdings. The first matching cause applies:

    * `holdings` if `untraded_weight` is within the limit;
    * `unpriced` if one of those holdings had a value but now has no closing price;
    * `prices` otherwise.
    """
    closes = materialize(closing_prices(prices))
    account_window = Window.partitionBy("account_id").orderBy("dt")
    previous_weight = F.when(
        F.lag("dt").over(account_window) == F.col("previous_dt"),
        F.lag("weight").over(account_window),
    )
    weights = daily_weights(holdings, closes, n).join(trading_days(holdings), "dt")
    is_new_breach = is_breach(F.col("weight"), limit) & ~is_breach(
        F.col("previous_weight"), limit
    )
    breaches = materialize(
        weights.withColumn("previous_weight", previous_weight).filter(is_new_breach)
    )

    # Revalue only the accounts with a new breach.
    previous_day_renames = {"dt": "previous_dt", "last_price": "previous_close"}
    breach_days = breaches.select(*ACCOUNT_DAY, "previous_dt")
    price_lookup = closes.select(*INSTRUMENT_DAY, "last_price")
    previous_holdings = lookup_join(
        holdings.withColumnsRenamed(previous_day_renames),
        breach_days,
        ["account_id", "previous_dt"],
    )
    previous_holdings = lookup_join(
        previous_holdings,
        price_lookup.withColumnsRenamed(previous_day_renames),
        ["instrument_id", "previous_dt"],
        "left",
    )
    revalued = with_holding_value(
        lookup_join(previous_holdings, price_lookup, INSTRUMENT_DAY, "left")
    )
    newly_unpriced = F.bool_or(
        all_not_null("volume", "previous_close") & ~all_not_null("last_price")
    )
    counterfactual = aggregate_account_values(
        revalued, n, lost_close=newly_unpriced
    ).withColumnRenamed("top_n_weight", "untraded_weight")
    cause = F.when(~is_breach(F.col("untraded_weight"), limit), "holdings").when(
        F.col("lost_close"), "unpriced"
    )
    return breaches.join(counterfactual, list(ACCOUNT_DAY)).select(
        *ACCOUNT_DAY,
        "previous_weight",
        "weight",
        "untraded_weight",
        cause.otherwise("prices").alias("cause"),
    )


def capped_weights(
    holdings: DataFrame, prices: DataFrame, cap: float = 0.25
) -> DataFrame:
    """Compute each position's current `weight` and a `target_weight` such that no position in the account exceeds `cap`.

    Excess weight is redistributed pro rata across the other positions. Accounts with too few
    positions to satisfy the cap get equal weights.

    The solution is closed-form. If the k largest positions are capped, the others are scaled by
    (1 - k * cap) / their sum. Fewer than 1 / cap positions can be reduced, and the correct scale is
    the maximum over those few values of k.
    """
    if not 0 < cap < 1:
        raise ValueError(f"the cap must lie between 0 and 1, not {cap}")
    max_capped = ceil(1 / cap) - 1
    position_keys = [*ACCOUNT_DAY, "instrument_id"]
    value = F.col("holding_value")

    account_positions = positions(holdings, prices).select(*position_keys, value)
    top_positions = top_rows(
        account_positions, ACCOUNT_DAY, "holding_value", max_capped, ["instrument_id"]
    ).select(*position_keys, "rank")
    # Sum the remaining positions directly: subtracting from the total loses precision when one position dominates.
    rank = F.coalesce("rank", F.lit(max_capped + 1))
    tail_sums = (
        account_positions.join(top_positions, position_keys, "left")
        .groupBy(*ACCOUNT_DAY)
        .agg(
            F.greatest(F.lit(cap), 1 / F.count("*")).alias("cap"),
            *[
                sum_where(rank > k, value).alias(f"rest{k}")
                for k in range(max_capped + 1)
            ],
        )
    )
    scale = F.greatest(
        *[F.try_divide(1 - k * F.col("cap"), f"rest{k}") for k in range(max_capped + 1)]
    )
    account_scales = tail_sums.select(
        *ACCOUNT_DAY, "cap", F.col("rest0").alias("total"), scale.alias("scale")
    )
    return lookup_join(account_positions, account_scales, ACCOUNT_DAY).select(
        *position_keys,
        (value / F.col("total")).alias("weight"),
        F.least("cap", value * F.col("scale")).alias("target_weight"),
    )
