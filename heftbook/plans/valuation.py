"""End-of-day valuation: closing prices, holding values and the daily top-N weight report.

The report values each holding row independently and ignores its direction. A *position* is the sum
of an account's rows in one instrument.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.amounts import finite_or_null
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import format_day
from heftbook.operators.joins import asof_join, lookup_join
from heftbook.operators.ranking import top_share, top_weights
from heftbook.plans.quotes import last_price, valid_ticks
from heftbook.session import materialize

INSTRUMENT_DAY = ("instrument_id", "dt")
ACCOUNT_DAY = ("dt", "account_id")

REPORT_SCHEMA = "dt string, account_id bigint, top_n_weight double, market_value double"


def filter_day(df: DataFrame, day: str) -> DataFrame:
    """Filter a daily table to the `dt` partition for `day`."""
    return df.filter(F.col("dt") == day)


def closing_prices(prices: DataFrame) -> DataFrame:
    """Return the last quote and the quote count per instrument and day.

    Quotes are ordered by `ts` as a string, then by price. If the last quote has no finite price,
    the close is null; there is no fallback to an earlier quote.
    """
    quote = F.struct("ts", finite_or_null("last_price").alias("last_price"))
    return (
        prices.filter(all_not_null("instrument_id"))
        .groupBy(*INSTRUMENT_DAY)
        .agg(F.max(quote).alias("quote"), F.count("*").alias("n_quotes"))
        .select(*INSTRUMENT_DAY, "quote.last_price", "quote.ts", "n_quotes")
    )


def with_close(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the day's close as `last_price`, dropping rows whose instrument has no quote that day."""
    return lookup_join(
        df, closing_prices(prices).select(*INSTRUMENT_DAY, "last_price"), INSTRUMENT_DAY
    )


def with_holding_value(priced: DataFrame) -> DataFrame:
    """Add `holding_value`, volume times price."""
    return priced.withColumn("holding_value", F.col("volume") * F.col("last_price"))


def holding_values(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Value holdings at the closing price, dropping rows without an account or a quote."""
    return with_holding_value(
        with_close(holdings.filter(all_not_null("account_id")), prices)
    )


def positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate holdings into daily positions, keeping those with a positive `holding_value` at the close."""
    volumes = holdings.groupBy(*ACCOUNT_DAY, "instrument_id").agg(
        F.sum("volume").alias("volume")
    )
    return holding_values(volumes, prices).filter(F.col("holding_value") > 0)


def aggregate_account_values(
    values: DataFrame, n: int, **aggregates: Column
) -> DataFrame:
    """Aggregate valued holdings into `top_n_weight`, `market_value` and any extra `aggregates` per day and account."""
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return top_share(values, ACCOUNT_DAY, "holding_value", n, of_all=extra_aggs).select(
        *ACCOUNT_DAY,
        F.col("share").alias("top_n_weight"),
        F.col("total").alias("market_value"),
        *aggregates,
    )


def build_top_weight_report(
    holdings: DataFrame, prices: DataFrame, n: int = 2
) -> DataFrame:
    """Build the daily report of each account's market value and the weight of its `n` most valuable holdings."""
    return aggregate_account_values(holding_values(holdings, prices), n)


def build_forward_filled_report(
    holdings: DataFrame, prices: DataFrame, n: int = 2
) -> DataFrame:
    """Build the daily report, forward-filling missing prices from the last known close.

    `n_carried` counts the holdings that were priced from an earlier day.
    """
    valid_holdings = holdings.filter(
        all_not_null("account_id", "instrument_id", "volume")
    )
    closes = (
        closing_prices(prices)
        .select(*INSTRUMENT_DAY, "last_price")
        .filter(all_not_null("last_price"))
    )
    priced = asof_join(
        valid_holdings, closes, ["instrument_id"], "dt", "price_dt", blocks=()
    ).filter(all_not_null("last_price"))
    return aggregate_account_values(
        with_holding_value(priced),
        n,
        n_carried=F.count_if(F.col("price_dt") < F.col("dt")),
    )


def build_valuation_statement(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """List every holding row in the report with its closing price, value and weight in the account."""
    values = holding_values(holdings, prices)
    totals = values.groupBy(*ACCOUNT_DAY).agg(F.sum("holding_value").alias("total"))
    return lookup_join(values, totals, ACCOUNT_DAY).select(
        *ACCOUNT_DAY,
        "instrument_id",
        "direction",
        "volume",
        "last_price",
        "holding_value",
        F.try_divide("holding_value", "total").alias("weight"),
    )


def get_top_holdings(holdings: DataFrame, prices: DataFrame, n: int = 2) -> DataFrame:
    """Return the `n` holding rows that make up each account's top-N weight in the report."""
    values = holding_values(holdings, prices)
    ranked = top_weights(
        values, ACCOUNT_DAY, "holding_value", n, ["instrument_id"], "holding_rank"
    )
    return ranked.select(
        *ACCOUNT_DAY, "holding_rank", "instrument_id", "holding_value", "weight"
    )


def find_unpriced_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Find held instruments the report cannot value on each day, with the reason: `no_quote` or `null_close`."""
    joined = lookup_join(
        holdings.filter(all_not_null("instrument_id")),
        closing_prices(prices),
        INSTRUMENT_DAY,
        "left",
    )
    reason = F.when(F.col("n_quotes").isNull(), "no_quote").otherwise("null_close")
    return (
        joined.filter(F.col("last_price").isNull())
        .groupBy("dt", "instrument_id", reason.alias("reason"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.sum("volume").alias("total_volume"),
        )
    )


def find_close_mismatches(
    holdings: DataFrame, prices: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Find instruments whose archived close and last tick differ, or that have only one of them, on days with ticks.

    `value_difference` is the market value that the daily report gains by using the archived close.
    """
    ticks_by_day = valid_ticks(ticks).groupBy(
        "instrument_id", format_day("ts").alias("dt")
    )
    live = materialize(ticks_by_day.agg(last_price().alias("live_close")))
    # Collects only one value per day. A literal list enables partition pruning on both daily tables.
    is_tick_day = F.col("dt").isin(
        [day for (day,) in live.select("dt").distinct().collect()]
    )
    archived = closing_prices(prices.filter(is_tick_day)).withColumnRenamed(
        "last_price", "archived_close"
    )
    held_volumes = (
        holdings.filter(is_tick_day & all_not_null("account_id"))
        .groupBy(*INSTRUMENT_DAY)
        .agg(F.sum("volume").alias("n"))
    )

    mismatches = live.join(archived, list(INSTRUMENT_DAY), "full").filter(
        "NOT archived_close <=> live_close"
    )
    volume = F.zeroifnull("n")
    price_diff = F.zeroifnull("archived_close") - F.zeroifnull("live_close")
    return mismatches.join(held_volumes, list(INSTRUMENT_DAY), "left").select(
        *["dt", "instrument_id", "archived_close", "live_close"],
        volume.alias("held_volume"),
        (volume * price_diff).alias("value_difference"),
    )
