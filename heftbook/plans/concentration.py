"""End-of-day concentration metrics at account, instrument and firm level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import signed_volume, sum_where
from heftbook.functions.nulls import all_not_null
from heftbook.operators.ranking import top_rows, top_share
from heftbook.plans.calendar import trading_days
from heftbook.plans.valuation import ACCOUNT_DAY, positions, with_close
from heftbook.sources.schemas import POSITION_KEY


def filter_held_positions(holdings: DataFrame) -> DataFrame:
    """Return holdings with a non-null position key and a positive volume."""
    return holdings.filter(all_not_null(*POSITION_KEY) & (F.col("volume") > 0))


def concentration_profile(
    holdings: DataFrame, prices: DataFrame, sizes: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute the top-N weight for each N in `sizes` and the Herfindahl index, per day and account."""
    value = F.col("holding_value")
    total = F.col("total")
    summary = top_share(
        positions(holdings, prices),
        ACCOUNT_DAY,
        "holding_value",
        max(sizes),
        of_all=[
            F.count("*").alias("n_positions"),
            F.sum(value * value).alias("squares"),
        ],
        of_top=[sum_where(F.col("rank") <= n, value).alias(f"top{n}") for n in sizes],
    )

    def compute_top_weight(n: int) -> Column:
        # Guard against floating-point error: summing the same values in a different order can change the last digit.
        return F.when(F.col("n_positions") <= n, 1.0).otherwise(
            F.least(F.col(f"top{n}") / total, F.lit(1.0))
        )

    return summary.select(
        *ACCOUNT_DAY,
        "n_positions",
        *[compute_top_weight(n).alias(f"weight_top{n}") for n in sizes],
        (F.col("squares") / total / total).alias("herfindahl"),
    )


def long_short_exposure(
    holdings: DataFrame, prices: DataFrame, n: int = 2
) -> DataFrame:
    """Compute long, short and gross exposure and the top-N gross weight per day and account, netted by instrument."""
    net_positions = (
        holdings.filter(all_not_null("account_id", "volume"))
        .groupBy(*ACCOUNT_DAY, "instrument_id")
        .agg(F.sum(signed_volume("volume")).alias("net_volume"))
    )
    net_volume = F.col("net_volume")
    close = F.col("last_price")
    exposure = F.col("size")
    exposures = (
        with_close(net_positions, prices)
        .filter(close > 0)
        .withColumn("size", F.abs(net_volume) * close)
    )
    side_totals = [
        sum_where(net_volume > 0, exposure).alias("long_value"),
        sum_where(net_volume < 0, exposure).alias("short_value"),
    ]
    return top_share(exposures, ACCOUNT_DAY, "size", n, of_all=side_totals).select(
        *ACCOUNT_DAY,
        "long_value",
        "short_value",
        F.col("total").alias("gross_value"),
        F.col("share").alias(f"gross_weight_top{n}"),
    )


def top_holding_changes(
    holdings: DataFrame, prices: DataFrame, n: int = 2
) -> DataFrame:
    """Return the instruments that `entered` or `left` an account's top `n` positions since the previous trading day."""
    top_instruments = (
        top_rows(
            positions(holdings, prices),
            ACCOUNT_DAY,
            "holding_value",
            n,
            ["instrument_id"],
        )
        .groupBy(*ACCOUNT_DAY)
        .agg(F.collect_list("instrument_id").alias("now"))
    )
    account_window = Window.partitionBy("account_id").orderBy("dt")
    symmetric_diff = F.concat(
        F.array_except("now", "before"), F.array_except("before", "now")
    )
    changes = (
        top_instruments.withColumns(
            {
                "before": F.lag("now").over(account_window),
                "previous_dt": F.lag("dt").over(account_window),
            }
        )
        .join(trading_days(holdings), ["dt", "previous_dt"])
        .withColumn("instrument_id", F.explode(symmetric_diff))
    )
    movement = F.when(
        F.array_contains("now", F.col("instrument_id")), "entered"
    ).otherwise("left")
    return changes.select(*ACCOUNT_DAY, "instrument_id", movement.alias("movement"))


def holder_concentration(holdings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` holders' share of held volume and the largest holder, per day and instrument."""
    keys = ["dt", "instrument_id"]
    holder_volumes = (
        filter_held_positions(holdings)
        .groupBy(*keys, "account_id")
        .agg(F.sum("volume").alias("stake"))
    )
    summary = top_share(
        holder_volumes,
        keys,
        "stake",
        n,
        ties=["account_id"],
        of_all=[F.count("*").alias("n_holders")],
        of_top=[F.min_by("account_id", "rank").alias("largest_holder")],
    )
    return summary.select(
        *keys,
        "n_holders",
        F.col("total").alias("total_volume"),
        F.col("share").alias(f"share_top{n}"),
        "largest_holder",
    )


def firm_concentration(
    holdings: DataFrame, prices: DataFrame, n: int = 10
) -> DataFrame:
    """Compute daily market value and top-N weight across all accounts, by exchange and in total."""
    account_positions = positions(holdings, prices)
    firm_values = account_positions.groupBy("dt", "instrument_id").agg(
        F.sum("holding_value").alias("firm_value")
    )
    instrument = F.col("instrument_id")
    exchange = F.when(
        instrument.contains("."), F.substring_index(instrument, ".", -1)
    ).otherwise("none")
    rollup_rows = firm_values.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    ).withColumn("exchange_code", F.when(F.col("is_total"), "all").otherwise(exchange))
    keys = ["dt", "is_total", "exchange_code"]
    return top_share(
        rollup_rows, keys, "firm_value", n, of_all=[F.count("*").alias("n_instruments")]
    ).select(
        *keys,
        "n_instruments",
        F.col("total").alias("market_value"),
        F.col("share").alias(f"weight_top{n}"),
    )
