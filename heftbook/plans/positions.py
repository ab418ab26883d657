"""Positions derived from opening holdings and trades.

A *movement* is a signed `volume_change` for an account and instrument at time `ts`. The
functions that build movements support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import LONG, signed_volume
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import format_day, time_literal, with_event_time
from heftbook.operators.joins import lookup_join
from heftbook.operators.running import SUM, running_aggregate
from heftbook.plans.calendar import day_list
from heftbook.sources.schemas import POSITION_KEY


def opening_events(
    opening: DataFrame, session_open: str, keep_sides: bool = False
) -> DataFrame:
    """Convert opening holdings to events at `session_open`. Direction is set to long unless `keep_sides` is true."""
    events = opening.withColumn("ts", time_literal(session_open))
    return events if keep_sides else events.withColumn("direction", F.lit(LONG))


def signed_holdings(holdings: DataFrame) -> DataFrame:
    """Drop holdings with a null key or volume and add `volume_change`, the volume signed by direction."""
    return holdings.filter(all_not_null(*POSITION_KEY, "volume")).withColumn(
        "volume_change", signed_volume("volume")
    )


def opening_movements(
    opening: DataFrame, session_open: str, keep_sides: bool = False
) -> DataFrame:
    """Convert opening holdings to the movements that initialize each position."""
    events = opening_events(opening, session_open, keep_sides)
    return signed_holdings(events).select(*POSITION_KEY, "ts", "volume_change")


def trade_movements(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert trades with a non-null key and volume to movements, one per fill, retaining `extra_cols`."""
    valid_df = with_event_time(
        trades.filter(all_not_null(*POSITION_KEY, "trade_volume"))
    )
    return valid_df.select(
        *POSITION_KEY,
        "ts",
        signed_volume("trade_volume").alias("volume_change"),
        *extra_cols
    )


def movements(
    opening: DataFrame, trades: DataFrame, session_open: str, keep_sides: bool = False
) -> DataFrame:
    """Union the movements from opening holdings and trades."""
    return opening_movements(opening, session_open, keep_sides).unionByName(
        trade_movements(trades)
    )


def current_positions(movements_df: DataFrame) -> DataFrame:
    """Aggregate movements into each position's `total_volume` and latest `ts`."""
    return movements_df.groupBy(*POSITION_KEY).agg(
        F.sum("volume_change").alias("total_volume"), F.max("ts").alias("ts")
    )


def position_changes(movements_df: DataFrame) -> DataFrame:
    """Compute the net `volume_change` and running `total_volume` per position for each second with movements."""
    net_changes = movements_df.groupBy(*POSITION_KEY, "ts").agg(
        F.sum("volume_change").alias("volume_change")
    )
    running_input = net_changes.withColumn("total_volume", F.col("volume_change"))
    return running_aggregate(running_input, POSITION_KEY, ["ts"], {"total_volume": SUM})


def _dated_movements(
    opening: DataFrame, trades: DataFrame, first_day: str
) -> DataFrame:
    """Return movements signed by each row's direction, with their effective date in `since`."""
    opening_changes = signed_holdings(opening).select(
        *POSITION_KEY, F.lit(first_day).alias("since"), "volume_change"
    )
    trade_changes = trade_movements(trades).select(
        *POSITION_KEY,
        F.greatest(format_day("ts"), F.lit(first_day)).alias("since"),
        "volume_change"
    )
    return opening_changes.unionByName(trade_changes)


def end_of_day_positions(
    opening: DataFrame, trades: DataFrame, first_day: str, days: Column
) -> DataFrame:
    """Compute each position's end-of-day `total_volume` per `dt` in the array `days`, from its first movement onward.

    Opening holdings are as of `first_day`. All volumes, including opening holdings, are signed by direction.
    """
    day_window = Window.partitionBy(*POSITION_KEY).orderBy("since")
    intervals = (
        _dated_movements(opening, trades, first_day)
        .groupBy(*POSITION_KEY, "since")
        .agg(F.sum("volume_change").alias("volume_change"))
        .withColumns(
            {
                "total_volume": F.sum("volume_change").over(day_window),
                "until": F.lead("since").over(day_window),
            }
        )
        .withColumn("days", days)
    )

    def is_in_interval(day: Column) -> Column:
        return (day >= F.col("since")) & (
            F.col("until").isNull() | (day < F.col("until"))
        )

    return intervals.select(
        F.explode(F.filter("days", is_in_interval)).alias("dt"),
        *POSITION_KEY,
        "total_volume"
    )


def reconcile(
    opening: DataFrame, trades: DataFrame, holdings: DataFrame, first_day: str
) -> DataFrame:
    """Find mismatches between `end_of_day_positions` and the booked `holdings` from `first_day` onward.

    Only accounts with an opening holding or a trade are compared.
    """
    holdings_in_range = holdings.filter(F.col("dt") >= first_day)
    positions = end_of_day_positions(
        opening, trades, first_day, day_list(holdings_in_range).scalar()
    )
    expected = positions.withColumnRenamed("total_volume", "expected_volume")
    accounts = (
        _dated_movements(opening, trades, first_day).select("account_id").distinct()
    )
    booked = lookup_join(
        signed_holdings(holdings_in_range), accounts, ["account_id"], "left_semi"
    )
    combined = expected.unionByName(
        booked.select(
            "dt", *POSITION_KEY, F.col("volume_change").alias("booked_volume")
        ),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("dt", *POSITION_KEY)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("expected_volume", "booked_volume")
            ]
        )
        .withColumn("difference", F.col("booked_volume") - F.col("expected_volume"))
        .filter(F.col("difference") != 0)
    )
