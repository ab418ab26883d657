"""Prices from the live tick feed.

When an instrument has several ticks in the same second, the highest price is used, so results
do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import is_finite
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, window_start, with_event_time


def is_valid_tick() -> Column:
    """Check that a tick has an instrument and a finite price. Zero and negative prices are valid."""
    return all_not_null("instrument_id") & is_finite("last_price")


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks that pass `is_valid_tick` and have a valid event time."""
    return with_event_time(ticks.filter(is_valid_tick()))


def positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with a positive price."""
    return valid_ticks(ticks.filter(F.col("last_price") > 0))


def first_price() -> Column:
    """Return an aggregate expression for the price at the earliest `ts`."""
    return F.max(F.struct(-F.unix_seconds("ts"), "last_price"))["last_price"]


def last_price(among: Column | None = None) -> Column:
    """Return an aggregate expression for the price at the latest `ts`, optionally filtering ticks by `among`."""
    tick = F.struct("ts", "last_price")
    return F.max(tick if among is None else F.when(among, tick))["last_price"]


def per_second_prices(quotes: DataFrame) -> DataFrame:
    """Downsample to one price per instrument and second, capping each instrument at 86,400 rows per day."""
    return quotes.groupBy("instrument_id", "ts").agg(
        F.max("last_price").alias("last_price")
    )


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Return each instrument's latest price and its `ts`."""
    return quotes.groupBy("instrument_id").agg(
        last_price().alias("last_price"), F.max("ts").alias("ts")
    )


def price_versions(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per instrument and constant-price interval [`valid_from`, `valid_to`).

    The current version has a null `valid_to`. Versions are computed within each day first; only
    each day's first and last versions are then shuffled by instrument and merged across days.
    """
    day_window = Window.partitionBy("instrument_id", "day").orderBy("valid_from")
    price = F.col("last_price")
    daily_versions = (
        per_second_prices(quotes)
        .select(
            "instrument_id",
            window_start("ts", DAY).alias("day"),
            F.col("ts").alias("valid_from"),
            price,
        )
        .withColumn("price_before", F.lag(price).over(day_window))
        .filter(~price.eqNullSafe(F.col("price_before")))
        .withColumn("valid_to", F.lead("valid_from").over(day_window))
    )
    is_interior = all_not_null("price_before", "valid_to")

    asc_window = Window.partitionBy("instrument_id").orderBy("valid_from")
    desc_window = Window.partitionBy("instrument_id").orderBy(F.desc("valid_from"))
    next_change = F.when(
        F.lead(price).over(asc_window) != price, F.lead("valid_from").over(asc_window)
    )
    is_continuation = F.col("price_before").isNull() & price.eqNullSafe(
        F.lag(price).over(asc_window)
    )
    boundary_versions = (
        daily_versions.filter(~is_interior)
        .withColumns(
            {
                "valid_to": F.coalesce("valid_to", next_change),
                "continues": is_continuation,
            }
        )
        .withColumn("valid_to", F.last("valid_to", ignorenulls=True).over(desc_window))
        .filter(~F.col("continues"))
    )
    columns = ["instrument_id", "valid_from", "valid_to", "last_price"]
    return (
        daily_versions.filter(is_interior)
        .select(columns)
        .unionByName(boundary_versions.select(columns))
    )
