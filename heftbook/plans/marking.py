"""Intraday mark-to-market. Unlike `heftbook.plans.intraday`, each tick revalues all positions in its instrument.

Every position has a new value at every step, so storing spans would not reduce the row count.
Instead, each key's values for a session are packed into a single time series array (a *curve*),
so positions are joined and shuffled once per day rather than once per step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.times import DAY, HOUR, MINUTE, floor_seconds
from heftbook.operators.joins import lookup_join
from heftbook.operators.partitioning import repartition_fully, shard_count, shard_id
from heftbook.plans.intraday import IntradaySettings, session_movements
from heftbook.plans.positions import position_changes
from heftbook.plans.quotes import last_price, valid_ticks
from heftbook.session import materialize, run_concurrently
from heftbook.sources.schemas import POSITION_KEY, SessionFeeds

# A shard's curves are collected into one row, about 0.5 MB at one-minute steps.
POSITIONS_PER_SHARD = 200


@dataclass(frozen=True)
class TradingHours:
    """Session open and close times, in seconds after midnight."""

    open: int
    close: int


REGULAR_HOURS = TradingHours(open=9 * HOUR + 30 * MINUTE, close=15 * HOUR)


def _day_points(
    series: DataFrame,
    keys: Sequence[str],
    latest_agg: Column,
    open_seconds: int,
    step: int,
    n_steps: int,
) -> DataFrame:
    """Collect a sorted `points` array per key and `day`, with the `latest_agg` value of each non-empty `slot`.

    A slot is a step index within the session. Pre-open rows are clamped to the first slot, and
    post-close rows go to an overflow slot after the last.
    """
    epoch_seconds = F.unix_seconds("ts")
    steps_since_open = F.floor(
        (F.pmod(epoch_seconds, F.lit(DAY)) - open_seconds) / step
    ).cast("int")
    slot = F.greatest(F.least(steps_since_open, F.lit(n_steps)), F.lit(0))
    return (
        series.groupBy(
            *keys, floor_seconds(epoch_seconds, DAY).alias("day"), slot.alias("slot")
        )
        .agg(latest_agg.alias("value"))
        .groupBy(*keys, "day")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("points"))
    )


def _session_points(
    day_points: DataFrame, keys: Sequence[str], days: Sequence[int], output_col: str
) -> DataFrame:
    """Return each key's points for all `days` from its first day onward, prepending the forward-filled value."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    closing_value = F.element_at("points", -1)["value"]

    def initial_points(value: Column) -> Column:
        return F.array(F.struct(F.lit(0).alias("slot"), value.alias("value")))

    def is_in_range(day: Column) -> Column:
        return (day >= F.col("day")) & (
            F.col("next_day").isNull() | (day < F.col("next_day"))
        )

    same_day_points = F.concat(initial_points(F.col("opening")), "points")
    points = F.when(F.col("session") == F.col("day"), same_day_points).otherwise(
        initial_points(closing_value)
    )
    return (
        day_points.withColumns(
            {
                "opening": F.lag(closing_value).over(day_window),
                "next_day": F.lead("day").over(day_window),
            }
        )
        .withColumn(
            "session",
            F.explode(F.filter(F.lit(list(days)).cast("array<bigint>"), is_in_range)),
        )
        .select(*keys, F.col("session").alias("day"), points.alias(output_col))
    )


def _forward_fill_points(points_col: str, n_steps: int) -> Column:
    def repeat_until_next(point: Column, index: Column) -> Column:
        next_slot = F.coalesce(F.get(points_col, index + 1)["slot"], F.lit(n_steps))
        return F.array_repeat(point["value"], next_slot - point["slot"])

    return F.flatten(F.transform(points_col, repeat_until_next))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _array_top_n(values: Column | str, n: int) -> Column:
    return F.slice(F.sort_array(values, asc=False), 1, n)


def _shard_metrics(priced: DataFrame, n_steps: int, n: int) -> DataFrame:
    """Compute the `total` and the `n` `largest` position values per account, day, shard and non-empty `slot`."""
    shard_keys = ["account_id", "day", "shard"]
    values = F.zip_with(
        _forward_fill_points("volumes", n_steps),
        _forward_fill_points("prices", n_steps),
        lambda volume, price: volume * price,
    )

    def values_at_slot(slot: Column) -> Column:
        return F.array_compact(F.transform("curves", lambda curve: curve[slot]))

    slot_values = F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(n_steps - 1)), values_at_slot)
    )
    return (
        repartition_fully(
            priced.withColumn("shard", shard_id("instrument_id", "n_shards")),
            *shard_keys
        )
        .groupBy(shard_keys)
        .agg(F.collect_list(values).alias("curves"))
        .select("account_id", "day", slot_values.alias("slot", "values"))
        .filter(F.size("values") > 0)
        .withColumns(
            {"total": _array_sum("values"), "largest": _array_top_n("values", n)}
        )
        .drop("values")
    )


def mark_to_market(
    feeds: SessionFeeds, settings: IntradaySettings, hours: TradingHours = REGULAR_HOURS
) -> DataFrame:
    """Compute each account's market value and top-N concentration at every step of every session with ticks."""
    step, n = settings.step, settings.top_n
    n_steps = (hours.close - hours.open) // step
    if n_steps < 1:
        raise ValueError("the session must be at least one step long")

    def materialize_points(
        series: DataFrame, keys: Sequence[str], latest_agg: Column
    ) -> DataFrame:
        return materialize(
            _day_points(series, keys, latest_agg, hours.open, step, n_steps)
        )

    changes = position_changes(session_movements(feeds, settings))
    volumes, prices = run_concurrently(
        changes.sparkSession,
        lambda: materialize_points(
            changes, POSITION_KEY, F.max_by("total_volume", "ts")
        ),
        lambda: materialize_points(
            valid_ticks(feeds.ticks), ["instrument_id"], last_price()
        ),
    )
    days = [day for (day,) in prices.select("day").distinct().collect()]

    session_volumes = _session_points(volumes, POSITION_KEY, days, "volumes")
    shard_counts = session_volumes.groupBy("account_id", "day").agg(
        shard_count(POSITIONS_PER_SHARD).alias("n_shards")
    )
    session_prices = _session_points(prices, ["instrument_id"], days, "prices")
    priced = lookup_join(
        lookup_join(session_volumes, shard_counts, ["account_id", "day"]),
        session_prices,
        ["instrument_id", "day"],
    )

    # Nearly all accounts fit in one shard, so their metrics need no further shuffle.
    single_shard_metrics = _shard_metrics(
        priced.filter(F.col("n_shards") == 1), n_steps, n
    )
    multi_shard_metrics = (
        _shard_metrics(priced.filter(F.col("n_shards") > 1), n_steps, n)
        .groupBy("account_id", "day", "slot")
        .agg(
            F.sum("total").alias("total"),
            _array_top_n(F.flatten(F.collect_list("largest")), n).alias("largest"),
        )
    )
    return single_shard_metrics.unionByName(multi_shard_metrics).select(
        "account_id",
        F.timestamp_seconds(
            F.col("day") + hours.open + (F.col("slot") + 1) * step
        ).alias("minute_end"),
        F.col("total").alias("market_value"),
        F.try_divide(_array_sum("largest"), "total").alias("concentration"),
    )
