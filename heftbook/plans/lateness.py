"""Impact of late-arriving trades and ticks on hourly market values.

A *rule* defines how late rows are handled. It returns the trade movements and valid ticks, each with
an effective time `counts_from`: the row's own `ts` if it is on time, and null if it is dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import with_event_time
from heftbook.operators.joins import asof_join, lookup_join
from heftbook.operators.running import MAX
from heftbook.plans.intraday import (
    IntradaySettings,
    snapshot_spans,
    window_market_values,
)
from heftbook.plans.positions import (
    opening_movements,
    position_changes,
    trade_movements,
)
from heftbook.plans.quality import arrival_lags, union_tables
from heftbook.plans.quotes import valid_ticks
from heftbook.session import materialize
from heftbook.sources.schemas import SessionFeeds

LatenessRule = Callable[[SessionFeeds, IntradaySettings], tuple[DataFrame, DataFrame]]


def dropped_when_behind(
    feeds: SessionFeeds, settings: IntradaySettings
) -> tuple[DataFrame, DataFrame]:
    """Apply the strictest rule: drop rows that lag their feed's latest event time by more than the tolerance."""

    def add_effective_time(rows: DataFrame, feed: DataFrame) -> DataFrame:
        late_rows = arrival_lags(
            with_event_time(feed.select("ts", "arrived_at"))
        ).filter(F.col("lag") > settings.tolerance)
        with_lag = lookup_join(
            rows, materialize(late_rows), ["arrived_at", "ts"], "left"
        )
        return with_lag.withColumn(
            "counts_from", F.when(~all_not_null("lag"), F.col("ts"))
        )

    movements = trade_movements(feeds.trades, "arrived_at")
    ticks = valid_ticks(feeds.ticks)
    return add_effective_time(movements, feeds.trades), add_effective_time(
        ticks, feeds.ticks
    )


def carried_when_closed(
    feeds: SessionFeeds, settings: IntradaySettings
) -> tuple[DataFrame, DataFrame]:
    """Apply the hourly streaming job's rule: defer rows in a closed period to the start of the first open period.

    Assumes the job triggers on every arrival. Longer micro-batches can only delay when periods close.
    """
    periods = settings.window_periods
    event_seconds = F.unix_seconds("ts")
    period_end = periods.start_of(event_seconds) + periods.length
    sources = {
        "moves": trade_movements(feeds.trades, "arrived_at"),
        "ticks": valid_ticks(feeds.ticks),
    }

    # This aggregation leaves only a few rows per period, regardless of feed size.
    first_arrivals = (
        union_tables(
            {name: feed.select("ts", "arrived_at") for name, feed in sources.items()}
        )
        .groupBy(
            "source_table",
            periods.start_of(event_seconds - settings.tolerance).alias("passed"),
            period_end.alias("own"),
        )
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("bound", F.explode(F.array("passed", "own")))
    )
    is_watermark = F.col("bound") == F.col("passed")
    bound_desc_window = Window.orderBy(F.desc("bound"))
    watermark_passed_at = {
        name: F.min(
            F.when(is_watermark & (F.col("source_table") == name), F.col("arrived_at"))
        ).over(bound_desc_window)
        for name in sources
    }
    closed_bounds = first_arrivals.withColumns(watermark_passed_at).filter(
        all_not_null(*sources)
    )
    close_times = materialize(
        closed_bounds.select(
            "bound", F.greatest(*sources).alias("closed_at")
        ).distinct()
    )

    def add_effective_time(feed: DataFrame) -> DataFrame:
        with_closed_at = lookup_join(
            feed.withColumn("bound", period_end), close_times, ["bound"], "left"
        )
        with_close_times = with_closed_at.withColumn(
            "closings", close_times.agg(F.collect_list(F.struct("*"))).scalar()
        )
        closed_periods = F.filter(
            "closings", lambda period: period["closed_at"] < F.col("arrived_at")
        )
        first_open_start = F.when(
            F.col("closed_at") < F.col("arrived_at"),
            F.array_max(closed_periods["bound"]),
        )
        return with_close_times.withColumn(
            "counts_from", F.coalesce(F.timestamp_seconds(first_open_start), "ts")
        )

    return add_effective_time(sources["moves"]), add_effective_time(sources["ticks"])


def late_row_impact(
    feeds: SessionFeeds, settings: IntradaySettings, rule: LatenessRule
) -> DataFrame:
    """Compare each window's `market_value` from all rows with its `on_time_value` under a lateness `rule`.

    Both are computed in one valuation by duplicating each account and applying the rule to the copy (`is_twin`).
    """
    trades, ticks = rule(feeds, settings)
    opening = opening_movements(
        feeds.opening, settings.session_open, settings.signed_opening
    )
    opening = opening.withColumn("counts_from", F.col("ts"))
    scenario_times = F.array("ts", "counts_from")
    scenarios = opening.union(trades.select(opening.columns)).select(
        "*", F.posexplode(scenario_times).alias("twin", "time")
    )
    account_expr = "struct(account_id AS id, twin = 1 AS is_twin) AS account_id"
    movements = scenarios.filter(all_not_null("time")).selectExpr(
        account_expr, "instrument_id", "time AS ts", "volume_change"
    )
    changes = materialize(position_changes(movements))

    # Among the ticks effective at a given time, the as-of quote is the one with the latest event time.
    time = F.col("time")
    quote = F.struct("ts", "last_price")
    quotes = (
        ticks.groupBy("instrument_id", "ts", "counts_from")
        .agg(F.max("last_price").alias("last_price"))
        .withColumn(
            "time", F.explode(F.array_distinct(F.array_compact(scenario_times)))
        )
        .withColumns(
            {"quote": quote, "twin_quote": F.when(time == F.col("counts_from"), quote)}
        )
        .select("instrument_id", time.alias("ts"), "quote", "twin_quote")
    )
    priced = asof_join(
        changes, quotes, ["instrument_id"], "ts", "price_ts", measure=MAX
    )
    uses_rule = F.col("account_id.is_twin")
    value = F.col("market_value")
    price = F.when(uses_rule, F.col("twin_quote")).otherwise(F.col("quote"))[
        "last_price"
    ]
    snapshots = snapshot_spans(
        priced.withColumn("holding_value", F.col("total_volume") * price), settings
    )
    return (
        window_market_values(snapshots, settings)
        .groupBy(F.col("account_id.id").alias("account_id"), "ts")
        .agg(
            F.max(F.when(~uses_rule, value)).alias("market_value"),
            F.max(F.when(uses_rule, value)).alias("on_time_value"),
        )
    )
