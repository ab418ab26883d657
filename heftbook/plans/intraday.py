"""Intraday valuation: position changes at as-of prices, minute snapshots and hourly figures.

The rules, shared by the batch replay and the live job:

* A position is revalued when it changes, at the price in force then. A tick alone revalues nothing.
* From a position's first change of a day through midnight, every step end takes a *snapshot* of
  its latest strictly earlier value.
* Figures per account are *labelled* one step after their snapshot, so with steps of a minute a
  change at 10:00:00 is in the snapshot of 10:01 and under the label 10:02.
* A window, by default the clock hour, covers the labels from its start up to its end.

Snapshots are passed around as spans (see `heftbook.operators.spans`).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, HOUR, MINUTE, Period, epoch_seconds
from heftbook.operators import spans
from heftbook.operators.joins import asof_join
from heftbook.operators.ranking import top_share, top_weights
from heftbook.operators.spans import SPAN_COLUMNS
from heftbook.plans.positions import movements, position_changes
from heftbook.plans.quality import LATENESS_TOLERANCE
from heftbook.plans.quotes import per_second_prices, valid_ticks
from heftbook.session import materialize
from heftbook.sources.schemas import POSITION_KEY, SessionFeeds

ACCOUNT_SPAN = ("account_id", *SPAN_COLUMNS)

VALUES_SCHEMA = (
    "account_id bigint, instrument_id string, ts timestamp, total_volume bigint, "
    "last_price double, price_ts timestamp, holding_value double"
)


@dataclass(frozen=True)
class IntradaySettings:
    """The parameters of intraday valuation. Lengths of time are in seconds."""

    # When the opening holdings apply, as yyyy-MM-dd HH:mm:ss.
    session_open: str
    top_n: int = 10
    step: int = MINUTE
    window: int = HOUR
    # Whether a short opening holding is a negative position; by default all count as long.
    signed_opening: bool = False
    # How long a live job waits for rows that are out of order.
    tolerance: int = LATENESS_TOLERANCE

    def __post_init__(self) -> None:
        epoch_seconds(self.session_open)
        if min(self.top_n, self.step, self.window) < 1:
            raise ValueError("top_n, step and window must be positive")
        if DAY % self.step or self.window % self.step:
            raise ValueError("the step must divide both a day and the window")

    @property
    def weight_column(self) -> str:
        """The name of the windowed weight in the results."""
        return f"weight_top{self.top_n}"

    @property
    def step_periods(self) -> Period:
        """The periods of event time that decide one snapshot each."""
        return Period(self.step)

    @property
    def window_periods(self) -> Period:
        """The periods of event time that decide one window each.

        A window's last label is one step before its end, and shows the snapshot of one step before that.
        """
        return Period(self.window, offset=-2 * self.step)

    @property
    def opening_rules(self) -> dict[str, str | bool]:
        """The settings that decide what the opening holdings mean, by name."""
        return {
            "session_open": self.session_open,
            "signed_opening": self.signed_opening,
        }


def session_movements(feeds: SessionFeeds, settings: IntradaySettings) -> DataFrame:
    """The movements of the feeds' opening holdings and trades."""
    return movements(
        feeds.opening, feeds.trades, settings.session_open, settings.signed_opening
    )


def value_position_changes(
    changes: DataFrame,
    moments: DataFrame,
    prices: DataFrame,
    at: str = "ts",
    blocks: Sequence[int] = (DAY,),
) -> DataFrame:
    """Value position changes at the per-second `prices` in force at their time `at`; null if there is none.

    `moments` and `blocks` are as for `asof_join`.
    """
    priced = asof_join(
        changes,
        prices.withColumnRenamed("ts", at),
        ["instrument_id"],
        at,
        "price_ts",
        blocks,
        moments,
    )
    return priced.withColumn(
        "holding_value", F.col("total_volume") * F.col("last_price")
    )


def holding_values(feeds: SessionFeeds, settings: IntradaySettings) -> DataFrame:
    """Every change of every position, valued at the price in force at that moment."""
    changes = position_changes(session_movements(feeds, settings))
    # Every change has a volume. Asking for it lets the moments reuse the shuffle of the changes, and not scan again.
    moments = changes.filter(all_not_null("volume_change"))
    valued = value_position_changes(
        changes, moments, per_second_prices(valid_ticks(feeds.ticks))
    )
    return valued.select(
        *POSITION_KEY, "ts", "total_volume", "last_price", "price_ts", "holding_value"
    )


def snapshot_spans(values: DataFrame, settings: IntradaySettings) -> DataFrame:
    """The snapshots of valued position changes, as spans of snapshot times."""
    latest_value = F.last("holding_value", ignorenulls=True)
    return spans.cumulative_windows(
        values, POSITION_KEY, "ts", settings.step, holding_value=latest_value
    )


def session_snapshots(feeds: SessionFeeds, settings: IntradaySettings) -> DataFrame:
    """The snapshot spans of the three feeds, computed once so that every figure below can build on them."""
    return materialize(snapshot_spans(holding_values(feeds, settings), settings))


def step_snapshots(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    """One row per position and `snapshot_time`."""
    stepped = spans.explode_steps(
        snapshots, POSITION_KEY, settings.step, "snapshot_time"
    )
    return stepped.select(*POSITION_KEY, "snapshot_time", "holding_value")


def _align_account_spans(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    return spans.align(
        spans.shift(snapshots, settings.step),
        ["account_id", "period_start"],
        "instrument_id",
    )


def _account_metrics(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    n_top = F.count("holding_value").alias("n_top")
    labelled = _align_account_spans(snapshots, settings)
    return top_share(
        labelled, ACCOUNT_SPAN, "holding_value", settings.top_n, of_top=[n_top]
    )


def step_market_values(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    """Per account and `label_time`: the number of its snapshots and their sum."""
    totals = spans.sum_active_spans(
        spans.shift(snapshots, settings.step),
        ["account_id", "period_start"],
        "holding_value",
    )
    stepped = spans.explode_steps(totals, ["account_id"], settings.step, "label_time")
    return stepped.selectExpr(
        "account_id",
        "label_time",
        "n_spans AS n_instruments",
        "holding_value AS market_value",
    )


def step_top_weights(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    """Per account and `label_time`: its N most valuable instruments, each with its weight in the account."""
    labelled = _align_account_spans(snapshots, settings)
    ranked = top_weights(
        labelled,
        ACCOUNT_SPAN,
        "holding_value",
        settings.top_n,
        ["instrument_id"],
        "holding_rank",
    )
    stepped = spans.explode_steps(ranked, POSITION_KEY, settings.step, "label_time")
    return stepped.select(
        "account_id",
        "label_time",
        "instrument_id",
        "holding_rank",
        "holding_value",
        "weight",
    )


def window_market_values(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    """Per account and window end `ts`: the market value summed over the window's labels."""
    in_windows = spans.tumbling_windows(
        spans.shift(snapshots, settings.step), settings.step, settings.window, "ts"
    )
    market_value = F.sum(F.col("holding_value") * F.col("n_steps"))
    return in_windows.groupBy("account_id", "ts").agg(
        market_value.alias("market_value")
    )


def window_weights_and_values(
    snapshots: DataFrame, settings: IntradaySettings
) -> DataFrame:
    """`window_market_values` with the mean weight of a *single* top-N instrument over the window's labels."""
    in_windows = spans.tumbling_windows(
        _account_metrics(snapshots, settings), settings.step, settings.window, "ts"
    )
    steps = F.col("n_steps")
    n_weights = F.sum(F.when(all_not_null("share"), F.col("n_top") * steps))
    return in_windows.groupBy("account_id", "ts").agg(
        (F.sum(F.col("share") * steps) / n_weights).alias(settings.weight_column),
        F.sum(F.col("total") * steps).alias("market_value"),
    )


def window_concentration(snapshots: DataFrame, settings: IntradaySettings) -> DataFrame:
    """Per account and window end `ts`: mean and peak of the *combined* share of its N largest holdings."""
    defined = _account_metrics(snapshots, settings).filter(all_not_null("share"))
    steps = F.col("n_steps")
    return (
        spans.tumbling_windows(defined, settings.step, settings.window, "ts")
        .groupBy("account_id", "ts")
        .agg(
            F.sum(steps).alias("n_minutes"),
            (F.sum(F.col("share") * steps) / F.sum(steps)).alias("mean_concentration"),
            F.max("share").alias("max_concentration"),
        )
    )


def sliding_concentration(
    snapshots: DataFrame, settings: IntradaySettings
) -> DataFrame:
    """Per account and `label_time`: the mean combined top-N share over the window that ends with that label."""
    defined = (
        _account_metrics(snapshots, settings)
        .filter(all_not_null("share"))
        .select(*ACCOUNT_SPAN, "share")
    )
    return spans.sliding_windows(
        defined,
        ["account_id"],
        settings.step,
        settings.window,
        "label_time",
        n_minutes=F.count("share"),
        mean_concentration=F.avg("share"),
    )


def long_weight_history(values: DataFrame, settings: IntradaySettings) -> DataFrame:
    """Each account's top-N `weight` among its positive values, at the `minute_end` of each step that changed them.

    Unlike a snapshot, a value here stays in force past midnight.
    """
    latest_value = F.last("holding_value", ignorenulls=True)
    in_force = spans.cumulative_windows(
        values,
        POSITION_KEY,
        "ts",
        settings.step,
        spans.FOREVER,
        holding_value=latest_value,
    )
    aligned = spans.align(
        in_force.filter(F.col("holding_value") > 0), ["account_id"], "instrument_id"
    )
    return top_share(
        aligned, ["account_id", "span_from"], "holding_value", settings.top_n
    ).select(
        "account_id",
        F.timestamp_seconds("span_from").alias("minute_end"),
        F.col("share").alias("weight"),
    )
