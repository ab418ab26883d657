"""Streaming intraday valuation, using the same rules and operators as `heftbook.plans.intraday`.

Each job takes the three streaming feeds, its own folder and the settings. Late data is never dropped:
an opening holding, trade or tick from a finalized period takes effect at the start of the
first open period. Published results are immutable.
"""

from abc import abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.amounts import signed_volume
from heftbook.functions.evaluation import with_pushdown_barrier
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, SECOND, Period, parse_time
from heftbook.operators import spans
from heftbook.operators.ranking import latest_rows
from heftbook.operators.running import MAX, SUM, running_aggregate
from heftbook.plans import intraday
from heftbook.plans.intraday import VALUES_SCHEMA, IntradaySettings
from heftbook.plans.limits import WEIGHT_LIMIT, is_breach
from heftbook.plans.positions import opening_events
from heftbook.plans.quotes import is_valid_tick, per_second_prices
from heftbook.session import run_concurrently, staged
from heftbook.sources.schemas import POSITION_KEY, SessionFeeds
from heftbook.sources.tables import create_empty_df
from heftbook.streaming.job import OrderedJob, Stretch

VALUE_SCHEMA = (
    "account_id bigint, instrument_id string, ts timestamp, holding_value double"
)
POSITIONS_SCHEMA = f"{VALUE_SCHEMA}, total_volume bigint, priced_at timestamp"
PRICES_SCHEMA = "instrument_id string, ts timestamp, last_price double"


def _extract_events(
    feed: DataFrame, is_complete: Column, event_time: Column, *columns: Column | str
) -> DataFrame:
    """Select a feed's complete rows with a valid `ts`, plus any rows flagged as malformed, in a single pass."""
    error_cols = [name for name in feed.columns if name == "damage"]
    events = feed.withColumn(
        "ts", with_pushdown_barrier(F.when(is_complete, event_time))
    ).select("ts", *columns, *error_cols)
    return events.dropna(how="all", subset=["ts", *error_cols])


class ValuationJob(OrderedJob):
    """Values each position change once at its as-of price and passes the changes to `_publish`.

    State is carried across periods in two tables: `positions` (one row per position) and `prices` (one row
    per instrument). Each micro-batch looks up only the accounts and instruments it contains.
    """

    # Additional trade columns required by a subclass.
    _trade_columns: tuple[str, ...] = ()

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        period: Period,
        **parameters: str | float,
    ):
        def extract_movements(
            feed: DataFrame, volume_col: str, ts: Column, *columns: str
        ) -> DataFrame:
            change = signed_volume(volume_col).alias("volume_change")
            return _extract_events(
                feed,
                all_not_null(*POSITION_KEY, volume_col),
                ts,
                *POSITION_KEY,
                change,
                *map(F.expr, columns),
            )

        opening = opening_events(
            feeds.opening, settings.session_open, settings.signed_opening
        )
        trades = extract_movements(
            feeds.trades, "trade_volume", parse_time(F.col("ts")), *self._trade_columns
        )
        ticks = _extract_events(
            feeds.ticks,
            is_valid_tick(),
            parse_time(F.col("ts")),
            "instrument_id",
            "last_price",
        )
        parameters |= {
            "top_n": settings.top_n,
            "step": settings.step,
            "window": settings.window,
        }
        super().__init__(
            [trades, ticks],
            folder,
            settings.tolerance,
            time="ts",
            period=period,
            unawaited=[extract_movements(opening, "volume", F.col("ts"))],
            **parameters | settings.opening_rules,
        )
        self.settings = settings
        self.positions = self._keyed_table(
            "positions", POSITIONS_SCHEMA, POSITION_KEY, bucket_by=["account_id"]
        )
        self.prices = self._keyed_table(
            "prices", PRICES_SCHEMA, ["instrument_id"], bucket_by=["instrument_id"]
        )

    @abstractmethod
    def _publish(self, changes: DataFrame, interval: Stretch) -> None:
        """Write the output for an interval's valued changes as version `interval.end`."""

    def _advance(self, rows: DataFrame, interval: Stretch) -> None:
        end = interval.end
        movements = self._movements(rows.filter(all_not_null("account_id")), interval)
        net_movements = movements.groupBy(*POSITION_KEY, "ts").agg(
            F.sum("volume_change").alias("total_volume"),
            F.max("priced_at").alias("priced_at"),
        )
        entries = net_movements.union(
            self.positions.lookup(movements, before=end).select(net_movements.columns)
        )
        totals = running_aggregate(
            entries,
            POSITION_KEY,
            ["ts"],
            {"total_volume": SUM, "priced_at": MAX},
            interval.blocks,
        )
        new_totals = totals.filter(F.unix_seconds("ts") >= interval.start)

        ticks = rows.filter(~all_not_null("account_id")).select(
            self.prices.schema.names
        )
        instruments = ticks.select("instrument_id").union(
            movements.select("instrument_id")
        )
        quotes = ticks.unionByName(self.prices.lookup(instruments, before=end))
        with self._stored_prices(per_second_prices(quotes), interval) as current_prices:
            prices = self._prices(current_prices, movements, interval)
            valued = intraday.value_position_changes(
                new_totals, entries, prices, "priced_at", interval.blocks
            )
            with staged(self.spark, valued) as changes:
                run_concurrently(
                    self.spark,
                    lambda: self._publish(changes, interval),
                    lambda: self.positions.merge(
                        latest_rows(changes, POSITION_KEY, "ts"), end
                    ),
                    lambda: self.prices.merge(
                        latest_rows(current_prices, ["instrument_id"], "ts"), end
                    ),
                )

    def _movements(self, movements: DataFrame, interval: Stretch) -> DataFrame:
        """Return the interval's position movements with their effective time (`ts`) and pricing time (`priced_at`)."""
        effective_ts = F.greatest("ts", F.timestamp_seconds(F.lit(interval.start)))
        return movements.select(
            *POSITION_KEY,
            "volume_change",
            effective_ts.alias("ts"),
            effective_ts.alias("priced_at"),
        )

    def _stored_prices(
        self, prices: DataFrame, interval: Stretch
    ) -> AbstractContextManager[DataFrame]:
        """Materialize the interval's per-second prices so that its ticks are aggregated only once."""
        return staged(self.spark, prices)

    def _prices(
        self, prices: DataFrame, movements: DataFrame, interval: Stretch
    ) -> DataFrame:
        """Return the prices for valuing `movements`, given the interval's prices and each instrument's prior price."""
        return prices


class LiveValuation(ValuationJob):
    """Appends each valued position change to `changes` exactly once."""

    def __init__(self, feeds: SessionFeeds, folder: str, settings: IntradaySettings):
        super().__init__(feeds, folder, settings, Period(SECOND))
        self.changes = self._append_table("changes", VALUES_SCHEMA)

    def result(self) -> DataFrame:
        return self.changes.read()

    def _publish(self, changes: DataFrame, interval: Stretch) -> None:
        self.changes.append(changes, interval.end)


class SnapshotJob(ValuationJob):
    """Passes the snapshot spans finalized by each interval to `_store_figures`, including periods with no activity.

    Only positions that changed today have snapshots, so they are tracked separately from inactive positions.
    """

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        period: Period,
        **parameters: str | float,
    ):
        super().__init__(feeds, folder, settings, period, **parameters)
        self._changed_today = self._working_table("changed_today", VALUE_SCHEMA)

    @abstractmethod
    def _store_figures(self, snapshots: DataFrame, version: int) -> None: ...

    def _publish(self, changes: DataFrame, interval: Stretch) -> None:
        start = interval.start
        end = interval.end
        step = self.settings.step
        values = changes.select(self._changed_today.schema.names).union(
            self._changed_today.read(before=end)
        )
        snapshots = spans.clip(
            intraday.snapshot_spans(values, self.settings),
            F.lit(start + step),
            F.lit(end + step),
        )
        latest_today = latest_rows(
            values.filter(F.unix_seconds("ts") >= end // DAY * DAY), POSITION_KEY, "ts"
        )
        run_concurrently(
            self.spark,
            lambda: self._store_figures(snapshots, end),
            lambda: self._changed_today.replace(latest_today, end),
        )


class LiveFigures(SnapshotJob):
    """Computes the metric `figure` from each finalized period's snapshots and appends it to `table` exactly once."""

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        figure: Callable[[DataFrame, IntradaySettings], DataFrame],
        period: Period,
    ):
        super().__init__(feeds, folder, settings, period, figure=figure.__name__)
        self._figure = figure
        empty_snapshots = intraday.snapshot_spans(
            create_empty_df(self.spark, self.positions.schema), settings
        )
        self.table = self._append_table(
            "table", figure(empty_snapshots, settings).schema
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _store_figures(self, snapshots: DataFrame, version: int) -> None:
        self.table.append(self._figure(snapshots, self.settings), version)


def live_snapshots(
    feeds: SessionFeeds, folder: str, settings: IntradaySettings
) -> LiveFigures:
    """Create a job that emits each position's last known value per step."""
    return LiveFigures(
        feeds, folder, settings, intraday.step_snapshots, settings.step_periods
    )


def live_market_values(
    feeds: SessionFeeds, folder: str, settings: IntradaySettings
) -> LiveFigures:
    """Create a job that emits each account's market value per step."""
    return LiveFigures(
        feeds, folder, settings, intraday.step_market_values, settings.step_periods
    )


def live_top_weights(
    feeds: SessionFeeds, folder: str, settings: IntradaySettings
) -> LiveFigures:
    """Create a job that emits each account's top N instruments by value, with their weights, per step."""
    return LiveFigures(
        feeds, folder, settings, intraday.step_top_weights, settings.step_periods
    )


def live_window_values(
    feeds: SessionFeeds, folder: str, settings: IntradaySettings
) -> LiveFigures:
    """Create a job that emits each account's summed market value per window."""
    return LiveFigures(
        feeds, folder, settings, intraday.window_market_values, settings.window_periods
    )


def live_window_concentration(
    feeds: SessionFeeds, folder: str, settings: IntradaySettings
) -> LiveFigures:
    """Create a job that emits the mean and peak combined weight of each account's top N holdings per window."""
    return LiveFigures(
        feeds, folder, settings, intraday.window_concentration, settings.window_periods
    )


class LiveHourlyReport(SnapshotJob):
    """Writes two outputs per finalized window: `market_values` and `weights` (the mean top-N instrument weight).

    The optional `show` callback receives each output's new rows after they are written, e.g. to print them.
    """

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        show: Callable[[DataFrame], None] | None = None,
        **parameters: str | float,
    ):
        super().__init__(feeds, folder, settings, settings.window_periods, **parameters)
        self._show = show
        key_schema = "account_id bigint, ts timestamp"
        self.weights = self._append_table(
            "weights", f"{key_schema}, {settings.weight_column} double"
        )
        self.market_values = self._append_table(
            "market_values", f"{key_schema}, market_value double"
        )

    def result(self) -> DataFrame:
        return self.weights.read().join(self.market_values.read(), ["account_id", "ts"])

    def _store_figures(self, snapshots: DataFrame, version: int) -> None:
        with staged(
            self.spark, intraday.window_weights_and_values(snapshots, self.settings)
        ) as metrics:
            run_concurrently(
                self.spark,
                lambda: self.weights.append(metrics, version),
                lambda: self.market_values.append(metrics, version),
            )
        if self._show is not None:
            for table in (self.weights, self.market_values):
                self._show(table.read(version).orderBy("ts", "account_id"))


class ConcentrationAlerts(ValuationJob):
    """Appends one alert when an account's top-N weight breaches `limit`, and another when the breach clears."""

    SCHEMA = "account_id bigint, minute_end timestamp, alert string, weight double"

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        limit: float = WEIGHT_LIMIT,
    ):
        super().__init__(feeds, folder, settings, settings.step_periods, limit=limit)
        self.limit = limit
        self.alerts = self._append_table("alerts", self.SCHEMA)
        self.last_alerts = self._keyed_table(
            "last_alerts", self.SCHEMA, ["account_id"], bucket_by=["account_id"]
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _publish(self, changes: DataFrame, interval: Stretch) -> None:
        prior_positions = self.positions.lookup(changes, before=interval.end)
        baseline_ts = F.timestamp_seconds(F.lit(interval.start - 1))
        values = prior_positions.withColumn("ts", baseline_ts).union(
            changes.select(prior_positions.columns)
        )
        is_new = F.unix_seconds("minute_end") > interval.start
        status = F.when(is_breach(F.col("weight"), self.limit), "raised").otherwise(
            "cleared"
        )
        checks = (
            intraday.long_weight_history(values, self.settings)
            .filter(is_new)
            .withColumn("alert", status)
        )
        prior_status = F.lag("alert", default="cleared").over(
            Window.partitionBy("account_id").orderBy("minute_end")
        )
        history = checks.unionByName(
            self.last_alerts.lookup(changes, interval.end)
        ).withColumn("before", prior_status)
        transitions = history.filter(is_new & (F.col("alert") != F.col("before")))
        self.alerts.append(transitions, interval.end)
        self.last_alerts.merge(
            latest_rows(self.alerts.read(interval.end), ["account_id"], "minute_end"),
            interval.end,
        )
