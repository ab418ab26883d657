"""Jobs that depend on the arrival order of trades.

Spark evaluates lateness per micro-batch, so its results depend on batch boundaries. These jobs
order rows by `arrived_at` and produce the same result regardless of how the stream is batched.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.amounts import signed_volume, sum_where
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import MINUTE, SECOND, Period, window_end, with_event_time
from heftbook.operators.joins import lookup_join
from heftbook.operators.ranking import latest_rows
from heftbook.operators.running import MAX, SUM, running_aggregate
from heftbook.plans.intraday import IntradaySettings
from heftbook.plans.positions import (
    current_positions,
    opening_movements,
    trade_movements,
)
from heftbook.plans.quality import LATENESS_TOLERANCE, arrival_lags
from heftbook.session import run_concurrently, staged
from heftbook.sources.schemas import POSITION_KEY
from heftbook.streaming.clock import MIN_EVENT_TIME, MAX_EVENT_TIME
from heftbook.streaming.job import OrderedJob, Stretch

logger = logging.getLogger(__name__)


class PositionChangelog(OrderedJob):
    """Appends every position update to `log`, with its old and new volume, as trades arrive.

    `opening` is a static DataFrame. It is loaded before the first trade and produces no changelog entries.
    """

    SCHEMA = (
        "account_id bigint, instrument_id string, arrived_at timestamp, "
        "old_volume bigint, new_volume bigint, ts timestamp"
    )

    def __init__(
        self,
        opening: DataFrame,
        trades: DataFrame,
        folder: str,
        settings: IntradaySettings,
    ):
        movements_df = trade_movements(trades, "arrived_at")
        super().__init__(
            [movements_df],
            folder,
            settings.tolerance,
            "arrived_at",
            Period(SECOND),
            **settings.opening_rules
        )
        self._opening = current_positions(
            opening_movements(opening, settings.session_open, settings.signed_opening)
        )
        self.positions = self._keyed_table(
            "positions", self._opening.schema, POSITION_KEY, bucket_by=POSITION_KEY
        )
        self.log = self._append_table("log", self.SCHEMA)

    def result(self) -> DataFrame:
        return self.log.read()

    def _advance(self, df: DataFrame, interval: Stretch) -> None:
        end = interval.end
        if self.positions.latest_version() is None:
            self.positions.merge(self._opening, MIN_EVENT_TIME)
        min_timestamp = F.timestamp_seconds(F.lit(MIN_EVENT_TIME))
        prior_positions_df = self.positions.lookup(df, before=end).withColumn(
            "arrived_at", min_timestamp
        )
        net_change = F.sum("volume_change")
        arrivals_df = df.groupBy(*POSITION_KEY, "arrived_at").agg(
            net_change.alias("volume_change"),
            net_change.alias("total_volume"),
            F.max("ts").alias("ts"),
        )
        running_totals_df = running_aggregate(
            arrivals_df.unionByName(
                prior_positions_df, allowMissingColumns=True
            ).withColumn("n_entries", F.lit(1)),
            POSITION_KEY,
            ["arrived_at"],
            {"total_volume": SUM, "ts": MAX, "n_entries": SUM},
            blocks=[MINUTE],
        )
        old_volume = F.when(
            F.col("n_entries") > 1, F.col("total_volume") - F.col("volume_change")
        )
        updates_df = running_totals_df.withColumns(
            {"old_volume": old_volume, "new_volume": F.col("total_volume")}
        )
        self.log.append(updates_df.filter(all_not_null("volume_change")), end)
        latest_df = latest_rows(self.log.read(end), POSITION_KEY, "arrived_at")
        self.positions.merge(
            latest_df.withColumnRenamed("new_volume", "total_volume"), end
        )


class OnTimeFlow(OrderedJob):
    """Appends each account's net traded volume per closed one-minute window to `minutes`, excluding late trades.

    A trade is late if its event time is more than `tolerance` seconds behind the maximum among earlier arrivals.
    `progress` has one row per processed interval, with the cumulative count of dropped trades.
    """

    SCHEMA = (
        "account_id bigint, minute_end timestamp, n_trades bigint, net_volume bigint"
    )
    KEY = ("account_id", "minute_end")

    def __init__(
        self, trades: DataFrame, folder: str, tolerance: int = LATENESS_TOLERANCE
    ):
        # A trade with a null account or volume is not counted, but its event time can still make others late.
        events_df = with_event_time(trades).select(
            "arrived_at",
            "ts",
            F.when(all_not_null("trade_volume"), F.col("account_id")).alias(
                "account_id"
            ),
            signed_volume("trade_volume").alias("net_volume"),
        )
        super().__init__(
            [events_df],
            folder,
            tolerance,
            "arrived_at",
            Period(SECOND),
            lag_allowed=tolerance,
        )
        self.minutes = self._append_table("minutes", self.SCHEMA)
        self.open_minutes = self._keyed_table("open_minutes", self.SCHEMA, self.KEY)
        self.progress = self._append_table(
            "progress", "arrived_at timestamp, ts timestamp, n_late bigint"
        )

    def result(self) -> DataFrame:
        return self.minutes.read()

    def dropped_as_late(self) -> int:
        """Return the number of late trades dropped since the job first started."""
        return self.progress.read().agg(F.max("n_late")).first()[0] or 0

    def _advance(self, df: DataFrame, interval: Stretch) -> None:
        start, end, _ = interval
        arrived_at = F.greatest("arrived_at", F.timestamp_seconds(F.lit(start))).alias(
            "arrived_at"
        )
        arrivals_df = df.groupBy(arrived_at, "ts", "account_id").agg(
            F.count("*").alias("n_trades"), F.sum("net_volume").alias("net_volume")
        )
        # The last progress row summarizes all earlier trades by their maximum arrival time and event time.
        combined_df = arrivals_df.unionByName(
            self.progress.read(start), allowMissingColumns=True
        )
        is_late = F.col("lag") > self.clock.tolerance
        with staged(
            self.spark,
            lookup_join(combined_df, arrival_lags(combined_df), ["arrived_at", "ts"]),
        ) as lags_df:
            n_late = F.coalesce(F.max("n_late"), F.lit(0)) + sum_where(
                is_late, F.col("n_trades")
            )
            progress_df = lags_df.agg(
                *[F.max(name).alias(name) for name in ("arrived_at", "ts")],
                n_late.alias("n_late")
            )
            latest_event_time, n_dropped = progress_df.select(
                F.unix_seconds("ts"), "n_late"
            ).first()

            on_time_df = lags_df.filter(
                ~is_late & all_not_null("account_id")
            ).withColumn("minute_end", window_end("ts", MINUTE))
            flow_df = (
                on_time_df.select(self.minutes.schema.names)
                .unionByName(self.open_minutes.read(before=end))
                .groupBy(*self.KEY)
                .agg(
                    F.sum("n_trades").alias("n_trades"),
                    F.sum("net_volume").alias("net_volume"),
                )
            )
            is_expired = F.unix_seconds("minute_end") + self.clock.tolerance <= F.lit(
                latest_event_time
            )
            is_closed = is_expired | F.lit(end >= MAX_EVENT_TIME)
            run_concurrently(
                self.spark,
                lambda: self.minutes.append(flow_df.filter(is_closed), end),
                lambda: self.open_minutes.merge(flow_df, end, delete=is_closed),
                lambda: self.progress.append(
                    progress_df.filter(all_not_null("ts")), end
                ),
            )
        logger.info("%s: %d trades dropped as late so far", self.folder, n_dropped or 0)
