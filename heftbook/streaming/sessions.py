"""Variants of the streaming hourly report: session rollover and lateness handling based on arrival order."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, SECOND, epoch_seconds, time_literal
from heftbook.operators.joins import lookup_join
from heftbook.operators.running import MAX, preceding_aggregate
from heftbook.plans.intraday import IntradaySettings
from heftbook.plans.quotes import per_second_prices
from heftbook.session import staged
from heftbook.sources.schemas import POSITION_KEY, SessionFeeds
from heftbook.sources.tables import DayTable
from heftbook.streaming.job import Stretch
from heftbook.streaming.valuation import PRICES_SCHEMA, LiveHourlyReport


class SessionRollover(LiveHourlyReport):
    """Hourly report that revalues every non-zero position at each session open in `later_opens`.

    Snapshots end at midnight, so a holding would otherwise be missing from the metrics until its next
    trade. The signed opening positions of each later session are stored in `openings`, partitioned by
    date. More session opens can be added on resume; those in already finalized periods are ignored.
    """

    OPENINGS_SCHEMA = (
        "account_id bigint, instrument_id string, total_volume bigint, dt string"
    )

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        later_opens: Sequence[str],
        show: Callable[[DataFrame], None] | None = None,
    ):
        self._opens = {open_ts.partition(" ")[0]: open_ts for open_ts in later_opens}
        has_early_open = any(
            epoch_seconds(open_ts) <= epoch_seconds(settings.session_open)
            for open_ts in later_opens
        )
        if has_early_open or len(self._opens) < len(set(later_opens)):
            raise ValueError(
                "later sessions must open after the first, and each on its own day"
            )
        # Record the parent's job type so that either job can resume from the other's folder.
        super().__init__(feeds, folder, settings, show, job=LiveHourlyReport.__name__)
        self.openings = DayTable(self.spark, f"{folder}/openings", self.OPENINGS_SCHEMA)

    def _movements(self, movements: DataFrame, interval: Stretch) -> DataFrame:
        movements = with_opens = super()._movements(movements, interval)
        for day, open_ts in self._opens.items():
            if interval.start <= epoch_seconds(open_ts) < interval.end:
                open_ts_col = time_literal(open_ts)
                if day not in self.openings.days():
                    self._store_opening(
                        day, movements.filter(F.col("ts") < open_ts_col), interval
                    )
                zero_change = {
                    "volume_change": F.lit(0),
                    "ts": open_ts_col,
                    "priced_at": open_ts_col,
                }
                with_opens = with_opens.union(
                    self.openings.read([day])
                    .withColumns(zero_change)
                    .select(movements.columns)
                )
        return with_opens

    def _store_opening(
        self, day: str, prior_movements: DataFrame, interval: Stretch
    ) -> None:
        prior_positions = self.positions.read(before=interval.end).select(
            *POSITION_KEY, "total_volume"
        )
        grouped = prior_positions.union(
            prior_movements.select(*POSITION_KEY, "volume_change")
        ).groupBy(*POSITION_KEY)
        opening = grouped.agg(F.sum("total_volume").alias("total_volume")).filter(
            "total_volume != 0"
        )
        self.openings.replace_days(opening.withColumn("dt", F.lit(day)))


class HourlyByArrival(LiveHourlyReport):
    """Hourly report for trades ordered by `arrived_at`, with results independent of micro-batch boundaries.

    A trade's effective time is the later of its `ts` and the watermark on arrival: the max `ts` of earlier
    arrivals minus the tolerance. A position is still priced as of the latest `ts` among its trades, which
    may be far in the past, so this job maintains a `price_history` table.
    """

    _trade_columns = ("arrived_at", "ts AS priced_at")

    def __init__(
        self,
        feeds: SessionFeeds,
        folder: str,
        settings: IntradaySettings,
        show: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(feeds, folder, settings, show, lag_allowed=settings.tolerance)
        self.price_history = self._append_table("price_history", PRICES_SCHEMA)
        self._arrivals = self._working_table(
            "arrivals", "arrived_at timestamp, ts timestamp"
        )

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        trades = rows.filter(all_not_null("arrived_at"))
        non_trades = rows.filter(~all_not_null("arrived_at"))
        arrivals = trades.select("arrived_at", "ts").union(
            self._arrivals.read(before=batch_id)
        )
        max_times = arrivals.groupBy("arrived_at").agg(
            F.max("ts").alias("newest"), F.max("ts").alias("earlier")
        )
        with staged(
            self.spark,
            preceding_aggregate(
                max_times, [], ["arrived_at"], {"earlier": MAX}, [SECOND, DAY]
            ),
        ) as progress:
            # Compact all trades so far into two rows. The last arrival time gets its own, as the next batch may share it.
            latest = progress.agg(
                *[F.max(name).alias(name) for name in progress.columns]
            ).filter(all_not_null("arrived_at"))
            state_expr = "stack(2, arrived_at, newest, arrived_at - INTERVAL 1 MICROSECOND, earlier) AS (arrived_at, ts)"
            self._arrivals.replace(latest.selectExpr(state_expr), batch_id)

            prior_max = F.unix_seconds("earlier")
            effective_ts = F.greatest(
                "ts", F.timestamp_seconds(prior_max - self.settings.tolerance)
            )
            adjusted = lookup_join(trades, progress, ["arrived_at"]).withColumns(
                {"ts": effective_ts, "reached": prior_max}
            )
            with staged(self.spark, adjusted.select(rows.columns)) as adjusted_trades:
                super()._process(non_trades.union(adjusted_trades), batch_id)

    def _movements(self, movements: DataFrame, interval: Stretch) -> DataFrame:
        effective_ts = F.greatest("ts", F.timestamp_seconds(F.lit(interval.start)))
        return movements.withColumns(
            {"ts": effective_ts, "priced_at": F.coalesce("priced_at", "ts")}
        )

    def _stored_prices(
        self, prices: DataFrame, interval: Stretch
    ) -> AbstractContextManager[DataFrame]:
        self.price_history.append(prices, interval.end)
        return nullcontext(self.price_history.read(interval.end))

    def _prices(
        self, prices: DataFrame, movements: DataFrame, interval: Stretch
    ) -> DataFrame:
        """Add the historical prices needed to value late trades.

        Each stored interval includes the prices as of its start, so intervals before the oldest late trade are skipped.
        """
        late_movements = movements.filter(F.unix_seconds("priced_at") < interval.start)
        (min_priced_at,) = late_movements.agg(
            F.unix_seconds(F.min("priced_at"))
        ).first()
        if min_priced_at is None:
            return prices
        # Only timestamps before the interval can have been stored twice, so only they need deduplication.
        is_past = F.col("ts") < F.timestamp_seconds(F.lit(interval.start))
        instruments = late_movements.select("instrument_id").distinct()
        history = self.price_history.read_after(min_priced_at).filter(is_past)
        past_prices = prices.filter(is_past).unionByName(
            lookup_join(history, instruments, ["instrument_id"], "left_semi")
        )
        return prices.filter(~is_past).unionByName(per_second_prices(past_prices))
