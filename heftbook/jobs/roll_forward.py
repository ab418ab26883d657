"""Merge each day's trades into the stored holdings to produce the next session's opening holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.amounts import position_direction
from heftbook.functions.times import date_of
from heftbook.jobs.dates import iter_date_partitions
from heftbook.jobs.journal import Journal
from heftbook.plans.positions import signed_holdings, trade_movements
from heftbook.sources.csv_feeds import write_csv
from heftbook.sources.schemas import OPENING_HOLDINGS, POSITION_KEY
from heftbook.sources.tables import AppendTable, KeyedTable

SCHEMA = "account_id bigint, instrument_id string, direction string, volume bigint"
_JOURNAL_SCHEMA = "account_id bigint, instrument_id string, arrived_at timestamp, volume_change bigint, trade_date date"
_OPENING_VERSION = 0


class HoldingsBook:
    """Net holdings per account and instrument, stored under `folder`.

    A journal records the net volume merged per position, trade date and arrival time. Incoming trades are
    reconciled against it, so merges are idempotent: out-of-order and replayed trades count exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/holdings", SCHEMA, POSITION_KEY)
        self._journal = Journal(
            AppendTable(spark, f"{folder}/journal", _JOURNAL_SCHEMA),
            self.table,
            self._add,
        )

    def open(self, opening_holdings: DataFrame) -> None:
        """Initialize the book from netted opening holdings. No-op if already initialized."""
        self._store_net(signed_holdings(opening_holdings), _OPENING_VERSION)

    def merge_trades(self, trades: DataFrame) -> None:
        """Merge trades one date at a time, upserting positions and deleting those that net to zero."""
        arrival_key = [*POSITION_KEY, "arrived_at"]
        net_change = F.sum("volume_change").alias("volume_change")
        dated_movements = (
            trade_movements(trades, "arrived_at")
            .withColumn("trade_date", date_of("ts"))
            .drop("ts")
        )
        for trade_date, movements in iter_date_partitions(
            dated_movements, "trade_date"
        ):
            merged_entries = self._journal.entries.read().filter(
                F.col("trade_date") == trade_date
            )
            reversals = merged_entries.select(
                *arrival_key, (-F.col("volume_change")).alias("volume_change")
            )
            combined = movements.withColumn("is_given", F.lit(True)).unionByName(
                reversals, allowMissingColumns=True
            )
            # Do not reverse previously merged trades that are absent from this batch.
            deltas = combined.groupBy(arrival_key).agg(
                net_change, F.max("is_given").alias("is_given")
            )
            new_entries = deltas.filter("is_given AND volume_change != 0")
            self._journal.record(
                new_entries.withColumn("trade_date", F.lit(trade_date))
            )

    def export(self, folder: str) -> None:
        """Write the book to a new folder as CSV in the opening holdings format."""
        write_csv(self.table.read(), OPENING_HOLDINGS, folder)

    def _add(self, entries: DataFrame, version: int) -> None:
        movements = entries.select(*POSITION_KEY, "volume_change")
        current_holdings = signed_holdings(
            self.table.read().join(movements, list(POSITION_KEY), "left_semi")
        )
        self._store_net(
            movements.unionByName(current_holdings.select(movements.columns)), version
        )

    def _store_net(self, movements: DataFrame, version: int) -> None:
        net_volume = F.sum("volume_change")
        holdings = movements.groupBy(*POSITION_KEY).agg(
            position_direction(net_volume).alias("direction"),
            F.abs(net_volume).alias("volume"),
        )
        self.table.merge(holdings, version, delete=F.col("volume") == 0)
