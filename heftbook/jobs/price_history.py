"""Maintain the versioned (SCD Type 2) price table used for as-of valuation, handling late-arriving ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.times import date_of
from heftbook.jobs.dates import iter_date_partitions
from heftbook.jobs.journal import Journal
from heftbook.operators.joins import lookup_join
from heftbook.plans.quotes import price_versions, valid_ticks
from heftbook.sources.tables import AppendTable, KeyedTable

VERSIONS_SCHEMA = (
    "instrument_id string, valid_from timestamp, valid_to timestamp, last_price double"
)
VERSION_KEY = ["instrument_id", "valid_from"]


class PriceHistory:
    """Stores price `versions` and the per-second `prices` they are derived from under `path`.

    Both tables are needed: when a late tick splits a version, the original price resumes at the next
    tick that repeated it, and that timestamp is recorded only in the per-second prices.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.prices = AppendTable(
            spark,
            f"{path}/prices",
            "instrument_id string, ts timestamp, last_price double",
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", VERSIONS_SCHEMA, VERSION_KEY
        )
        self._journal = Journal(self.prices, self.versions, self._merge_load)

    def merge_ticks(self, ticks: DataFrame) -> None:
        """Merge ticks in one batch per arrival date. Merging the same ticks again is a no-op."""
        grouped_ticks = valid_ticks(ticks).groupBy(
            "instrument_id", "ts", date_of("arrived_at").alias("load_date")
        )
        for _, batch_df in iter_date_partitions(
            grouped_ticks.agg(F.max("last_price").alias("last_price")), "load_date"
        ):
            self._journal.record(self._news(batch_df))

    def _news(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's prices that are new for their instrument and second, or higher than the stored ones."""
        ts_bounds = batch_df.agg(
            *[F.unix_seconds(agg_fn("ts")) for agg_fn in (F.min, F.max)]
        ).first()
        existing_df = self.prices.read().filter(
            F.col("ts").between(
                *[F.timestamp_seconds(F.lit(bound)) for bound in ts_bounds]
            )
        )
        key_conditions = [
            batch_df[name] == existing_df[name] for name in ("instrument_id", "ts")
        ]
        return batch_df.join(
            existing_df,
            [*key_conditions, batch_df["last_price"] <= existing_df["last_price"]],
            "left_anti",
        )

    def _merge_load(self, batch_df: DataFrame, version: int) -> None:
        if self.versions.latest_version() is None:
            self.versions.merge(price_versions(batch_df), version)
        else:
            self.versions.merge(
                self._changes(batch_df), version, delete=F.col("last_price").isNull()
            )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the price versions to upsert or delete for a journaled batch. A null price marks a delete.

        Each instrument is rebuilt from its earliest new tick onward, seeded with the version in effect just before it.
        """
        since = F.col("since")
        rebuild_starts = batch_df.groupBy("instrument_id").agg(
            F.min("ts").alias("since")
        )
        # Collect the batch's minimum timestamp as a literal so both scans can skip older files.
        min_ts = F.timestamp_seconds(
            F.lit(batch_df.agg(F.unix_seconds(F.min("ts"))).first()[0])
        )

        def is_valid_until(ts: Column) -> Column:
            return F.col("valid_to").isNull() | (F.col("valid_to") >= ts)

        def with_rebuild_start(history_df: DataFrame) -> DataFrame:
            return lookup_join(history_df, rebuild_starts, ["instrument_id"])

        stale_versions = with_rebuild_start(
            self.versions.read().filter(is_valid_until(min_ts))
        ).filter(is_valid_until(since))
        seed_prices = stale_versions.filter(
            F.col("valid_from") < since
        ).withColumnRenamed("valid_from", "ts")
        replay_prices = with_rebuild_start(
            self.prices.read().filter(F.col("ts") >= min_ts)
        ).filter(F.col("ts") >= since)
        rebuilt_versions = price_versions(
            replay_prices.select(batch_df.columns).union(
                seed_prices.select(batch_df.columns)
            )
        )

        tracked_values = F.struct("valid_to", "last_price")
        old_versions = stale_versions.select(*VERSION_KEY, tracked_values.alias("old"))
        return rebuilt_versions.join(old_versions, VERSION_KEY, "full").filter(
            ~tracked_values.eqNullSafe(F.col("old"))
        )
