"""Data quality checks on the feeds before valuation: malformed lines, invalid values and late-arriving rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.functions.amounts import LONG, SHORT, is_positive, sum_where
from heftbook.functions.csv_lines import REJECT_REASONS, reject_reason, with_fields
from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import (
    DAY,
    HOUR,
    SECOND,
    parse_time,
    seconds_between,
    window_end,
    with_event_time,
)
from heftbook.operators.running import MAX, running_aggregate
from heftbook.sources.schemas import FEEDS

# Seconds a live row may lag the latest event time before it counts as late.
LATENESS_TOLERANCE = 5


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, tagging each row with its table name in `source_table`."""
    tagged_dfs = [
        df.select(F.lit(name).alias("source_table"), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def reject_report(lines: DataFrame) -> DataFrame:
    """Count valid lines, and rejected lines by reason, per `feed` and `file_path`."""
    reason = F.when(
        ~F.col("feed").isin(*FEEDS),
        F.when(F.col("raw_line") == "", "empty").otherwise("shape"),
    )
    for name, feed in FEEDS.items():
        feed_reason = reject_reason(
            F.col("raw_line"), F.col("fields"), feed.checked_fields
        )
        reason = reason.when(F.col("feed") == name, feed_reason)
    status = F.coalesce(reason, F.lit("good")).alias("verdict")
    status_counts = with_fields(lines).groupBy("feed", "file_path", status).count()
    counts = [
        sum_where(F.col("verdict") == name, F.col("count")).alias(f"n_{name}")
        for name in ("good", *REJECT_REASONS)
    ]
    return status_counts.groupBy("feed", "file_path").agg(
        F.sum("count").alias("n_lines"), *counts
    )


def table_quality(df: DataFrame) -> DataFrame:
    """Summarize a feed table in one row: counts of total rows, duplicates and rows failing each check."""
    columns = [name for name in df.columns if name != "arrived_at"]
    checks = {
        "direction": lambda name: ~F.col(name).isin(LONG, SHORT),
        "volume": lambda name: F.col(name) < 0,
        "price": lambda name: ~is_positive(name),
        "ts": lambda name: all_not_null(name) & parse_time(F.col(name)).isNull(),
    }
    # Match columns to checks by suffix: `trade_price` and `last_price` both use the price check.
    by_suffix = {name.rpartition("_")[2]: name for name in columns}
    violations = {
        kind: check(by_suffix[kind]) if kind in by_suffix else F.lit(False)
        for kind, check in checks.items()
    }
    row_count = F.col("count")
    counts = {
        "n_rows": row_count,
        "n_repeats": row_count - 1,
        "n_with_null": F.when(~all_not_null(*columns), row_count),
        **{
            f"n_bad_{kind}": F.when(is_invalid, row_count)
            for kind, is_invalid in violations.items()
        },
    }
    totals = [
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in counts.items()
    ]
    return df.groupBy(columns).count().agg(*totals)


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `table_quality` on each named table and union the results."""
    return union_tables({name: table_quality(df) for name, df in tables.items()})


def arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `source_table`, `ts` and `arrived_at` for live feed rows with a valid event time."""
    return union_tables(
        {
            name: with_event_time(df.select("ts", "arrived_at"))
            for name, df in tables.items()
        }
    )


def arrival_lags(df: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_rows` and `lag` (seconds behind the running max event time) per key, `arrived_at` and `ts`.

    Rows with the same arrival time are ordered by `ts`, so they never lag each other. The ordering
    spans an entire feed, so the running max is computed in one-second blocks of arrival time.
    """
    counts = df.groupBy(*keys, "arrived_at", "ts").agg(
        F.count("*").alias("n_rows"), F.col("ts").alias("newest")
    )
    with_max_ts = running_aggregate(
        counts, keys, ["arrived_at", "ts"], {"newest": MAX}, blocks=[SECOND, DAY]
    )
    return with_max_ts.withColumn("lag", seconds_between("ts", "newest")).drop("newest")


def late_row_audit(
    tables: Mapping[str, DataFrame], tolerance: int = LATENESS_TOLERANCE
) -> DataFrame:
    """Count rows that lag by more than `tolerance` seconds, per live feed and event-time hour."""
    return (
        arrival_lags(arrivals(tables), "source_table")
        .groupBy("source_table", window_end("ts", HOUR).alias("hour_end"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_where(F.col("lag") > tolerance, F.col("n_rows")).alias("n_late"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
