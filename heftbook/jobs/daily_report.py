"""Daily top-N weight report jobs: single-day runs, runs on unvalidated input, and historical backfills."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.jobs.dates import DayRange
from heftbook.jobs.loading import load_day_folders
from heftbook.plans.valuation import REPORT_SCHEMA, build_top_weight_report
from heftbook.session import run_concurrently
from heftbook.sources.csv_feeds import read_csv
from heftbook.sources.schemas import DAILY_HOLDINGS, DAILY_PRICES
from heftbook.sources.tables import DayTable

logger = logging.getLogger(__name__)


def report_table(spark: SparkSession, path: str) -> DayTable:
    """Return the report table at `path`, partitioned by day."""
    return DayTable(spark, path, REPORT_SCHEMA)


def _publish(
    table: DayTable,
    holdings: DataFrame,
    prices: DataFrame,
    days: Sequence[str],
    top_n: int,
) -> None:
    day_filter = F.col("dt").isin(list(days))
    report_df = build_top_weight_report(
        holdings.filter(day_filter), prices.filter(day_filter), top_n
    )
    table.replace_days(report_df.hint("rebalance", "dt"), days)


def report_day(
    spark: SparkSession,
    holdings_path: str,
    prices_path: str,
    day: str,
    top_n: int = 2,
    output_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Build the report for one day, reading only that day's `dt=DAY` CSV partitions.

    If `output_path` is set, the result is first written to the report table there. A missing input
    partition raises an error instead of producing an empty report.
    """
    holdings = read_csv(spark, DAILY_HOLDINGS, holdings_path, day, multiline)
    prices = read_csv(spark, DAILY_PRICES, prices_path, day, multiline)
    if output_path is None:
        return build_top_weight_report(holdings, prices, top_n)
    table = report_table(spark, output_path)
    _publish(table, holdings, prices, [day], top_n)
    return table.read().filter(F.col("dt") == day)


def report_deliveries(
    spark: SparkSession,
    holdings_path: str,
    prices_path: str,
    output_path: str,
    top_n: int = 2,
    days: Sequence[str] | None = None,
) -> DayTable:
    """Validate and load raw daily partitions, then write a report on the valid rows to `output_path`/report.

    Each feed's typed rows and quarantined lines are stored under `output_path`/<feed>.
    """
    holdings, prices = run_concurrently(
        spark,
        lambda: load_day_folders(
            spark,
            DAILY_HOLDINGS,
            holdings_path,
            f"{output_path}/{DAILY_HOLDINGS.name}",
            days,
        ),
        lambda: load_day_folders(
            spark, DAILY_PRICES, prices_path, f"{output_path}/{DAILY_PRICES.name}", days
        ),
    )
    table = report_table(spark, f"{output_path}/report")
    _publish(
        table,
        holdings.table.read(),
        prices.table.read(),
        holdings.table.days() if days is None else days,
        top_n,
    )
    return table


def _batch_days(
    row_counts: Mapping[str, int], rows_per_write: int
) -> Iterator[list[str]]:
    """Yield sorted days in batches of about `rows_per_write` rows. A day is never split across batches."""
    batch, n_rows = [], 0
    for day in sorted(row_counts):
        batch.append(day)
        n_rows += row_counts[day]
        if n_rows >= rows_per_write:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def backfill_report(
    holdings: DataFrame,
    prices: DataFrame,
    output_path: str,
    first_day: str | None = None,
    last_day: str | None = None,
    top_n: int = 2,
    run: str = "initial",
    rows_per_write: int = 100_000_000,
) -> DayTable:
    """Backfill the report from `first_day` through `last_day`, or for all days by default.

    A completion marker is written per day under the `run` name. Rerunning with the same name skips
    completed days; a new name recomputes and overwrites them. Small days are written in batches, so an
    interruption loses the work on about `rows_per_write` holdings rows or one day.
    """
    table = report_table(holdings.sparkSession, output_path)
    day_range = DayRange(first_day, last_day)
    holdings_in_range = holdings.filter(day_range.holds(F.col("dt")))
    existing_days = day_range.among(table.days())
    # Collects one row per day. Existing days that no longer have holdings are recomputed too, which clears them.
    row_counts = dict.fromkeys(existing_days, 0) | dict(
        holdings_in_range.groupBy("dt").count().collect()
    )

    def get_marker_path(day: str) -> str:
        return f"_finished/{quote(run, safe='')}-top{top_n}/{quote(day, safe='')}.done"

    pending = {
        day: n_rows
        for day, n_rows in row_counts.items()
        if not table.folder.contains(get_marker_path(day))
    }
    for days in _batch_days(pending, rows_per_write):
        _publish(table, holdings, prices, days, top_n)
        for day in days:
            table.folder.write_text(get_marker_path(day), "")
        logger.info(
            "%s: stored the days from %s through %s", output_path, days[0], days[-1]
        )
    return table
