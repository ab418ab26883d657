"""End-of-day valuation, concentration and risk."""

from pyspark.sql import DataFrame, SparkSession

from heftbook.jobs.daily_report import backfill_report, report_day
from heftbook.jobs.dates import DayRange
from heftbook.jobs.day_close import DayClose
from heftbook.jobs.restatement import RestatedReport
from heftbook.plans import concentration, limits, risk, valuation
from heftbook.queries import REPORT_DAY
from heftbook.session import run_concurrently, create_scratch_folder
from heftbook.sources.archive import Archive
from heftbook.sources.csv_feeds import write_csv
from heftbook.sources.folders import Folder
from heftbook.sources.schemas import DAILY_HOLDINGS, DAILY_PRICES, Feed


def daily_top_weight_report(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, n: int = 2
) -> DataFrame:
    """Export holdings and prices as date-partitioned CSV, then run the daily report job on them for one day."""

    def export_feed(feed: Feed, landing_dir: str) -> str:
        feed_dir = f"{landing_dir}/{feed.name}"
        write_csv(Archive(spark, data_dir).read(feed), feed, feed_dir, "dt")
        # The archive is complete, so a day without rows gets an empty partition directory.
        Folder(spark, f"{feed_dir}/dt={day}").create()
        return feed_dir

    with create_scratch_folder(spark, "day_folders") as landing_dir:
        feed_dirs = run_concurrently(
            spark,
            lambda: export_feed(DAILY_HOLDINGS, landing_dir),
            lambda: export_feed(DAILY_PRICES, landing_dir),
        )
        return report_day(
            spark,
            *feed_dirs,
            day,
            n,
            create_scratch_folder(spark, "report").path,
            multiline=True,
        )


def daily_top_weight_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily report table for all days and return its contents."""
    return backfill_report(
        *Archive(spark, data_dir).daily_tables(),
        create_scratch_folder(spark, "report").path,
    ).read()


def daily_top_weight_restatement(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Publish the report as of just after the close, restate it with late ticks and return the result."""
    archive = Archive(spark, data_dir)
    report = RestatedReport(spark, create_scratch_folder(spark, "restated").path, day)
    report.publish(archive.daily_holdings, archive.price_ticks)
    report.correct(archive.daily_holdings, archive.price_ticks)
    return report.table.read()


def end_of_day_close(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DayRange(),
    n: int = 2,
    first_day: str = REPORT_DAY,
) -> DataFrame:
    """Build end-of-day CSV partitions from the live feeds, then print and return the daily report based on them."""
    day_close = DayClose(
        spark, create_scratch_folder(spark, "closed_days").path, first_day
    )
    day_close.close(Archive(spark, data_dir).session_tables(), days)
    return day_close.print_report(days, n)


def daily_top_weight_carried_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report, forward-filling the last known close for halted instruments."""
    return valuation.build_forward_filled_report(
        *Archive(spark, data_dir).daily_tables()
    )


def daily_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per instrument and day."""
    return valuation.closing_prices(Archive(spark, data_dir).daily_prices)


def closing_price_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived closes that differ from the live feed's last ticks, with the market value impact."""
    archive = Archive(spark, data_dir)
    return valuation.find_close_mismatches(*archive.daily_tables(), archive.price_ticks)


def daily_holding_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every priced holding row with its closing price, value and weight."""
    return valuation.build_valuation_statement(*Archive(spark, data_dir).daily_tables())


def daily_top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two holding rows by value per account and day."""
    return valuation.get_top_holdings(*Archive(spark, data_dir).daily_tables())


def unpriced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held instruments that the daily report cannot value, with the reason for each."""
    return valuation.find_unpriced_holdings(*Archive(spark, data_dir).daily_tables())


def concentration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily top-1, 2, 5 and 10 weights and Herfindahl index."""
    return concentration.concentration_profile(*Archive(spark, data_dir).daily_tables())


def long_short_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily long, short and gross exposure after netting."""
    return concentration.long_short_exposure(*Archive(spark, data_dir).daily_tables())


def top_holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments that entered or left an account's top two holdings day over day."""
    return concentration.top_holding_changes(*Archive(spark, data_dir).daily_tables())


def instrument_holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders' share of each instrument's held volume."""
    return concentration.holder_concentration(Archive(spark, data_dir).daily_holdings)


def firm_concentration_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm-wide daily market value and top-ten weight, by exchange and in total."""
    return concentration.firm_concentration(*Archive(spark, data_dir).daily_tables())


def concentration_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive trading days with an account's top-two weight above 80%."""
    return limits.breach_episodes(*Archive(spark, data_dir).daily_tables())


def concentration_breach_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new breach of the 80% top-two limit to holding changes, price moves or a missing price."""
    return limits.breach_causes(*Archive(spark, data_dir).daily_tables())


def capped_weight_rebalance(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return target weights with each position capped at 25% of its account."""
    return limits.capped_weights(*Archive(spark, data_dir).daily_tables(day)).drop("dt")


def value_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's daily change in value into price and volume effects."""
    return risk.value_change_attribution(*Archive(spark, data_dir).daily_tables())


def historical_value_at_risk(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return each account's value at risk and worst loss under historical daily price moves."""
    return risk.historical_value_at_risk(*Archive(spark, data_dir).daily_tables(), day)
