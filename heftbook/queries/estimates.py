"""Approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from heftbook.plans import sketches
from heftbook.sources.archive import Archive
from heftbook.sources.schemas import PRICE_TICKS, TRADES


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the accounts' top-two weights, for use in setting limits."""
    return sketches.weight_quantiles(*Archive(spark, data_dir).daily_tables())


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that have ever held each instrument."""
    return sketches.distinct_holders(Archive(spark, data_dir).daily_holdings)


def approx_busiest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which instruments account for at least 1% of all ticks."""
    return sketches.busiest_instruments(Archive(spark, data_dir).price_ticks)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for the live feeds, for use in tuning the allowed lateness."""
    return sketches.arrival_delays(
        Archive(spark, data_dir).by_name(TRADES, PRICE_TICKS)
    )
