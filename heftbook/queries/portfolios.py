"""Portfolio similarity queries and account concentration models."""

from pyspark.sql import DataFrame, SparkSession

from heftbook.plans import learning, network
from heftbook.queries import REPORT_DAY
from heftbook.sources.archive import Archive

FIRST_SCORED_DAY = "2025-04-30"


def similar_portfolios(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Find all pairs of accounts that hold nearly the same instruments."""
    holdings, _ = Archive(spark, data_dir).daily_tables(day)
    return network.similar_portfolios(holdings)


def linked_account_groups(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Group accounts into connected components by portfolio similarity, with each group's top-two weight."""
    return network.linked_account_groups(*Archive(spark, data_dir).daily_tables(day))


def instrument_crowding_scores(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Score each instrument's centrality in the account-instrument holdings graph."""
    return network.crowding_scores(*Archive(spark, data_dir).daily_tables(day))


def account_concentration_segments(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Cluster accounts into four segments, from diversified to concentrated in a single position."""
    return learning.account_segments(*Archive(spark, data_dir).daily_tables(day)).drop(
        "dt"
    )


def next_day_breach_model(
    spark: SparkSession, data_dir: str, train_before: str = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict each account's probability of breaching the top-two limit the next day, training on earlier days."""
    return learning.next_day_breaches(
        *Archive(spark, data_dir).daily_tables(), train_before
    )


def concentration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account and day, with the likely cause: price, booking or account behaviour."""
    return learning.anomaly_scores(*Archive(spark, data_dir).daily_tables())
