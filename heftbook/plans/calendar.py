"""Trading calendar derived from the dates present in a daily table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_list(daily_df: DataFrame) -> DataFrame:
    """Return one row with `days`, the sorted distinct `dt` values. Its size depends on the calendar, not data volume."""
    return (
        daily_df.select("dt")
        .distinct()
        .agg(F.sort_array(F.collect_list("dt")).alias("days"))
    )


def trading_days(daily_df: DataFrame) -> DataFrame:
    """Return one row per `dt` with `day_number`, `previous_dt` (null on the first day) and `next_dt` (null on the last)."""
    day_number = F.col("day_number")
    numbered_days = day_list(daily_df).select(
        "days", F.posexplode("days").alias("day_number", "dt")
    )
    return numbered_days.select(
        "dt",
        day_number,
        F.get("days", day_number - 1).alias("previous_dt"),
        F.get("days", day_number + 1).alias("next_dt"),
    )
