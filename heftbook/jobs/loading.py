"""Load daily partitions of raw CSV into typed tables and quarantine malformed lines."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from heftbook.functions.times import format_day
from heftbook.session import run_concurrently
from heftbook.sources.delivered import QUARANTINE_SCHEMA, good_and_bad_lines, read_lines
from heftbook.sources.folders import Folder
from heftbook.sources.schemas import Feed
from heftbook.sources.tables import DayTable


class LoadedFeed(NamedTuple):
    """A feed's typed and quarantine tables. Every line of a loaded day is in exactly one of them."""

    table: DayTable
    quarantine: DayTable


def load_day_folders(
    spark: SparkSession,
    feed: Feed,
    source_path: str,
    output_path: str,
    days: Sequence[str] | None = None,
) -> LoadedFeed:
    """Load a daily feed's partitions for `days` (default: all) into `output_path`/table and `output_path`/quarantine.

    Reloading a day overwrites its partition in both tables. For feeds with timestamps, `misfiled`
    flags rows whose event date differs from their partition date.
    """
    with good_and_bad_lines(spark, read_lines(spark, feed, source_path, days)) as (
        valid_df,
        invalid_df,
    ):
        typed_df = valid_df.select(*feed.fields.names, "dt")
        if "ts" in typed_df.columns:
            typed_df = typed_df.withColumn("misfiled", format_day("ts") != F.col("dt"))
        if days is None:
            days = [
                unquote(name.removeprefix("dt="))
                for name in Folder(spark, source_path).find("dt=*")
            ]

        table = DayTable(spark, f"{output_path}/table", typed_df.schema)
        quarantine = DayTable(spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA)
        run_concurrently(
            spark,
            lambda: table.replace_days(typed_df, days),
            lambda: quarantine.replace_days(invalid_df, days),
        )
    return LoadedFeed(table, quarantine)
