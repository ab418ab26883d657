"""A job's event-time clock, which can be advanced manually when the feeds are idle."""

from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.times import DAY, epoch_seconds
from heftbook.plans.quality import LATENESS_TOLERANCE
from heftbook.sources.folders import Folder, create_file_stream_reader

# Sentinel bounds that lie outside every window a valid event time can fall in.
MIN_EVENT_TIME = epoch_seconds("0001-01-01 00:00:00") - 366 * DAY
MAX_EVENT_TIME = epoch_seconds("9999-12-31 00:00:00") + 366 * DAY


class Clock:
    """The event-time clock of the job in `folder`: the maximum event time minus `tolerance` seconds.

    Event time advances only when rows arrive, so the last windows before a lunch break, market close or
    the end of the input would stay open. `advance` marks the feeds complete up to a given time, and the
    job reads these `declarations` as an additional heartbeat stream.

    Window durations on a `watermarked` stream must evenly divide `period`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: int = LATENESS_TOLERANCE,
        period: int = DAY,
    ):
        self.tolerance = tolerance
        self._lead_micros = ceil(-MIN_EVENT_TIME / period) * period * 1_000_000
        self._folder = Folder(spark, f"{folder}/clock")
        self._folder.create()
        self.declarations = (
            create_file_stream_reader(spark)
            .schema("until bigint")
            .csv(self._folder.path)
        )

    def advance(self, until: int = MAX_EVENT_TIME) -> None:
        """Declare that no more rows before epoch second `until` will arrive. The default marks the end of input.

        The job must consume its entire backlog by its next micro-batch, or the remaining rows will be late.
        """
        self._folder.write_text(f"{uuid4().hex}.csv", f"{until}\n")

    def watermarked(self, events_df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Add a watermark on `time_col` that follows the clock. Apply any filters before calling this, not after.

        Spark's watermark starts in 1970 and would drop earlier events, so `time_col` is shifted forward by
        about two thousand years, in whole periods. Use `true_time` to shift the results back.
        """
        # Use placeholders rather than nulls because Spark pushes a join's null checks below the watermark.
        columns = {
            field.name: F.lit(0).cast(field.dataType) for field in events_df.schema
        }
        columns |= {
            time_col: F.timestamp_seconds(F.col("until") + self.tolerance),
            "_is_event": F.lit(False),
        }
        heartbeats_df = self.declarations.select(
            [value.alias(name) for name, value in columns.items()]
        )
        combined_df = events_df.withColumn("_is_event", F.lit(True)).unionByName(
            heartbeats_df
        )
        shifted_df = combined_df.withColumn(
            time_col, F.timestamp_micros(F.unix_micros(time_col) + self._lead_micros)
        )
        # Reference the event-time column so predicate pushdown cannot drop heartbeats before they advance the watermark.
        is_event = F.when(F.col("_is_event"), F.col(time_col)).isNotNull()
        return (
            shifted_df.withWatermark(time_col, f"{self.tolerance} seconds")
            .filter(is_event)
            .drop("_is_event")
        )

    def true_time(self, time_col: Column | str) -> Column:
        """Convert a shifted timestamp from a `watermarked` stream back to the original event time."""
        return F.timestamp_micros(F.unix_micros(time_col) - self._lead_micros)
