"""Replay archived feeds through a streaming job to backfill its output or test a change on historical data."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.times import format_day, parse_time
from heftbook.session import (
    JOB_SETTINGS,
    default_settings,
    run_concurrently,
    create_scratch_folder,
    get_shuffle_partitions,
)
from heftbook.sources.csv_feeds import write_csv
from heftbook.sources.folders import Folder, create_file_stream_reader
from heftbook.sources.schemas import Feed
from heftbook.streaming.job import StreamJob

# A job may hold an entire batch in state, so larger archives are split into more batches.
ROWS_PER_STATE_PARTITION = 1_000_000
# Concurrent output writers let a task write several batches without first sorting its rows by batch.
_BATCH_SPLIT_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def _compute_split_points(df: DataFrame, seconds: Column, n_batches: int) -> list[int]:
    if n_batches < 2:
        return []
    quantiles = [i / n_batches for i in range(1, n_batches)]
    (split_points,) = df.agg(
        F.percentile_approx(seconds, quantiles, 50 * n_batches)
    ).first()
    return sorted(set(split_points or []))


class Replay:
    """Splits tables into batches at shared time boundaries and feeds them to a job one batch at a time.

    Rows are assigned to batches by the timestamp `time`. The boundaries split `reference_df` into
    `deliveries` batches of roughly equal size, or more if it and `other_dfs` are large.
    Rows are not modified; those with a null timestamp go in the first batch.

    Register feeds with `stream` or `csv_folder`, build the job on them in `job_folder`, then call `drive`.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        time: Column,
        deliveries: int,
        other_dfs: Sequence[DataFrame] = (),
    ):
        self.spark = reference_df.sparkSession
        self.job_folder = create_scratch_folder(self.spark, "job").path
        self._time = time
        self._feeds = create_scratch_folder(self.spark, "feeds")
        self._writes: list[Callable[[], None]] = []
        n_rows = sum(df.count() for df in (reference_df, *other_dfs))
        min_batches = ceil(
            n_rows / (ROWS_PER_STATE_PARTITION * get_shuffle_partitions(self.spark))
        )
        self._cuts = _compute_split_points(
            reference_df, F.unix_seconds(time), max(deliveries, min_batches)
        )

    @classmethod
    def in_event_order(
        cls, reference_df: DataFrame, *other_dfs: DataFrame, deliveries: int = 2
    ) -> "Replay":
        """Create a replay ordered by event time (`ts`), so no row arrives late."""
        return cls(reference_df, parse_time(F.col("ts")), deliveries, other_dfs)

    @classmethod
    def in_arrival_order(
        cls, reference_df: DataFrame, *other_dfs: DataFrame, deliveries: int = 3
    ) -> "Replay":
        """Create a replay ordered by `arrived_at`, reproducing the original arrival order."""
        return cls(reference_df, F.col("arrived_at"), deliveries, other_dfs)

    def stream(self, df: DataFrame, time: Column | None = None) -> DataFrame:
        """Return a stream that replays `df`. Pass `time` if `df` lacks the replay's time column."""
        staging_path, input_path = self._add_feed()
        batched = self._numbered(df, time)
        self._writes.append(
            lambda: batched.write.partitionBy("delivery").parquet(staging_path)
        )
        return (
            create_file_stream_reader(self.spark).schema(df.schema).parquet(input_path)
        )

    def csv_folder(
        self,
        df: DataFrame,
        feed: Feed,
        time: Column | None = None,
        by_day: bool = False,
    ) -> str:
        """Return a folder that will receive `df` as CSV files, partitioned by arrival date (`dt=DAY`) if `by_day`."""
        staging_path, input_path = self._add_feed()
        batched = self._numbered(df, time)
        if by_day:
            with_date = batched.withColumn("dt", format_day("arrived_at"))
            self._writes.append(
                lambda: write_csv(with_date, feed, staging_path, "delivery", "dt")
            )
        else:
            self._writes.append(
                lambda: write_csv(batched, feed, staging_path, "delivery")
            )
        return input_path

    def drive(self, job: StreamJob) -> DataFrame:
        """Run the job once per batch, restarting it from its checkpoint between batches.

        The last run finalizes all windows. Returns the job's result.
        """
        with self._feeds:
            with default_settings(self.spark, _BATCH_SPLIT_SETTINGS):
                run_concurrently(self.spark, *self._writes)
            for batch_index in range(len(self._cuts)):
                self._deliver(batch_index)
                job.run_once(flush=False)
            self._deliver(len(self._cuts))
            if job.clock is not None:
                job.clock.advance()
            job.run_once()
        return job.result()

    def _add_feed(self) -> tuple[str, str]:
        feed_path = f"{self._feeds.path}/{len(self._writes)}"
        Folder(self.spark, f"{feed_path}/inbox").create()
        return f"{feed_path}/waiting", f"{feed_path}/inbox"

    def _numbered(self, df: DataFrame, time: Column | None) -> DataFrame:
        seconds = F.unix_seconds(self._time if time is None else time)
        n_splits_passed = sum(
            (
                (F.col("_second") >= split_point).cast("int")
                for split_point in self._cuts
            ),
            F.lit(0),
        )
        batch_index = F.coalesce(n_splits_passed, F.lit(0))
        return (
            df.withColumn("_second", seconds)
            .withColumn("delivery", batch_index)
            .drop("_second")
        )

    def _deliver(self, batch_index: int) -> None:
        feeds_folder = Folder(self.spark, self._feeds.path)
        for staging_path in feeds_folder.find(f"*/waiting/delivery={batch_index}"):
            input_path = feeds_folder / f"{staging_path.partition('/')[0]}/inbox"
            for partition in feeds_folder.find(f"{staging_path}/dt=*") or [
                staging_path
            ]:
                feeds_folder.move(
                    partition,
                    f"{input_path}{partition.removeprefix(staging_path)}/delivery-{batch_index}",
                )
