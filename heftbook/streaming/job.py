"""Base streaming jobs: append, upsert, and event-time-ordered processing.

Each job stores its checkpoint and tables in its own folder. A job recreated with the same folder
resumes from that checkpoint.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, Period
from heftbook.session import (
    JOB_SETTINGS,
    default_settings,
    job_settings,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
    staged,
)
from heftbook.sources.folders import Folder
from heftbook.sources.tables import AppendTable, KeyedTable, StateTable, parse_schema
from heftbook.streaming.clock import MIN_EVENT_TIME, MAX_EVENT_TIME, Clock

logger = logging.getLogger(__name__)

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
# RocksDB keeps state off-heap, and changelog checkpointing uploads only the changes on each commit.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file.
_PLAIN_FILE_MANAGER = (
    f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
)

# A key can have one row per second, so longer time ranges are split across tasks to limit skew.
_MAX_SCAN_SECONDS = 7 * DAY


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union the streams by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


class StreamJob(ABC):
    """Base class for jobs that write the streaming DataFrame `rows` to a sink.

    State and results are only valid for the job type and `parameters` that produced them. Both are saved
    in the job folder, and resuming with different values raises a ValueError.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        clock: Clock | None = None,
        **parameters: str | float,
    ):
        self.spark = rows.sparkSession
        self.rows = rows
        self.folder = folder
        self.clock = clock
        self._pin({"job": type(self).__name__, **parameters})

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def run_once(self, flush: bool = True) -> StreamingQuery:
        """Process all available input and stop. Open windows carry over to the next run.

        If `flush` is false, windows closed by the last batch are emitted in the next run, which saves a micro-batch.
        """
        query = self._start(flush, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def run_to_end(self) -> StreamingQuery:
        """Like `run_once`, but treat the available input as complete and finalize all windows."""
        query = self.run_once(flush=False)
        if self.clock is not None:
            self.clock.advance()
            self.run_once()
        return query

    def follow(self, every: int = 60) -> StreamingQuery:
        """Process new input with a trigger interval of `every` seconds until the returned query is stopped."""
        return self._start(flush=True, processingTime=f"{every} seconds")

    def _start(self, flush: bool, **trigger: bool | str) -> StreamingQuery:
        n_partitions = str(get_shuffle_partitions(self.spark))
        defaults = {
            **STATE_SETTINGS,
            **JOB_SETTINGS,
            "spark.sql.shuffle.partitions": n_partitions,
        }
        if Folder(self.spark, self.folder).is_mounted:
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                _PLAIN_FILE_MANAGER
            )
        flush_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower()
        }
        writer = (
            self._writer()
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        # The query copies the session config on start, so these settings only need to apply until then.
        with default_settings(self.spark, defaults), session_settings(
            self.spark, flush_settings
        ):
            return writer.start()

    def _pin(self, parameters: dict[str, str | float]) -> None:
        folder = Folder(self.spark, self.folder)
        requested_json = json.dumps(parameters, sort_keys=True)
        saved_json = folder.read_text("parameters.json")
        if saved_json is None:
            folder.write_text("parameters.json", requested_json)
        elif json.loads(saved_json) != parameters:
            saved_summary = ", ".join(
                f"{name}={value}" for name, value in json.loads(saved_json).items()
            )
            raise ValueError(
                f"{self.folder} holds a job with other parameters: {saved_summary}"
            )

    def _keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            keys,
            keep_history=False,
            bucket_by=bucket_by,
        )

    def _working_table(self, name: str, schema: StructType | str) -> StateTable:
        return StateTable(
            self.spark, f"{self.folder}/{name}", schema, keep_history=False
        )

    def _append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)


class AppendJob(StreamJob):
    """Appends each row of a stream exactly once to the Parquet table `folder`/table."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(parse_schema(self.rows.schema)).parquet(
            f"{self.folder}/table"
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )


class UpsertJob(StreamJob):
    """Upserts the changed rows of a streaming aggregation into `folder`/table, matching on `keys`."""

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str],
        **parameters: str | float,
    ):
        super().__init__(rows, folder, **parameters)
        self.table = self._keyed_table("table", rows.schema, keys)

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_version(batch_id):
            # The batch is already merged, but Spark only commits its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_df, batch_id)


class ForeachBatchJob(StreamJob):
    """Passes each micro-batch to `_process`, which may read it multiple times and must be idempotent.

    The batch is first staged in the shared folder. This evaluates the streaming operators only once
    and moves the rows out of the streaming session, where adaptive query execution is disabled.

    Malformed rows, flagged in `damage` (see `heftbook.sources.csv_feeds.stream_csv`), go to `quarantine` instead.
    """

    output_mode = "append"

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table(
            "quarantine", "file_path string, raw_line string, reason string"
        )

    @abstractmethod
    def _process(self, rows: DataFrame, batch_id: int) -> None: ...

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._stage
        )

    def _stage(self, batch_df: DataFrame, batch_id: int) -> None:
        with job_settings(self.spark), staged(self.spark, batch_df) as rows:
            if "damage" in rows.columns:
                malformed = rows.filter(all_not_null("damage.reason")).select(
                    "damage.*"
                )
                if n_malformed := malformed.count():
                    self.quarantine.append(malformed, batch_id)
                    logger.warning(
                        "%s: %d damaged lines were quarantined",
                        self.folder,
                        n_malformed,
                    )
                rows = rows.filter(~all_not_null("damage.reason")).drop("damage")
            self._process(rows, batch_id)


class Stretch(NamedTuple):
    """A newly finalized interval [`start`, `end`) in epoch seconds, with the block sizes (`blocks`) for scanning it."""

    start: int
    end: int
    blocks: Sequence[int]


class _WatermarkState(NamedTuple):
    """Max event time per feed (`reached`), min event time overall (`earliest`), and the watermark (`end`)."""

    reached: dict[str, int]
    earliest: int
    end: int


class OrderedJob(ForeachBatchJob):
    """Processes rows in order of the event-time column `time`, in whole periods, for order-dependent logic.

    A `period` is finalized once all `feeds` are `tolerance` seconds past it, or the clock is advanced past
    it; `unawaited` streams never delay this. Until then, its rows are buffered in a table. Spark's built-in
    watermark would silently drop late rows, and a missed trade leaves a position permanently wrong.

    `_advance` receives the rows of all periods finalized by a micro-batch, plus any late rows from earlier
    periods. It can use the batch operators, including their skew handling, with initial state from tables
    versioned by the `end` of the interval they cover.
    """

    def __init__(
        self,
        feeds: Sequence[DataFrame],
        folder: str,
        tolerance: int,
        time: str,
        period: Period,
        unawaited: Sequence[DataFrame] = (),
        **parameters: str | float,
    ):
        clock = Clock(feeds[0].sparkSession, folder, tolerance)
        self._feeds = [f"feed{i}" for i in range(len(feeds))]
        self._time = time
        self._period = period
        event_seconds = F.unix_seconds(time).alias("reached")
        tagged = [
            feed.select("*", F.lit(name).alias("feed"), event_seconds)
            for name, feed in zip(self._feeds, feeds)
        ]
        clock_events = clock.declarations.select(
            F.lit("clock").alias("feed"), F.col("until").alias("reached")
        )
        super().__init__(
            union_streams(*tagged, *unawaited, clock_events),
            folder,
            clock,
            **parameters,
        )
        self._waiting = self._working_table(
            "waiting", self.rows.drop("feed", "reached", "damage").schema
        )

    @abstractmethod
    def _advance(self, rows: DataFrame, interval: Stretch) -> None:
        """Process the rows before `interval.end` that were not passed to an earlier call."""

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        previous = self._progress_after(batch_id - 1) or _WatermarkState(
            {}, MAX_EVENT_TIME, MIN_EVENT_TIME
        )
        current = self._progress_after(batch_id) or self._record_progress(
            rows, previous, batch_id
        )
        events = rows.filter(all_not_null(self._time)).select(
            self._waiting.schema.names
        )
        if current.end == previous.end:
            self._waiting.add(events, batch_id)
            return

        max_event_time = max(
            current.reached.get(name, MIN_EVENT_TIME) for name in self._feeds
        )
        needs_split = (
            min(current.end, max_event_time) - max(previous.end, current.earliest)
            > _MAX_SCAN_SECONDS
        )
        interval = Stretch(
            previous.end, current.end, blocks=[DAY] if needs_split else []
        )
        buffered = events.union(self._waiting.read(before=batch_id))
        is_ready = F.unix_seconds(self._time) < current.end
        run_concurrently(
            self.spark,
            lambda: self._advance(buffered.filter(is_ready), interval),
            lambda: self._waiting.replace(buffered.filter(~is_ready), batch_id),
        )

    def _progress_after(self, batch_id: int) -> _WatermarkState | None:
        saved_json = Folder(self.spark, f"{self.folder}/closed").read_text(
            str(batch_id)
        )
        return None if saved_json is None else _WatermarkState(**json.loads(saved_json))

    def _record_progress(
        self, rows: DataFrame, previous: _WatermarkState, batch_id: int
    ) -> _WatermarkState:
        """Compute and save the batch's watermark, so a retry finalizes the same periods under any tolerance."""
        seconds = F.unix_seconds(self._time)
        stats = (
            rows.groupBy("feed")
            .agg(F.max("reached"), F.min(seconds), F.count_if(seconds < previous.end))
            .collect()
        )
        max_times = dict(previous.reached)
        min_time = previous.earliest
        for name, batch_max, batch_min, n_late in stats:
            if batch_max is not None:
                max_times[name] = max(batch_max, max_times.get(name, batch_max))
            if batch_min is not None:
                min_time = min(min_time, batch_min)
            if n_late:
                logger.warning(
                    "%s: %d rows came after their period had closed",
                    self.folder,
                    n_late,
                )

        slowest_feed_time = min(
            max_times.get(name, MIN_EVENT_TIME) for name in self._feeds
        )
        watermark = max(
            slowest_feed_time - self.clock.tolerance,
            max_times.get("clock", MIN_EVENT_TIME),
        )
        current = _WatermarkState(
            max_times, min_time, max(previous.end, self._period.start_of(watermark))
        )
        Folder(self.spark, f"{self.folder}/closed").write_text(
            str(batch_id), json.dumps(current._asdict())
        )
        return current
