"""Ingest CSV files from landing folders, appending each file exactly once to a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heftbook.plans.positions import opening_events
from heftbook.session import run_concurrently
from heftbook.sources.delivered import (
    QUARANTINE_SCHEMA,
    good_and_bad_lines,
    stream_lines,
)
from heftbook.sources.schemas import OPENING_HOLDINGS, Feed
from heftbook.streaming.job import StreamJob


class FeedLoader(StreamJob):
    """Routes a stream of validated lines: parsed valid records go to `table`, invalid lines to `quarantine`."""

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(lines, folder)
        self.quarantine = self._append_table("quarantine", QUARANTINE_SCHEMA)
        self.table = self._append_table(
            "table", lines.drop(*self.quarantine.schema.names).schema
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with good_and_bad_lines(self.spark, batch_df) as (valid, invalid):
            run_concurrently(
                self.spark,
                lambda: self.table.append(valid, batch_id),
                lambda: self.quarantine.append(invalid, batch_id),
            )


def load_feed(
    spark: SparkSession,
    feed: Feed,
    source_path: str,
    folder: str,
    files_per_batch: int | None = None,
) -> FeedLoader:
    """Create a job that loads the files under `source_path` without transforming them."""
    return FeedLoader(stream_lines(spark, feed, source_path, files_per_batch), folder)


def load_opening_events(
    spark: SparkSession,
    source_path: str,
    folder: str,
    session_open: str,
    files_per_batch: int | None = None,
) -> FeedLoader:
    """Create a job that loads opening holdings as the session's initial position events at `session_open`."""
    lines = stream_lines(spark, OPENING_HOLDINGS, source_path, files_per_batch)
    return FeedLoader(opening_events(lines, session_open), folder)
