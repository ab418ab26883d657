"""Helpers for building small tables, files and streams from inline test data."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heftbook.sources.schemas import Feed
from heftbook.sources.tables import parse_schema


def format_epoch_second(epoch_second: int) -> str:
    """Format an epoch second as a UTC timestamp string in the feed format."""
    return datetime.fromtimestamp(epoch_second, UTC).strftime("%Y-%m-%d %H:%M:%S")


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. Timestamps must be passed as strings."""
    rows = list(rows)
    columns = {}
    for index, field in enumerate(to_arrow_schema(schema)):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(field.type):
            columns[field.name] = (
                pa.array(values, pa.string()).cast(pa.timestamp("us")).cast(field.type)
            )
        else:
            columns[field.name] = pa.array(values, field.type)
    return pa.table(columns)


def make_df(
    spark: SparkSession, feed_or_schema: Feed | StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from rows, using the given schema or a feed's archive schema."""
    schema = (
        feed_or_schema.archive_schema
        if isinstance(feed_or_schema, Feed)
        else parse_schema(feed_or_schema)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_lines(
    directory: Path, lines: Iterable[str | tuple], filename: str | None = None
) -> str:
    """Atomically write a new CSV file to `directory` and return the directory path."""
    csv_lines = [
        line if isinstance(line, str) else ",".join(map(str, line)) for line in lines
    ]
    directory.mkdir(parents=True, exist_ok=True)
    staging_path = directory / ".writing"
    staging_path.write_bytes("".join(f"{line}\n" for line in csv_lines).encode())
    staging_path.rename(directory / (filename or f"{uuid4().hex}.csv"))
    return str(directory)


class ManualStreamSource:
    """A Parquet streaming source that tests append rows to on demand."""

    def __init__(self, spark: SparkSession, directory: Path, schema: StructType):
        directory.mkdir(parents=True)
        self._folder = directory
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(str(directory))

    def deliver(self, *rows: tuple) -> None:
        staging_path = self._folder / ".writing"
        pq.write_table(make_arrow_table(self._schema, rows), staging_path)
        staging_path.rename(self._folder / f"{uuid4().hex}.parquet")
