"""Readers and writers for feeds stored as folders of headerless CSV files."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from heftbook.sources.folders import create_file_stream_reader
from heftbook.sources.schemas import (
    OPENING_HOLDINGS,
    PRICE_TICKS,
    TRADES,
    Feed,
    SessionFeeds,
    build_schema,
)
from heftbook.sources.tables import DayTable

# Quotes inside a quoted field are escaped by doubling, and whitespace is never trimmed.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ROWS_PER_FILE = 2_000_000


def _read_options(multiline: bool) -> dict[str, str | bool]:
    # Spark maps an empty field to `nullValue` and then to null. Using a Unicode noncharacter
    # instead of the default empty string keeps a quoted empty string distinct from null.
    options = {**_CSV_OPTIONS, "nullValue": "\uffff"}
    # Without `lineSep`, Spark infers the separator from the first line break, even one inside a field.
    return {**options, "multiLine": True, "lineSep": "\n"} if multiline else options


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )


def write_csv(df: DataFrame, feed: Feed, folder: str, *partition_cols: str) -> None:
    """Write `df` to a new folder in the feed's layout, partitioned by `partition_cols`."""
    _writer(df.select(*feed.fields.names, *partition_cols)).partitionBy(
        *partition_cols
    ).save(folder)


def read_csv(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    day: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a feed's folder, or a single day's partition without listing the others.

    A type mismatch fails the read; use `heftbook.sources.delivered` to quarantine such lines instead.
    Pass `multiline` if quoted fields may contain line breaks; Spark then cannot split large files.
    """
    reader = spark.read.schema(feed.row_schema).options(
        **_read_options(multiline), mode="FAILFAST", basePath=folder
    )
    return reader.csv(folder if day is None else f"{folder}/dt={day}").select(
        feed.row_schema.names
    )


class CsvDayPartitionedTable(DayTable):
    """A `DayTable` that stores its `dt=DAY` partitions as headerless CSV, like the daily feeds."""

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(
            **_read_options(multiline=True), mode="FAILFAST"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _writer(df)


def stream_csv(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    files_per_batch: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stream CSV files from a feed's folder and all its subfolders, oldest first.

    A line with the wrong field count or an unparseable number has all its fields set to null. Its
    `damage` struct holds the `file_path`, `raw_line` and `reason`; `damage` is null for valid lines.
    NaN and infinities are valid numbers, timestamps remain strings, and empty lines are skipped.
    """
    names = feed.fields.names
    options = {
        **_read_options(multiline),
        "columnNameOfCorruptRecord": "misshapen",
        "columnPruning": False,
    }
    string_schema = build_schema(**dict.fromkeys([*names, "misshapen"], StringType()))
    raw_df = (
        create_file_stream_reader(spark, files_per_batch)
        .options(**options)
        .schema(string_schema)
        .csv(folder)
    )

    numeric_fields = [
        field for field in feed.fields if isinstance(field.dataType, NumericType)
    ]
    numeric_cols = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in numeric_fields
    }
    has_invalid_number = reduce(
        or_,
        [
            (F.col(name) != "") & parsed.isNull()
            for name, parsed in numeric_cols.items()
        ],
    )
    reason = F.when(F.col("misshapen").isNotNull(), "shape").when(
        has_invalid_number, "number"
    )
    raw_line = F.coalesce("misshapen", F.to_csv(F.struct(*names), _CSV_OPTIONS))
    is_valid = F.col("reason").isNull()
    return raw_df.select("*", "_metadata.file_path", reason.alias("reason")).select(
        *[
            F.when(is_valid, numeric_cols.get(name, F.col(name))).alias(name)
            for name in names
        ],
        F.when(
            ~is_valid, F.struct("file_path", raw_line.alias("raw_line"), "reason")
        ).alias("damage"),
    )


def stream_session(
    spark: SparkSession,
    opening_folder: str,
    trades_folder: str,
    ticks_folder: str,
    files_per_batch: int | None = None,
    multiline: bool = False,
) -> SessionFeeds:
    """Stream opening holdings, trades and price ticks from their folders.

    `files_per_batch` does not apply to opening holdings: all are due at the open, so any deferred would be late.
    """
    return SessionFeeds(
        stream_csv(spark, OPENING_HOLDINGS, opening_folder, None, multiline),
        stream_csv(spark, TRADES, trades_folder, files_per_batch, multiline),
        stream_csv(spark, PRICE_TICKS, ticks_folder, files_per_batch, multiline),
    )
