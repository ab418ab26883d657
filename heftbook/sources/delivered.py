"""Line-by-line ingestion of raw feed files, so that every line is accounted for even if malformed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.functions.csv_lines import parse_lines
from heftbook.session import staged
from heftbook.sources.folders import Folder, create_file_stream_reader
from heftbook.sources.schemas import Feed

QUARANTINE_SCHEMA = "file_path string, raw_line string, reason string, dt string"

# Use only LF as the line separator, so that a stray carriage return cannot split a line.
_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# Each restored file is a partition folder of part files, with this key and the escaped file path as its value.
_RESTORED_PARTITION_KEY = "restored"


def restore_files(lines: DataFrame, feed: Feed, folder: str) -> None:
    """Restore a feed's files under `folder` from its archived lines, in arrival order.

    Each file becomes a `dt=DAY/restored=<path>/` partition, written directly by the tasks. The path is escaped,
    so it can neither point outside `folder` nor hide a file from Spark. `folder` must be new or empty.
    """
    if Folder(lines.sparkSession, folder).find("*"):
        raise FileExistsError(f"{folder} is not empty")
    path = F.regexp_replace("file_path", f"^{feed.name}/", "")
    feed_df = lines.filter(F.col("feed") == feed.name).withColumns(
        {"dt": _extract_partition_date(path), _RESTORED_PARTITION_KEY: path}
    )
    sorted_df = feed_df.hint("rebalance", _RESTORED_PARTITION_KEY).sortWithinPartitions(
        "dt", _RESTORED_PARTITION_KEY, "line_id"
    )
    writer = (
        sorted_df.select("dt", _RESTORED_PARTITION_KEY, "raw_line")
        .write.partitionBy("dt", _RESTORED_PARTITION_KEY)
        .mode("append")
    )
    # The reader strips one CRLF, so even a line ending in a carriage return round-trips unchanged.
    writer.text(folder, compression="none", lineSep="\r\n")


def _extract_partition_date(file_path: Column) -> Column:
    """Extract the `dt` partition value from a file's parent folder, or null if there is none."""
    parent = F.substring_index(
        F.substring_index(F.concat(F.lit("/"), file_path), "/", -2), "/", 1
    )
    return F.when(parent.startswith("dt="), F.substr(parent, F.lit(len("dt=") + 1)))


def _unescape(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), F.coalesce(decoded, text)).otherwise(text)


def _validate_lines(raw_df: DataFrame, feed: Feed, root: Folder) -> DataFrame:
    line = F.col("value")
    path = _unescape(F.substring_index("_metadata.file_path", f"{root.uri_path}/", -1))
    escaped_path = F.substring_index(
        F.substring_index(path, f"/{_RESTORED_PARTITION_KEY}=", -1), "/", 1
    )
    lines = raw_df.select(
        F.when(path.contains(f"/{_RESTORED_PARTITION_KEY}="), _unescape(escaped_path))
        .otherwise(path)
        .alias("file_path"),
        F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1))
        .otherwise(line)
        .alias("raw_line"),
    )
    return parse_lines(
        lines.withColumn("dt", _unescape(_extract_partition_date(F.col("file_path")))),
        feed.checked_fields,
    )


def read_lines(
    spark: SparkSession, feed: Feed, folder: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read every line in a feed's folder, or in its partitions for `days`, and validate it against the schema.

    Each row has the `file_path` relative to the folder, the `dt` partition value if any, the `raw_line`,
    the typed fields, and the rejection `reason`, which is null for valid lines.
    """
    root = Folder(spark, folder)
    paths = [root.path] if days is None else [root / f"dt={day}" for day in days]
    return _validate_lines(
        spark.read.options(**_READ_OPTIONS).format("text").load(paths), feed, root
    )


def stream_lines(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream and validate lines like `read_lines`, processing each new file once."""
    reader = create_file_stream_reader(spark, files_per_batch).options(**_READ_OPTIONS)
    return _validate_lines(
        reader.format("text").load(folder), feed, Folder(spark, folder)
    )


@contextmanager
def good_and_bad_lines(
    spark: SparkSession, validated_df: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid lines and the lines to quarantine, staged until exit so they are parsed only once."""
    is_invalid = F.col("reason").isNotNull()
    with staged(
        spark,
        validated_df.withColumn("raw_line", F.when(is_invalid, F.col("raw_line"))),
    ) as lines:
        yield lines.filter(~is_invalid), lines.filter(is_invalid)
