"""Console output: a header followed by one untruncated CSV line per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from heftbook.functions.times import format_time

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_LINES_PER_PAGE = 5_000


def to_csv_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row to a CSV `line`, formatting timestamps in the feeds' time zone."""
    timestamp_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    formatted_df = rows.withColumns(
        {name: format_time(name) for name in timestamp_cols}
    )
    return formatted_df.select(F.to_csv(F.struct("*"), _CSV_OPTIONS).alias("line"))


def from_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines back into rows with the given schema."""
    return lines.select(
        F.from_csv("line", schema.simpleString(), _CSV_OPTIONS).alias("row")
    ).select("row.*")


def _paginate(lines: DataFrame) -> DataFrame:
    """Concatenate lines into `text` pages of up to `_LINES_PER_PAGE` lines, preserving order."""
    indexed_df = lines.select(F.monotonically_increasing_id().alias("place"), "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    page = F.expr(f"place DIV {_LINES_PER_PAGE}").alias("page")
    return (
        indexed_df.groupBy(page)
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .orderBy("page")
        .select("text")
    )


def print_lines(lines: DataFrame, schema: StructType) -> None:
    """Print the header and all lines. Pages are built on the executors and fetched one partition at a time."""
    print(",".join(schema.names))
    for (text,) in _paginate(lines).toLocalIterator(prefetchPartitions=True):
        print(text)


def print_rows(rows: DataFrame, preview: int | None = None) -> None:
    """Print all rows in order, or only the first `preview` rows if given."""
    print_lines(
        to_csv_lines(rows if preview is None else rows.limit(preview)), rows.schema
    )
