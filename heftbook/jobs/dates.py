"""Date range filtering and iteration over date partitions."""

from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from heftbook.session import create_scratch_folder
from heftbook.sources.folders import Folder


class DayRange(NamedTuple):
    """An inclusive range of yyyy-MM-dd dates from `first` to `last`, unbounded by default."""

    first: str | None = None
    last: str | None = None

    def holds(self, day: Column) -> Column:
        return day.between(self.first or day, self.last or day)

    def among(self, days: Iterable[str]) -> list[str]:
        return [day for day in days if (self.first or day) <= day <= (self.last or day)]


def iter_date_partitions(
    df: DataFrame, date_col: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield a (date, DataFrame) pair for each non-null date in `date_col`, in ascending order.

    The input is first written to a scratch directory partitioned by date, so it is scanned only once.
    The yielded DataFrames are readable only until iteration ends.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.drop(date_col).schema)
    with create_scratch_folder(spark, "dates") as path:
        df.write.partitionBy(date_col).parquet(path)
        for partition_dir in Folder(spark, path).find(f"{date_col}=????-??-??"):
            yield date.fromisoformat(partition_dir.partition("=")[2]), reader.parquet(
                f"{path}/{partition_dir}"
            )
