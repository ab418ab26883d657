"""Keep a table in sync with a write-ahead log of all rows merged into it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from heftbook.session import staged
from heftbook.sources.tables import AppendTable, KeyedTable


@dataclass(frozen=True)
class Journal:
    """Write-ahead log that uses `merge` to apply each version of `entries` to `table` under the same version number.

    Entries are written first. If a run stops before merging them, the next run replays them.
    """

    entries: AppendTable
    table: KeyedTable
    merge: Callable[[DataFrame, int], None]

    def record(self, df: DataFrame) -> None:
        """Append `df` to the journal if it is non-empty, and bring the table up to date."""
        version = self._catch_up()
        with staged(self.entries.spark, df) as staged_df:
            if not staged_df.isEmpty():
                self.entries.append(staged_df, version)
        self._catch_up()

    def _catch_up(self) -> int:
        """Merge any pending entries and return the next unused version number."""
        version = (self.table.latest_version() or 0) + 1
        if not self.entries.has_version(version):
            return version
        self.merge(self.entries.read(version), version)
        return version + 1
