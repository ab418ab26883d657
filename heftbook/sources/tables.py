"""Parquet tables with idempotent writes, so a job can retry after a failure without losing or duplicating rows.

Plain Parquet has no MERGE and no transactions, so every write is a *commit* to a new folder,
`commit=<version>...`, which becomes visible only once it is complete. Nothing is overwritten, and
readers never see a partial write. Each table supports one writer at a time.
"""

from collections.abc import Iterable, Sequence
from math import ceil, sqrt
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from heftbook.operators.joins import lookup_join
from heftbook.sources.folders import Folder, TemporaryFolder
from heftbook.sources.schemas import extend_schema

# Spark sizes input partitions by bytes. Without a row limit, highly compressible data would be read by only a few tasks.
ROWS_PER_FILE = 2_000_000


def parse_schema(schema: StructType | str) -> StructType:
    """Convert a DDL string or StructType to a schema with all columns nullable."""
    return extend_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)


class AppendTable:
    """An append-only table. Appending an existing version is a no-op.

    Like Spark's own checkpoints, each version is written to a hidden path and then renamed. Appending
    therefore never lists the table, regardless of how many versions it has.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = parse_schema(schema)

    def has_version(self, version: int) -> bool:
        return self.folder.contains(f"commit={version}")

    def append(self, rows: DataFrame, version: int) -> None:
        if not self.has_version(version):
            staging_folder = TemporaryFolder(self.folder, ".writing")
            with staging_folder as path:
                rows.select(self.schema.names).write.option(
                    "maxRecordsPerFile", ROWS_PER_FILE
                ).parquet(path)
                self.folder.move(staging_folder.name, self.folder / f"commit={version}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read all rows, or only those appended in `version`."""
        return self._scan("" if version is None else f"commit={version}").drop("commit")

    def read_after(self, version: int) -> DataFrame:
        """Read the rows of all versions greater than `version`."""
        df = self._scan("")
        return (
            df.filter(F.col("commit") > version).drop("commit")
            if "commit" in df.columns
            else df
        )

    def _scan(self, name: str) -> DataFrame:
        if not self.folder.contains(name):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder / name)


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str

    @property
    def n_buckets(self) -> int:
        """The bucket count of a `full` commit, parsed from the suffix of `kind`; 0 if it is not bucketed."""
        return int(self.kind.removeprefix("full") or 0)


class _VersionedTable:
    """A table whose commits, `commit=<version>_<kind>_<unique id>`, replace parts of earlier ones."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = parse_schema(schema)

    def has_version(self, version: int) -> bool:
        return bool(self._commits(version))

    def latest_version(self, before: int | None = None) -> int | None:
        return max(
            (commit.version for commit in self._commits(before=before)), default=None
        )

    def _commits(
        self, version: int | None = None, before: int | None = None
    ) -> list[_Commit]:
        commits = []
        for marker in self.folder.find(
            f"commit={'*' if version is None else version}_*/_SUCCESS"
        ):
            name = marker.partition("/")[0]
            commit_version, kind, _ = name.removeprefix("commit=").split("_")
            commits.append(_Commit(int(commit_version), kind, name))
        return sorted(
            commit for commit in commits if before is None or commit.version < before
        )

    def _commit(
        self,
        writer: DataFrameWriter,
        version: int,
        kind: str,
        subfolders: Iterable[str] = (),
    ) -> TemporaryFolder:
        target = TemporaryFolder(self.folder, f"commit={version}_{kind}")
        for name in subfolders:
            Folder(self.spark, f"{target.path}/{name}").create()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            target.path, mode="append"
        )
        return target

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        schema = extend_schema(schema, commit=StringType())
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self._reader().schema(schema).option("basePath", self.folder.path)
        return reader.load([self.folder / path for path in paths]).select(schema.names)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")


class DayTable(_VersionedTable):
    """A table partitioned by day (`dt=DAY`). Each partition is read from the latest commit that contains it."""

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only those for `days`."""
        partition_paths = self._day_folders()
        paths = [
            partition_paths[day]
            for day in (partition_paths if days is None else days)
            if day in partition_paths
        ]
        return self._scan(paths, self.schema).drop("commit")

    def days(self) -> list[str]:
        """Return the days that have a committed partition, in sorted order."""
        return sorted(self._day_folders())

    def replace_days(self, rows: DataFrame, days: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `days`."""
        partition_paths = self._day_folders()
        replaced_partitions = [
            partition_paths[day].partition("/")[2]
            for day in days
            if day in partition_paths
        ]
        writer = self._writer(rows.select(self.schema.names)).partitionBy("dt")
        self._commit(
            writer,
            (self.latest_version() or 0) + 1,
            "days",
            subfolders=replaced_partitions,
        )

    def superseded(self) -> list[str]:
        """Return the paths of commits that are safe to delete because all their partitions have been replaced."""
        commits = self._commits()
        active_commits = {
            path.partition("/")[0] for path in self._day_folders().values()
        }
        return [
            self.folder / commit.name
            for commit in commits
            if commit.name not in active_commits
        ]

    def _day_folders(self) -> dict[str, str]:
        commit_order = {
            commit.name: index for index, commit in enumerate(self._commits())
        }
        partitions = [path.split("/") for path in self.folder.find("commit=*/dt=*")]
        committed = sorted(
            (commit_order[commit], commit, day)
            for commit, day in partitions
            if commit in commit_order
        )
        return {
            unquote(day.removeprefix("dt=")): f"{commit}/{day}"
            for _, commit, day in committed
        }


class _MergeOnReadTable(_VersionedTable):
    """A table read as its latest snapshot (`full`) plus later deltas (`changes`, or `folded` once compacted).

    If `keep_history` is false, commits made in the current run are deleted once they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep_history: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.keep_history = keep_history
        self._own_commits: dict[str, TemporaryFolder] = {}

    def superseded(self) -> list[str]:
        """Return the paths of commits that are safe to delete, even if the last write is retried."""
        commits = self._commits()
        earlier_commits = [
            commit for commit in commits if commit.version < commits[-1].version
        ]
        snapshot, deltas = self._layers_of(earlier_commits)
        return [
            self.folder / commit.name
            for commit in earlier_commits
            if commit != snapshot and commit not in deltas
        ]

    def _layers(
        self, before: int | None = None
    ) -> tuple[_Commit | None, list[_Commit]]:
        return self._layers_of(self._commits(before=before))

    @staticmethod
    def _layers_of(commits: Iterable[_Commit]) -> tuple[_Commit | None, list[_Commit]]:
        snapshot, deltas = None, []
        for commit in commits:
            if commit.kind.startswith("full"):
                snapshot, deltas = commit, []
            else:
                deltas = [commit] if commit.kind == "folded" else [*deltas, commit]
        return snapshot, deltas

    def _store(self, writer: DataFrameWriter, version: int, kind: str) -> None:
        commit = self._commit(writer, version, kind)
        if not self.keep_history:
            self._own_commits[commit.path] = commit
            for path in self._own_commits.keys() & self.superseded():
                self._own_commits.pop(path).remove()


class StateTable(_MergeOnReadTable):
    """Job state persisted between processing steps. Writing an existing version is a no-op."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state prior to version `before`."""
        snapshot, deltas = self._layers(before)
        return self._scan(
            [commit.name for commit in (snapshot, *deltas) if commit], self.schema
        ).drop("commit")

    def add(self, rows: DataFrame, version: int) -> None:
        if not self.has_version(version):
            self._store(
                self._writer(rows.select(self.schema.names)), version, "changes"
            )

    def replace(self, rows: DataFrame, version: int) -> None:
        if not self.has_version(version):
            self._store(self._writer(rows.select(self.schema.names)), version, "full")


class KeyedTable(_MergeOnReadTable):
    """A table with one row per key, maintained by upserts and deletes. Merging an existing version is a no-op.

    A merge writes only the changed rows, and a read returns the latest row per key. Every `compact_after`
    merges, the deltas are compacted into one commit. The whole table is rewritten only once they reach
    a quarter of its size, so write cost stays proportional to the amount of changed data.

    If `bucket_by` is set to a subset of the keys, a large table is stored in hash buckets of about `bucket_bytes`,
    and `lookup` prunes the buckets it does not need. Beyond `many_buckets`, bucket count and bucket size both
    grow with the square root of the table size, so that very large tables avoid millions of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
        keep_history: bool = True,
        bucket_by: Sequence[str] = (),
        bucket_bytes: int = 128 << 10,
        many_buckets: int = 1_024,
    ):
        super().__init__(spark, path, schema, keep_history)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.bucket_by = list(bucket_by)
        self.bucket_bytes = bucket_bytes
        self.many_buckets = many_buckets

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        snapshot, deltas = self._layers(before)
        return self._combined([snapshot.name] if snapshot else [], deltas)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` that match a row of `keys_df` on the `bucket_by` columns."""
        keys_df = keys_df.select(self.bucket_by).distinct()
        snapshot, deltas = self._layers(before)
        paths = [snapshot.name] if snapshot else []
        if snapshot and snapshot.n_buckets:
            buckets = (
                keys_df.select(self._bucket(snapshot.n_buckets)).distinct().collect()
            )
            if len(buckets) < 0.9 * snapshot.n_buckets:
                paths = list(
                    filter(
                        self.folder.contains,
                        [f"{snapshot.name}/bucket={bucket}" for (bucket,) in buckets],
                    )
                )
        return lookup_join(
            self._combined(paths, deltas), keys_df, self.bucket_by, "left_semi"
        )

    def merge(
        self, rows: DataFrame, version: int, delete: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key. Keys whose rows match `delete` are deleted instead."""
        if self.has_version(version):
            return
        latest_version = self.latest_version()
        if latest_version is not None and version < latest_version:
            raise ValueError(
                f"{self.folder.path} is at version {latest_version} and cannot take {version}"
            )

        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        changes_df = rows.select(*self.schema.names, is_deleted.alias("_deleted"))
        if latest_version is None:
            self._store(self._writer(self._kept(changes_df)), version, "full")
        else:
            self._store(self._writer(changes_df), version, "changes")
        self._compact(version)

    def _compact(self, version: int) -> None:
        """Rewrite the table if a quarter of it is unbucketed or changed; otherwise compact the deltas when due."""
        snapshot, deltas = self._layers()
        is_due = len(deltas) >= self.compact_after
        if not is_due and not self.bucket_by:
            return
        bucketed_bytes = self._bytes_in(snapshot.n_buckets)
        delta_bytes = sum(self.folder.size_of(commit.name) for commit in deltas)
        total_bytes = (
            bucketed_bytes or self.folder.size_of(snapshot.name)
        ) + delta_bytes
        if self.bucket_by and total_bytes - bucketed_bytes >= max(
            4 * self.bucket_bytes, total_bytes / 4
        ):
            n_buckets = self._buckets_for(
                self.folder.size_of(snapshot.name) + delta_bytes
            )
            bucketed_df = (
                self.read()
                .withColumn("bucket", self._bucket(n_buckets))
                .hint("rebalance", "bucket")
            )
            self._store(
                self._writer(bucketed_df).partitionBy("bucket"),
                version,
                f"full{n_buckets}",
            )
        elif is_due and delta_bytes >= total_bytes / 4 and not bucketed_bytes:
            self._store(self._writer(self.read()), version, "full")
        elif is_due:
            self._store(self._writer(self._latest_changes(deltas)), version, "folded")

    def _buckets_for(self, n_bytes: int) -> int:
        uncapped_buckets = n_bytes / self.bucket_bytes
        return ceil(min(uncapped_buckets, sqrt(uncapped_buckets * self.many_buckets)))

    def _bytes_in(self, n_buckets: int) -> float:
        """Estimate a bucketed commit's size without listing its files, by inverting `_buckets_for`."""
        return n_buckets * self.bucket_bytes * max(n_buckets / self.many_buckets, 1)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(n_buckets))

    def _combined(
        self, snapshot_paths: Sequence[str], deltas: Sequence[_Commit]
    ) -> DataFrame:
        snapshot_df = self._scan(snapshot_paths, self.schema).drop("commit")
        if not deltas:
            return snapshot_df
        changes_df = self._latest_changes(deltas)
        changed_keys_df = changes_df.select(
            [F.col(key).alias(f"_changed_{key}") for key in self.keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys
        ]
        return snapshot_df.join(
            changed_keys_df, join_condition, "left_anti"
        ).unionByName(self._kept(changes_df))

    def _latest_changes(self, commits: Sequence[_Commit]) -> DataFrame:
        changes_df = self._scan(
            [commit.name for commit in commits],
            extend_schema(self.schema, _deleted=BooleanType()),
        )
        if len(commits) == 1:
            return changes_df.drop("commit")
        version = F.substring_index("commit", "_", 1).cast("bigint")
        value_columns = [
            name for name in changes_df.columns if name not in (*self.keys, "commit")
        ]
        return changes_df.groupBy(*self.keys).agg(
            *[F.max_by(name, version).alias(name) for name in value_columns]
        )

    def _kept(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~F.col("_deleted")).select(self.schema.names)
