from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from heftbook.sources.tables import AppendTable, DayTable, KeyedTable, StateTable
from tests.comparison import assert_rows
from tests.inputs import make_df

DAILY_SCHEMA = "dt string, value int"
KEYED_SCHEMA = "key string, value int"


def list_files(folder):
    return {path for path in folder.rglob("*") if path.is_file()}


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEYED_SCHEMA)
    assert_rows(table.read(), [])

    for version, value in [(1, 10), (1, 10), (11, 20)]:
        table.append(make_df(spark, KEYED_SCHEMA, [("a", value)]), version)

    assert_rows(table.read(), [("a", 10), ("a", 20)])
    assert_rows(table.read(version=1), [("a", 10)])


def test_incomplete_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEYED_SCHEMA)
    make_df(spark, KEYED_SCHEMA, [("a", 1)]).write.parquet(
        str(tmp_path / ".writing_interrupted")
    )
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(8).selectExpr(
                "if(id < 7, 'a', raise_error('lost')) AS key", "1 AS value"
            ),
            1,
        )
    assert_rows(table.read(), [])

    table.append(make_df(spark, KEYED_SCHEMA, [("a", 1), ("b", 2)]), 1)

    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_state_table_ignores_commit_without_success_marker_and_purges_replaced_versions(
    spark, tmp_path
):
    table = StateTable(spark, str(tmp_path), KEYED_SCHEMA, keep_history=False)
    no_marker_writer = make_df(spark, KEYED_SCHEMA, [("a", 0)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "commit=4_changes_interrupted"))

    for version, write in enumerate(
        [table.add, table.add, table.replace, table.add], start=1
    ):
        write(make_df(spark, KEYED_SCHEMA, [("a", version)]), version)

    assert_rows(table.read(), [("a", 3), ("a", 4)])
    assert [table.has_version(version) for version in (1, 2, 3, 4)] == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("n_rows", [3_000, 30_000])
def test_lookup_prunes_files_and_small_merges_avoid_full_rewrite(
    spark, tmp_path, n_rows
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEYED_SCHEMA,
        ["key"],
        compact_after=2,
        bucket_by=["key"],
        bucket_bytes=4_000,
    )
    table.merge(
        spark.range(n_rows).selectExpr("string(id) AS key", "int(id) AS value"), 0
    )
    for version, change in enumerate([("1", -1), ("2", None), ("new", 7)], start=1):
        table.merge(
            make_df(spark, KEYED_SCHEMA, [change]),
            version,
            delete=F.col("value").isNull(),
        )

    result_df = table.lookup(
        make_df(spark, "key string", [("1",), ("2",), ("3",), ("new",), ("unknown",)])
    )

    assert_rows(result_df, [("1", -1), ("3", 3), ("new", 7)])
    assert (
        spark.read.schema(KEYED_SCHEMA).parquet(*result_df.inputFiles()).count() < 3_000
    )
    assert table.read().count() == n_rows
    assert not list(tmp_path.glob("commit=[1-9]_full*"))


def test_replace_days_preserves_other_partitions_and_deletes_no_files(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.replace_days(
        make_df(
            spark,
            DAILY_SCHEMA,
            [("2025-05-08", 1), ("2025-05-09", 2), ("05/12:a", 3), (None, 4)],
        )
    )
    files_before = list_files(tmp_path)

    table.replace_days(
        make_df(spark, DAILY_SCHEMA, [("2025-05-09", 5), ("2025-05-09", 5)]),
        ["2025-05-09", "05/12:a"],
    )

    assert_rows(
        table.read(),
        [("2025-05-08", 1), ("2025-05-09", 5), ("2025-05-09", 5), (None, 4)],
    )
    assert files_before < list_files(tmp_path)
    assert table.superseded() == []


def test_replace_days_can_clear_all_partitions(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.replace_days(make_df(spark, DAILY_SCHEMA, [("2025-05-09", 1)]))

    table.replace_days(make_df(spark, DAILY_SCHEMA, []), table.days())

    assert_rows(table.read(), [])
    assert table.superseded() == [str(path) for path in tmp_path.glob("commit=1_*")]


def test_merge_matches_dict_semantics_across_compactions(spark, tmp_path):
    rng = Random(0)
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], compact_after=3, keep_history=False
    )
    expected = {}
    for version in range(7, 15):
        expected_before = dict(expected)
        changes = {
            key: rng.choice([None, 1, 2, 3]) for key in rng.sample([None, *"abcde"], 3)
        }
        table.merge(
            make_df(spark, KEYED_SCHEMA, changes.items()),
            version,
            delete=F.col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }

        assert_rows(table.read(), expected.items())
        assert_rows(table.read(before=version), expected_before.items())


def test_merge_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.merge(make_df(spark, KEYED_SCHEMA, [("a", 1)]), 5)
    updates_df = make_df(spark, KEYED_SCHEMA, [("a", 2)])

    table.merge(updates_df, 5)
    with pytest.raises(ValueError, match="cannot take 4"):
        table.merge(updates_df, 4)

    assert_rows(table.read(), [("a", 1)])


def test_compaction_deletes_only_commits_from_current_run(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            KEYED_SCHEMA,
            ["key"],
            compact_after=1,
            keep_history=False,
        )

    open_table().merge(make_df(spark, KEYED_SCHEMA, [("a", 0)]), 0)
    reopened_table = open_table()
    for version in (1, 2, 3):
        reopened_table.merge(make_df(spark, KEYED_SCHEMA, [("b", version)]), version)

    assert [reopened_table.has_version(version) for version in range(4)] == [
        True,
        False,
        True,
        True,
    ]
    assert_rows(reopened_table.read(), [("a", 0), ("b", 3)])
    superseded_paths = [
        *tmp_path.glob("commit=0_*"),
        *tmp_path.glob("commit=2_changes_*"),
    ]
    assert reopened_table.superseded() == [str(path) for path in superseded_paths]


def test_large_table_uses_larger_buckets_and_small_merge_avoids_full_rewrite(
    spark, tmp_path
):
    def write_and_list_buckets(n_rows):
        folder = tmp_path / str(n_rows)
        bucket_options = {"bucket_bytes": 1 << 10, "many_buckets": 1}
        table = KeyedTable(
            spark,
            str(folder),
            "id long, value long",
            ["id"],
            bucket_by=["id"],
            **bucket_options,
        )
        table.merge(spark.range(n_rows).selectExpr("id", "xxhash64(id) AS value"), 1)
        table.merge(spark.range(7, 8).selectExpr("id", "0L AS value"), 2)
        assert_rows(table.lookup(spark.range(7, 8)), [(7, 0)])
        assert table.read().count() == n_rows
        assert not list(folder.glob("commit=2_full*"))
        return list(folder.glob("commit=*/bucket=*"))

    assert len(write_and_list_buckets(320_000)) / len(
        write_and_list_buckets(20_000)
    ) == pytest.approx(4, abs=0.5)


def test_duplicate_rows_are_read_across_multiple_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "value int")

    table.append(spark.range(0, 5_000_000, 1, 1).select(F.lit(1).alias("value")), 1)

    rows_per_partition = [
        n_rows
        for _, n_rows in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 5_000_000
    assert max(rows_per_partition) < 5_000_000
