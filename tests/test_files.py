"""Tests for reading and writing CSV feeds, covering both trusted files and raw deliveries."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from heftbook.sources.archive import Archive
from heftbook.sources.csv_feeds import read_csv, write_csv
from heftbook.sources.delivered import read_lines, restore_files
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    FEED_LINES_SCHEMA,
    PRICE_TICKS,
    TRADES,
)
from tests.comparison import assert_rows, assert_results_equal
from tests.inputs import make_df, write_lines


@pytest.mark.parametrize(
    "feed", [DAILY_HOLDINGS, DAILY_PRICES, TRADES], ids=lambda feed: feed.name
)
def test_csv_round_trip_preserves_values(spark, awkward_archive, tmp_path, feed):
    feed_df = Archive(spark, awkward_archive).read(feed).select(feed.row_schema.names)
    folder = str(tmp_path / "csv")

    write_csv(feed_df, feed, folder, *(["dt"] if feed.daily else []))

    assert_results_equal(read_csv(spark, feed, folder, multiline=True), feed_df)


def test_single_day_read_scans_only_its_partition(spark, tmp_path):
    write_lines(tmp_path / "dt=2025-05-08", ["1,A,Long,5"])
    write_lines(tmp_path / "dt=2025-05-09", ["2,B,Short,7"], "wanted.csv")

    holdings_df = read_csv(spark, DAILY_HOLDINGS, str(tmp_path), "2025-05-09")

    assert [path.rpartition("/")[2] for path in holdings_df.inputFiles()] == [
        "wanted.csv"
    ]
    assert_rows(holdings_df, [(2, "B", "Short", 7, "2025-05-09")])


def test_empty_partition_returns_no_rows_and_missing_partition_raises(spark, tmp_path):
    (tmp_path / "dt=2025-05-09").mkdir()

    assert_rows(read_csv(spark, DAILY_HOLDINGS, str(tmp_path), "2025-05-09"), [])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, DAILY_HOLDINGS, str(tmp_path), "2025-05-10")


def test_malformed_number_in_trusted_file_raises(spark, tmp_path):
    # Synthetic malformed line. The invalid number must not be silently parsed as null.
    write_lines(tmp_path, ["A,N/A,"])

    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, PRICE_TICKS, str(tmp_path)).collect()


def test_read_lines_accepts_lf_and_crlf_line_endings(spark, tmp_path):
    write_lines(tmp_path, ["A,1,\r", "B,2,", "\r"], "ticks.csv")

    assert_rows(
        read_lines(spark, PRICE_TICKS, str(tmp_path)).select(
            "file_path", "raw_line", "reason"
        ),
        [
            ("ticks.csv", "A,1,", None),
            ("ticks.csv", "B,2,", None),
            ("ticks.csv", "", "empty"),
        ],
    )


def test_restored_files_contain_all_archived_lines(spark, awkward_archive, tmp_path):
    lines_df = Archive(spark, awkward_archive).feed_lines

    restore_files(lines_df, TRADES, str(tmp_path))

    trade_lines_df = lines_df.filter(F.col("feed") == TRADES.name)
    assert_results_equal(
        read_lines(spark, TRADES, str(tmp_path)).select("raw_line"),
        trade_lines_df.select("raw_line"),
    )


def test_restore_files_prevents_path_traversal_and_overwrites(spark, tmp_path):
    landing_folder = tmp_path / "inner" / "landing"
    # Synthetic path traversal attempt.
    lines_df = make_df(
        spark,
        FEED_LINES_SCHEMA,
        [(1, "price_ticks", "price_ticks/../../escaped.csv", "A,1,")],
    )

    restore_files(lines_df, PRICE_TICKS, str(landing_folder))

    (restored_path,) = tmp_path.rglob("*escaped.csv")
    assert restored_path.is_relative_to(landing_folder)
    assert_rows(
        read_lines(spark, PRICE_TICKS, str(landing_folder)).select("file_path"),
        [("../../escaped.csv",)],
    )
    with pytest.raises(FileExistsError):
        restore_files(lines_df, PRICE_TICKS, str(landing_folder))
