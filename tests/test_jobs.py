"""Tests for interrupting, resuming and rerunning the batch jobs."""

import pytest
from pyspark.sql import functions as F

from heftbook.jobs.daily_report import backfill_report, report_table
from heftbook.jobs.dates import DayRange
from heftbook.jobs.day_close import DayClose
from heftbook.jobs.hourly_replay import replay_hourly
from heftbook.jobs.loading import load_day_folders
from heftbook.jobs.price_history import PriceHistory
from heftbook.jobs.restatement import RestatedReport
from heftbook.jobs.roll_forward import HoldingsBook
from heftbook.plans.intraday import IntradaySettings
from heftbook.sources.csv_feeds import read_csv
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    OPENING_HOLDINGS,
    PRICE_TICKS,
    TRADES,
    SessionFeeds,
)
from heftbook.sources.tables import DayTable, KeyedTable
from tests.comparison import assert_rows
from tests.inputs import make_df, write_lines

DAYS = THURSDAY, FRIDAY, MONDAY = "2025-05-08", "2025-05-09", "2025-05-12"


class TestBackfill:
    @staticmethod
    def tables(spark, price):
        holdings = make_df(
            spark, DAILY_HOLDINGS, [(1, "A", "Long", 10, day) for day in DAYS]
        )
        return holdings, make_df(
            spark, DAILY_PRICES, [("A", price, f"{day} 15:00:00", day) for day in DAYS]
        )

    def test_resume_skips_completed_days(self, spark, tmp_path, monkeypatch):
        original_replace_days = DayTable.replace_days

        def fail_on_friday(table, rows, days):
            if FRIDAY in days:
                raise InterruptedError
            original_replace_days(table, rows, days)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DayTable, "replace_days", fail_on_friday)
            backfill_report(
                *self.tables(spark, price=1), str(tmp_path), rows_per_write=1
            )

        # Use a different price to identify the days computed by the second run.
        table = backfill_report(*self.tables(spark, price=2), str(tmp_path))

        assert_rows(
            table.read().select("dt", "market_value"),
            [(THURSDAY, 10.0), (FRIDAY, 20.0), (MONDAY, 20.0)],
        )

    def test_rerun_overwrites_only_requested_partition(self, spark, tmp_path):
        backfill_report(*self.tables(spark, price=1), str(tmp_path))

        backfill_report(
            *self.tables(spark, price=2), str(tmp_path), FRIDAY, FRIDAY, run="corrected"
        )

        stored = report_table(spark, str(tmp_path)).read()
        assert_rows(
            stored.select("dt", "market_value"),
            [(THURSDAY, 10.0), (FRIDAY, 20.0), (MONDAY, 10.0)],
        )

    def test_new_run_clears_partition_when_holdings_are_removed(self, spark, tmp_path):
        holdings, prices = self.tables(spark, price=1)
        backfill_report(holdings, prices, str(tmp_path))

        table = backfill_report(
            holdings.filter(F.col("dt") == MONDAY),
            prices,
            str(tmp_path),
            FRIDAY,
            run="corrected",
        )

        assert_rows(table.read().select("dt"), [(THURSDAY,), (MONDAY,)])


def test_reload_overwrites_data_and_quarantine_partitions(spark, tmp_path):
    output_path = str(tmp_path / "loaded")
    # Synthetic malformed lines.
    write_lines(
        tmp_path / "first" / f"dt={THURSDAY}",
        [f"A,1,{THURSDAY} 15:00:00", "A;1"],
        "a.csv",
    )
    write_lines(tmp_path / "first" / f"dt={FRIDAY}", ["A,2,", "A,N/A,"], "b.csv")
    write_lines(
        tmp_path / "resent" / f"dt={FRIDAY}", [f"A,3,{THURSDAY} 15:00:01"], "b.csv"
    )
    load_day_folders(spark, DAILY_PRICES, str(tmp_path / "first"), output_path)

    loaded = load_day_folders(
        spark, DAILY_PRICES, str(tmp_path / "resent"), output_path, [FRIDAY]
    )

    prices = loaded.table.read().select("dt", "last_price", "misfiled")
    assert_rows(prices, [(THURSDAY, 1.0, False), (FRIDAY, 3.0, True)])
    assert_rows(
        loaded.quarantine.read(), [(f"dt={THURSDAY}/a.csv", "A;1", "shape", THURSDAY)]
    )


def test_correction_rewrites_only_restated_accounts_and_is_idempotent(spark, tmp_path):
    close_ts = f"{FRIDAY} 15:00:00"
    holdings = make_df(
        spark,
        DAILY_HOLDINGS,
        [(n, symbol, "Long", 10, FRIDAY) for n, symbol in enumerate("ABC")],
    )
    on_time = [(symbol, 1, close_ts, f"{FRIDAY} 15:00:05") for symbol in "AB"]
    ticks = make_df(
        spark,
        PRICE_TICKS,
        on_time
        + [(symbol, 2, close_ts, f"{FRIDAY} 15:00:05.000001") for symbol in "BC"],
    )
    report = RestatedReport(spark, str(tmp_path), FRIDAY)
    with pytest.raises(RuntimeError, match="published before"):
        report.correct(holdings, ticks)

    report.publish(holdings, ticks)
    assert_rows(report.table.read(), [(0, 1.0, 10.0, False), (1, 1.0, 10.0, False)])

    for _ in range(2):
        report.correct(holdings, ticks)
        assert_rows(
            report.table.read(),
            [(0, 1.0, 10.0, False), (1, 1.0, 20.0, True), (2, 1.0, 20.0, True)],
        )
    (correction_path,) = tmp_path.glob("*/commit=1_*")
    assert_rows(
        spark.read.parquet(str(correction_path)).select("account_id"), [(1,), (2,)]
    )


def test_roll_forward_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    def make_fill(symbol, direction, volume, day):
        return (
            1,
            "O",
            symbol,
            direction,
            "Open",
            1,
            volume,
            f"{day} 10:00:00",
            f"{day} 10:00:00",
        )

    opening = [
        (1, "kept", "Long", 7),
        (1, "kept", "Short", 2),
        (1, "closed", "Long", 3),
        (1, "turned", "Long", 3),
    ]
    trades = [
        make_fill("closed", "Short", 3, FRIDAY),
        make_fill("turned", "Short", 3, FRIDAY),
        make_fill("turned", "Short", 4, MONDAY),
        make_fill("new", "Long", 9, MONDAY),
    ]
    expected = [
        (1, "kept", "Long", 5),
        (1, "turned", "Short", 4),
        (1, "new", "Long", 9),
    ]

    for _ in range(2):
        book = HoldingsBook(spark, str(tmp_path / "book"))
        book.open(make_df(spark, OPENING_HOLDINGS, opening))
        book.merge_trades(make_df(spark, TRADES, trades))
        assert_rows(book.table.read(), expected)

    book.export(str(tmp_path / "next"))
    assert_rows(read_csv(spark, OPENING_HOLDINGS, str(tmp_path / "next")), expected)


def make_buys_df(spark, *rows):
    """Build buy trades for one instrument from (volume, trade date, arrival time) tuples."""
    return make_df(
        spark,
        TRADES,
        [
            (1, "O", "A", "Long", "Open", 1, n, f"{day} 10:00:00", arrival)
            for n, day, arrival in rows
        ],
    )


def stopped(*args, **options):
    raise InterruptedError


def test_late_and_redelivered_trades_are_merged_exactly_once(
    spark, tmp_path, monkeypatch
):
    on_time = (10, FRIDAY, FRIDAY)
    late = (5, FRIDAY, MONDAY)
    next_day = (1_000, MONDAY, MONDAY)
    book = HoldingsBook(spark, str(tmp_path))
    book.open(make_df(spark, OPENING_HOLDINGS, [(1, "A", "Long", 100)]))
    book.merge_trades(make_buys_df(spark, on_time, next_day))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", stopped)
        book.merge_trades(make_buys_df(spark, late))

    for batch in [late], [on_time, late, next_day]:
        book.merge_trades(make_buys_df(spark, *batch))
        assert_rows(book.table.read().select("volume"), [(1_115,)])
    assert book.table.latest_version() == 3


def test_incremental_loads_of_same_date_match_full_load(spark, tmp_path):
    morning = f"{FRIDAY} 10:00:00"
    afternoon = f"{FRIDAY} 14:00:00"
    ticks = [("A", 1, morning, morning), ("A", 2, afternoon, afternoon)]
    history = PriceHistory(spark, str(tmp_path))

    for batch in ticks[:1], ticks[1:], ticks:
        history.merge_ticks(make_df(spark, PRICE_TICKS, batch))

    assert_rows(
        history.versions.read(),
        [("A", morning, afternoon, 1.0), ("A", afternoon, None, 2.0)],
    )
    assert history.versions.latest_version() == 2


def test_day_close_rerun_includes_late_rows_and_preserves_other_days(spark, tmp_path):
    feeds = SessionFeeds(
        make_df(spark, OPENING_HOLDINGS, [(1, "A", "Short", 100)]),
        make_buys_df(spark, (10, FRIDAY, FRIDAY)),
        make_df(spark, PRICE_TICKS, [("A", 1, f"{day} 15:00:00", day) for day in DAYS]),
    )
    job = DayClose(spark, str(tmp_path), FRIDAY)
    job.close(feeds)

    job.close(
        feeds._replace(
            trades=make_buys_df(spark, (10, FRIDAY, FRIDAY), (5, FRIDAY, MONDAY))
        ),
        DayRange(FRIDAY, FRIDAY),
    )

    assert_rows(job.print_report(), [(FRIDAY, 1, 1.0, 85.0), (MONDAY, 1, 1.0, 90.0)])


def test_late_ticks_split_shorten_and_remove_price_versions(spark, tmp_path):
    def ts(minute):
        return f"{FRIDAY} 10:0{minute}:00"

    def make_ticks_df(arrival_day, *rows):
        return make_df(
            spark,
            PRICE_TICKS,
            [
                (symbol, price, ts(minute), arrival_day)
                for symbol, minute, price in rows
            ],
        )

    history = PriceHistory(spark, str(tmp_path))
    history.merge_ticks(
        make_ticks_df(
            FRIDAY,
            ("split", 1, 5),
            ("split", 3, 5),
            ("cut", 1, 5),
            ("gone", 1, 5),
            ("gone", 2, 4),
        )
    )

    for _ in range(2):
        history.merge_ticks(
            make_ticks_df(MONDAY, ("split", 2, 6), ("cut", 2, 6), ("gone", 2, 5))
        )
        assert_rows(
            history.versions.read(),
            [
                ("split", ts(1), ts(2), 5.0),
                ("split", ts(2), ts(3), 6.0),
                ("split", ts(3), None, 5.0),
                ("cut", ts(1), ts(2), 5.0),
                ("cut", ts(2), None, 6.0),
                ("gone", ts(1), None, 5.0),
            ],
        )


def test_full_replay_overwrites_previous_output(spark, tmp_path):
    feeds = SessionFeeds(
        make_df(spark, OPENING_HOLDINGS, [(1, "A", "Long", 10)]),
        make_df(spark, TRADES, []),
        make_df(spark, PRICE_TICKS, [("A", 1, f"{THURSDAY} 09:00:00", THURSDAY)]),
    )
    replay_hourly(feeds, str(tmp_path), IntradaySettings(f"{THURSDAY} 23:59:00"))

    repriced_feeds = feeds._replace(
        ticks=feeds.ticks.withColumn("last_price", F.lit(2.0))
    )
    tables = replay_hourly(
        repriced_feeds, str(tmp_path), IntradaySettings(f"{MONDAY} 23:59:00")
    )

    assert_rows(tables.read(), [(1, "2025-05-13 01:00:00", 1.0, 20.0)])


def test_single_day_replay_preserves_other_partitions(spark, tmp_path):
    def run_replay(day, day_range):
        trades = make_buys_df(spark, (1, day, day))
        feeds = SessionFeeds(
            make_df(spark, OPENING_HOLDINGS, []),
            trades,
            make_df(spark, PRICE_TICKS, []),
        )
        return replay_hourly(
            feeds, str(tmp_path), IntradaySettings(f"{day} 09:30:00"), day_range
        )

    run_replay(THURSDAY, DayRange())
    tables = run_replay(MONDAY, DayRange(MONDAY, MONDAY))

    assert_rows(tables.weights.read().select("dt").distinct(), [(day,) for day in DAYS])
