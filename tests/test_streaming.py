"""Test the streaming jobs with out-of-order events, idle sources, restarts and failures.

Each run creates a new job instance, so state from earlier runs is recovered only from the job folder.
"""

import os
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from heftbook.functions.amounts import is_positive
from heftbook.functions.times import DAY, MINUTE, epoch_seconds
from heftbook.plans import lateness
from heftbook.plans.intraday import IntradaySettings
from heftbook.plans.trading import fills_with_nearby_ticks
from heftbook.queries import intraday, live
from heftbook.session import session_settings
from heftbook.sources.archive import Archive
from heftbook.sources.schemas import OPENING_HOLDINGS, PRICE_TICKS, TRADES, SessionFeeds
from heftbook.streaming import arrivals, current, market, sessions, valuation
from heftbook.streaming.loading import load_feed
from heftbook.streaming.replay import Replay
from tests import one_account
from tests.comparison import assert_rows, assert_results_equal, to_sorted_tuples
from tests.inputs import ManualStreamSource, make_df, write_lines

SETTINGS = IntradaySettings(one_account.SESSION_OPEN)


def timestamp_at(time):
    return f"{one_account.DAY} {time}"


def make_buy(volume, time, instrument="A"):
    return 1, "O", instrument, "Long", "Open", 1, volume, timestamp_at(time)


def make_tick(price, time, instrument="A"):
    return instrument, price, timestamp_at(time)


class SessionHarness:
    def __init__(self, spark, folder):
        self.opening = ManualStreamSource(
            spark, folder / "opening", OPENING_HOLDINGS.fields
        )
        self.trades = ManualStreamSource(spark, folder / "trades", TRADES.fields)
        self.ticks = ManualStreamSource(spark, folder / "ticks", PRICE_TICKS.fields)
        self.feeds = SessionFeeds(
            self.opening.stream, self.trades.stream, self.ticks.stream
        )
        self.folder = str(folder / "job")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def session(spark, tmp_path):
    return SessionHarness(spark, tmp_path)


@contextmanager
def following(job):
    query = job.follow(every=1)
    try:
        yield query
    finally:
        query.stop()


def fail(*args):
    raise OSError("the disk is gone")


def fail_after(write):
    return lambda *args: fail(write(*args))


def test_rows_within_tolerance_are_reordered_and_late_rows_apply_from_first_open_period(
    session, caplog
):
    def make_job():
        return valuation.LiveValuation(session.feeds, session.folder, SETTINGS)

    session.trades.deliver(make_buy(1, "10:00:00"), make_buy(100, "10:00:10"))
    session.ticks.deliver(make_tick(2, "10:00:00"), make_tick(3, "10:00:10"))
    make_job().run_once()
    assert_rows(
        make_job().result().select("ts", "total_volume", "last_price"),
        [(timestamp_at("10:00:00"), 1, 2.0)],
    )

    session.trades.deliver(make_buy(10, "10:00:05"), make_buy(1000, "10:00:04"))
    session.ticks.deliver(make_tick(7, "10:00:05"))
    session.opening.deliver((1, "A", "Long", 10_000))
    make_job().run_to_end()

    assert caplog.text.count("1 rows came after their period had closed") == 2
    assert_rows(
        make_job().result().select("ts", "total_volume", "last_price"),
        [
            (timestamp_at("10:00:00"), 1, 2.0),
            (timestamp_at("10:00:05"), 11_011, 7.0),
            (timestamp_at("10:00:10"), 11_111, 3.0),
        ],
    )


def test_trades_are_buffered_for_lagging_tick_feed_across_restart(session):
    def make_job():
        return valuation.LiveValuation(session.feeds, session.folder, SETTINGS)

    session.trades.deliver(make_buy(1, "10:00:00"), make_buy(1, "11:00:00"))
    session.ticks.deliver(make_tick(2, "09:40:00"))
    with following(make_job()) as query:
        query.processAllAvailable()
        session.ticks.deliver(make_tick(3, "09:59:00"), make_tick(4, "10:30:00"))
        query.processAllAvailable()
    assert_rows(
        make_job().result().select("ts", "last_price"),
        [(timestamp_at("10:00:00"), 3.0)],
    )

    session.ticks.deliver(make_tick(5, "10:45:00"))
    make_job().run_to_end()

    assert_rows(
        make_job().result().select("ts", "last_price"),
        [(timestamp_at("10:00:00"), 3.0), (timestamp_at("11:00:00"), 5.0)],
    )


def test_running_job_emits_snapshots_for_idle_minutes_as_clock_advances(session):
    job = valuation.live_snapshots(session.feeds, session.folder, SETTINGS)
    session.trades.deliver(make_buy(5, "23:56:00"))
    session.ticks.deliver(make_tick(2, "23:56:00"))
    snapshots = [
        (1, "A", timestamp_at(f"23:{minute}:00"), 10.0) for minute in (57, 58, 59)
    ]

    with following(job) as query:
        job.clock.advance(epoch_seconds(timestamp_at("23:58:30")))
        query.processAllAvailable()
        assert_rows(job.result(), snapshots[:2])

        job.clock.advance(epoch_seconds("2025-05-10 00:30:00"))
        query.processAllAvailable()

    assert_rows(job.result(), [*snapshots, (1, "A", "2025-05-10 00:00:00", 10.0)])


def test_hourly_report_recovers_from_restart_and_failure_between_output_writes(session):
    def make_job():
        return valuation.LiveHourlyReport(session.feeds, session.folder, SETTINGS)

    session.opening.deliver(*one_account.OPENING)
    session.trades.deliver(*one_account.TRADES[:4])
    session.ticks.deliver(*one_account.TICKS[:4])
    failing_job = make_job()
    failing_job.weights.append = fail
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        failing_job.run_once()
    assert make_job().market_values.read().count() == 2

    make_job().run_once()
    assert_rows(make_job().result(), one_account.HOURLY_REPORT[:2])

    session.trades.deliver(*one_account.TRADES[4:])
    session.ticks.deliver(*one_account.TICKS[4:])
    resumed_query = make_job().run_to_end()

    n_new_rows = len(one_account.TRADES[4:]) + len(one_account.TICKS[4:])
    assert (
        sum(batch.numInputRows for batch in resumed_query.recentProgress) == n_new_rows
    )
    assert_rows(make_job().result(), one_account.HOURLY_REPORT)


def test_streaming_matches_replay_with_custom_settings(spark, awkward_archive):
    settings = replace(
        SETTINGS, top_n=3, step=5 * MINUTE, window=35 * MINUTE, signed_opening=True
    )

    assert_results_equal(
        live.stream_hourly_weight_and_value(spark, awkward_archive, settings),
        intraday.hourly_weight_and_value_replay(spark, awkward_archive, settings),
    )


def test_restart_allows_tolerance_change_but_rejects_window_change(session):
    def make_job(**overrides):
        return valuation.LiveHourlyReport(
            session.feeds, session.folder, replace(SETTINGS, **overrides)
        )

    make_job()
    make_job(tolerance=30)

    with pytest.raises(ValueError, match="window=3600"):
        make_job(window=1800)


@pytest.mark.parametrize(
    ("first", "second", "changed"),
    [
        (
            valuation.LiveValuation,
            valuation.LiveValuation,
            {"session_open": timestamp_at("09:00:00")},
        ),
        (valuation.LiveValuation, valuation.LiveValuation, {"signed_opening": True}),
        (valuation.live_snapshots, valuation.live_market_values, {}),
        (valuation.live_snapshots, valuation.ConcentrationAlerts, {}),
        (
            valuation.ConcentrationAlerts,
            lambda *args: valuation.ConcentrationAlerts(*args, limit=0.5),
            {},
        ),
        (current.LiveConcentration, current.LiveConcentration, {"top_n": 3}),
    ],
)
def test_restart_rejects_incompatible_parameters(session, first, second, changed):
    first(session.feeds, session.folder, SETTINGS)

    with pytest.raises(ValueError, match="other parameters"):
        second(session.feeds, session.folder, replace(SETTINGS, **changed))


def test_late_row_model_matches_hourly_job_output(spark, session):
    events = [
        make_buy(1, "10:00:00"),
        make_tick(2, "09:00:00"),
        make_buy(10, "11:00:00"),
        make_buy(100, "10:20:00"),
        make_tick(5, "11:30:00"),
        make_buy(1_000, "10:30:00"),
        make_tick(3, "10:10:00"),
    ]
    job = valuation.LiveHourlyReport(session.feeds, session.folder, SETTINGS)
    for row in events:
        (session.ticks if row[0] == "A" else session.trades).deliver(row)
        job.run_once()
    job.run_to_end()

    events_with_arrival = [
        (*row, timestamp_at(f"12:00:0{index}")) for index, row in enumerate(events)
    ]
    trades = make_df(
        spark, TRADES, [row for row in events_with_arrival if row[0] != "A"]
    )
    ticks = make_df(
        spark, PRICE_TICKS, [row for row in events_with_arrival if row[0] == "A"]
    )
    feeds = SessionFeeds(make_df(spark, OPENING_HOLDINGS, []), trades, ticks)
    impact_df = lateness.late_row_impact(feeds, SETTINGS, lateness.carried_when_closed)

    assert_rows(
        impact_df.drop("market_value"), to_sorted_tuples(job.market_values.read())
    )
    assert to_sorted_tuples(impact_df)[0][1:] == (
        timestamp_at("11:00:00"),
        20 * 2 + 10 * 303 + 28 * 3_303,
        20 * 2 + 38 * 202,
    )


def test_late_trade_handling_is_independent_of_batch_boundaries(spark, tmp_path):
    trade_rows = [
        (*make_buy(1, "10:00:00"), timestamp_at("10:00:00")),
        (*make_buy(1, "11:10:00", "B"), timestamp_at("11:10:00")),
        (*make_buy(10, "10:50:00"), timestamp_at("11:10:00")),
        (*make_buy(1, "12:10:05", "B"), timestamp_at("12:10:00")),
        (*make_buy(100, "10:55:00"), timestamp_at("12:20:00")),
    ]
    ticks = [
        make_tick(1, "09:00:00"),
        make_tick(2, "10:54:00"),
        make_tick(3, "10:56:00"),
        make_tick(4, "15:00:00"),
    ]

    def compute_market_values(run_name, batches):
        session = SessionHarness(spark, tmp_path / run_name)
        trades = ManualStreamSource(
            spark, tmp_path / run_name / "arrivals", TRADES.archive_schema
        )
        session.ticks.deliver(*ticks)
        for batch in batches:
            trades.deliver(*batch)
            job = sessions.HourlyByArrival(
                session.feeds._replace(trades=trades.stream), session.folder, SETTINGS
            )
            job.run_once()
        job.run_to_end()
        return [value for _, _, value in to_sorted_tuples(job.market_values.read())[:3]]

    # The last trade takes effect at 12:10:00, using the price as of 10:55:00.
    expected = [50 * 1 + 8 * 11, 60 * 11, 12 * 11 + 48 * 222]
    assert (
        compute_market_values("whole", [trade_rows])
        == compute_market_values("single", [[trade] for trade in trade_rows])
        == expected
    )


def test_session_rollover_carries_over_nonzero_signed_positions_exactly_once(session):
    monday = "2025-05-12"

    def make_job(*later_opens):
        return sessions.SessionRollover(
            session.feeds, session.folder, SETTINGS, later_opens
        )

    session.opening.deliver((1, "A", "Long", 10), (1, "B", "Long", 5))
    session.trades.deliver(make_buy(-5, "10:00:00", "B"), make_buy(-3, "10:00:00", "C"))
    session.ticks.deliver(
        make_tick(1, "09:00:00"),
        make_tick(1, "09:00:00", "B"),
        make_tick(1, "09:00:00", "C"),
    )
    make_job().clock.advance(epoch_seconds("2025-05-10 02:00:00"))
    make_job().run_once()
    friday_rows = to_sorted_tuples(make_job().result())

    session.ticks.deliver(("A", 2, f"{monday} 09:25:00"))
    failing_job = make_job(f"{monday} 09:30:00")
    failing_job.positions.merge = fail
    with pytest.raises(StreamingQueryException):
        failing_job.run_to_end()
    make_job(f"{monday} 09:30:00", f"{monday} 09:30:00").run_once()

    assert_rows(
        make_job().openings.read(), [(1, "A", 10, monday), (1, "C", -3, monday)]
    )
    assert to_sorted_tuples(make_job().result())[: len(friday_rows) + 1] == [
        *friday_rows,
        (1, f"{monday} 10:00:00", 0.5, 28 * 17.0),
    ]


def test_changelog_has_no_duplicate_updates_after_failure(spark, tmp_path):
    trades = ManualStreamSource(spark, tmp_path / "trades", TRADES.archive_schema)
    opening = make_df(spark, OPENING_HOLDINGS, [(1, "A", "Long", 100)])

    def make_job():
        return arrivals.PositionChangelog(
            opening, trades.stream, str(tmp_path / "job"), SETTINGS
        )

    trades.deliver(
        (*make_buy(10, "10:00:00"), timestamp_at("10:00:01")),
        (*make_buy(1, "09:40:00"), timestamp_at("10:01:00")),
    )
    failing_job = make_job()
    failing_job.log.append = fail_after(failing_job.log.append)
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()

    make_job().run_to_end()

    updates = make_job().result().select("old_volume", "new_volume", "ts")
    assert_rows(
        updates,
        [(100, 110, timestamp_at("10:00:00")), (110, 111, timestamp_at("10:00:00"))],
    )


def test_live_concentration_is_recomputed_after_failure_and_on_tick_only_batch(session):
    def make_job():
        return current.LiveConcentration(
            session.feeds, session.folder, replace(SETTINGS, top_n=1)
        )

    session.opening.deliver((1, "A", "Long", 3), (2, "C", "Long", 1))
    session.trades.deliver(make_buy(1, "10:00:00", "B"))
    session.ticks.deliver(make_tick(1, "10:00:00"), make_tick(1, "10:00:00", "B"))
    failing_job = make_job()
    failing_job.accounts.merge = fail
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()
    make_job().run_once()
    assert_rows(make_job().result(), [(1, 4.0, 0.75, 0), (2, None, None, 1)])

    session.ticks.deliver(make_tick(7, "10:01:00", "B"))
    make_job().run_once()

    assert_rows(make_job().result(), [(1, 10.0, 0.7, 0), (2, None, None, 1)])


def test_most_traded_writes_each_minute_exactly_once_after_failure(session):
    def make_job():
        return market.MostTraded(session.feeds.trades, session.folder, n=1)

    session.trades.deliver(
        make_buy(3, "10:00:00"),
        make_buy(1, "10:00:30", "B"),
        make_buy(4, "10:02:00", "B"),
    )
    make_job().run_once(flush=False)
    session.trades.deliver(make_buy(1, "10:02:01", "B"))
    failing_job = make_job()
    failing_job.table.append = fail_after(failing_job.table.append)
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()

    make_job().run_to_end()

    assert_rows(
        make_job().result(),
        [
            (timestamp_at("10:01:00"), 1, "A", 3, 0.75),
            (timestamp_at("10:03:00"), 1, "B", 5, 1.0),
        ],
    )


def test_file_with_old_modification_time_is_loaded_exactly_once(spark, tmp_path):
    def run_loader():
        loader = load_feed(
            spark, PRICE_TICKS, str(tmp_path / "ticks"), str(tmp_path / "job")
        )
        loader.run_once()
        return loader.result().select("last_price")

    write_lines(tmp_path / "ticks", ["A,1,"])
    run_loader()
    write_lines(tmp_path / "ticks", ["A,2,"])
    write_lines(tmp_path / "ticks", ["A,3,"], "old.csv")
    os.utime(tmp_path / "ticks" / "old.csv", (DAY, DAY))

    for _ in range(2):
        assert_rows(run_loader(), [(1.0,), (2.0,), (3.0,)])


def test_alerts_are_not_duplicated_after_failure_or_restart(session):
    def make_job():
        return valuation.ConcentrationAlerts(
            session.feeds, session.folder, replace(SETTINGS, top_n=1)
        )

    session.ticks.deliver(
        make_tick(1, "09:00:00"),
        make_tick(1, "09:00:00", "B"),
        make_tick(1, "10:05:00"),
    )
    session.trades.deliver(
        make_buy(9, "10:00:00"), make_buy(1, "10:00:30", "B"), make_buy(7, "10:05:00")
    )
    failing_job = make_job()
    failing_job.last_alerts.merge = fail_after(failing_job.last_alerts.merge)
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()

    session.trades.deliver(make_buy(3, "10:07:00", "B"))
    make_job().run_to_end()

    assert_rows(
        make_job().result(),
        [
            (1, timestamp_at("10:01:00"), "raised", 0.9),
            (1, timestamp_at("10:08:00"), "cleared", 0.8),
        ],
    )


def test_upsert_retry_after_failure_is_idempotent(session):
    def make_job():
        return current.track_current_holdings(
            session.feeds.opening, session.feeds.trades, session.folder, SETTINGS
        )

    session.opening.deliver((1, "A", "Short", 100), (1, "B", "Long", 5))
    session.trades.deliver(make_buy(10, "10:00:00"))
    failing_job = make_job()
    failing_job.table.merge = fail_after(failing_job.table.merge)
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()

    session.trades.deliver(make_buy(1, "09:45:00"))
    make_job().run_once()

    assert_rows(
        make_job().result(),
        [
            (1, "A", 111, timestamp_at("10:00:00")),
            (1, "B", 5, timestamp_at("09:30:00")),
        ],
    )


def test_late_tick_does_not_overwrite_newer_price(session):
    for batch in [make_tick(5, "10:00:00")], [
        make_tick(9, "09:00:00"),
        make_tick(4, "10:00:00"),
        make_tick(1, "08:00:00", "B"),
    ]:
        session.ticks.deliver(*batch)
        job = current.track_latest_prices(session.feeds.ticks, session.folder)
        job.run_once()

    assert_rows(
        job.result(),
        [("A", 5.0, timestamp_at("10:00:00")), ("B", 1.0, timestamp_at("08:00:00"))],
    )


def test_price_bar_accepts_late_ticks_within_tolerance(session):
    def make_job():
        return market.build_price_bars(session.feeds.ticks, session.folder)

    session.ticks.deliver(make_tick(3, "10:00:00"), make_tick(9, "10:01:04"))
    make_job().run_once()
    assert_rows(make_job().result(), [])

    session.ticks.deliver(make_tick(2, "10:00:59"), make_tick(9, "10:01:05"))
    make_job().run_once()

    assert_rows(
        make_job().result(), [("A", timestamp_at("10:01:00"), 3.0, 3.0, 2.0, 2.0, 2)]
    )


def test_fill_is_evaluated_only_after_its_tick_window_closes(session):
    def make_job():
        return market.flag_off_market_trades(
            session.feeds.trades, session.feeds.ticks, session.folder
        )

    session.trades.deliver(
        make_buy(1, "10:00:04"),
        make_buy(1, "10:00:04", "B"),
        make_buy(1, "10:00:10", "C"),
    )
    session.ticks.deliver(
        make_tick(2, "10:00:03"),
        make_tick(2, "10:00:03", "B"),
        make_tick(1, "10:00:10", "C"),
    )
    make_job().run_once()
    session.ticks.deliver(
        make_tick(0.5, "10:00:05"),
        make_tick(3, "10:00:05", "B"),
        make_tick(0.5, "10:00:06", "B"),
    )
    make_job().run_to_end()

    assert_rows(
        make_job().result(), [(1, "O", "B", timestamp_at("10:00:04"), 1.0, 2.0, 3.0)]
    )


def test_fill_matching_retains_only_last_seconds_of_backlog(session):
    def make_job():
        return market.flag_off_market_trades(
            session.feeds.trades, session.feeds.ticks, session.folder
        )

    session.trades.deliver(*[make_buy(1, f"10:00:{second}") for second in (10, 53, 59)])
    session.ticks.deliver(
        *[make_tick(100 + second, f"10:00:{second:02}") for second in range(60)]
    )
    query = make_job().run_once(flush=False)

    assert (
        sum(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 0
    )
    assert_rows(make_job().result().select("ts"), [(timestamp_at("10:00:10"),)])
    assert_rows(
        make_job().recent.read().select("last_price"), [(152.0,), (153.0,), (None,)]
    )

    # The first fill arrives after its evaluation was due; the second is just within the lateness tolerance.
    session.trades.deliver(make_buy(1, "10:00:52"), make_buy(1, "10:00:54"))
    make_job().run_to_end()

    assert_rows(
        make_job().result().select("ts", "low_price", "high_price"),
        [
            (timestamp_at(f"10:00:{second}"), 99.0 + second, min(101.0 + second, 159.0))
            for second in (10, 53, 54, 59)
        ],
    )


@pytest.mark.parametrize("reach", [0, 12])
def test_streaming_and_batch_fill_matching_agree_across_window_sizes(
    spark, awkward_archive, reach
):
    _, trades, ticks = Archive(spark, awkward_archive).session_tables()
    replay = Replay.in_event_order(trades)

    flagged_df = replay.drive(
        market.flag_off_market_trades(
            *map(replay.stream, (trades, ticks)), replay.job_folder, reach
        )
    )

    matched_df = fills_with_nearby_ticks(
        trades.filter(is_positive("trade_price")), ticks.filter("last_price > 0"), reach
    )
    assert_results_equal(
        flagged_df,
        matched_df.filter("trade_price NOT BETWEEN low_price AND high_price").drop(
            "n_ticks"
        ),
    )


def test_late_trades_are_counted_across_restarts(spark, tmp_path):
    trades = ManualStreamSource(spark, tmp_path / "trades", TRADES.archive_schema)

    def make_job():
        return arrivals.OnTimeFlow(trades.stream, str(tmp_path / "job"))

    def make_buy_with_arrival(arrival_time, volume, event_time):
        return *make_buy(volume, event_time), timestamp_at(arrival_time)

    trades.deliver(
        make_buy_with_arrival("10:01:04", 1, "10:01:04"),
        make_buy_with_arrival("10:01:04", 10, "10:00:00"),
        make_buy_with_arrival("10:01:05", 100, "10:00:58"),
        make_buy_with_arrival("10:01:20", 1000, "10:00:59"),
    )
    make_job().run_once()
    assert make_job().dropped_as_late() == 1

    trades.deliver(make_buy_with_arrival("10:01:21", 10_000, "10:00:58"))
    make_job().run_to_end()

    assert make_job().dropped_as_late() == 2
    assert_rows(
        make_job().result(),
        [(1, timestamp_at("10:01:00"), 2, 1010), (1, timestamp_at("10:02:00"), 1, 1)],
    )


def test_loader_ingests_each_file_exactly_once_after_partial_failure(spark, tmp_path):
    def make_job():
        return load_feed(
            spark,
            PRICE_TICKS,
            str(tmp_path / "ticks"),
            str(tmp_path / "job"),
            files_per_batch=1,
        )

    # The last line is a synthetic malformed record.
    write_lines(tmp_path / "ticks", ["A,1,", "A,1,", "A,NaN,"], "first.csv")
    failing_job = make_job()
    failing_job.quarantine.append = fail
    with pytest.raises(StreamingQueryException):
        failing_job.run_once()

    write_lines(tmp_path / "ticks", [make_tick(2, "10:00:00")])
    make_job().run_once()

    assert_rows(
        make_job().result(),
        [("A", 1.0, None), ("A", 1.0, None), ("A", 2.0, timestamp_at("10:00:00"))],
    )
    assert_rows(make_job().quarantine.read(), [("first.csv", "A,NaN,", "number", None)])
