"""Tests for intraday valuation rules, using cases small enough to verify by hand."""

from dataclasses import replace
from random import Random

import pytest

from heftbook.functions.times import DAY, HOUR, MINUTE, epoch_seconds
from heftbook.plans import intraday
from heftbook.plans.intraday import IntradaySettings
from heftbook.plans.marking import POSITIONS_PER_SHARD, TradingHours, mark_to_market
from heftbook.sources.schemas import OPENING_HOLDINGS, PRICE_TICKS, TRADES, SessionFeeds
from tests import one_account
from tests.comparison import assert_rows
from tests.inputs import make_df, format_epoch_second

SETTINGS = IntradaySettings(one_account.SESSION_OPEN)


def timestamp_at(time):
    return f"{one_account.DAY} {time}"


def make_session_feeds(spark, opening, trades, ticks):
    return SessionFeeds(
        make_df(spark, OPENING_HOLDINGS.fields, opening),
        make_df(spark, TRADES.fields, trades),
        make_df(spark, PRICE_TICKS.fields, ticks),
    )


@pytest.fixture(scope="module")
def feeds(spark):
    return make_session_feeds(
        spark, one_account.OPENING, one_account.TRADES, one_account.TICKS
    )


@pytest.fixture(scope="module")
def snapshots(feeds):
    return intraday.session_snapshots(feeds, SETTINGS)


def test_position_change_uses_price_as_of_event_time(feeds):
    assert_rows(
        intraday.holding_values(feeds, SETTINGS).select(
            "instrument_id", "ts", "total_volume", "holding_value"
        ),
        [
            (one_account.FIRST, timestamp_at("09:30:00"), 1000, None),
            (one_account.FIRST, timestamp_at("10:00:00"), 700, 7000.0),
            (one_account.FIRST, timestamp_at("10:01:00"), 500, 5250.0),
            (one_account.FIRST, timestamp_at("10:02:00"), 1000, 11000.0),
            (one_account.SECOND, timestamp_at("09:30:00"), 500, None),
            (one_account.SECOND, timestamp_at("11:00:00"), 300, 1500.0),
            (one_account.THIRD, timestamp_at("09:30:00"), 200, None),
            (one_account.THIRD, timestamp_at("11:05:00"), 0, 0.0),
            (one_account.FOURTH, timestamp_at("11:05:00"), 400, 2400.0),
        ],
    )


def test_snapshots_span_first_change_through_midnight(snapshots):
    minutes_from_open, minutes_from_1105 = 870, 775

    assert (
        intraday.step_snapshots(snapshots, SETTINGS).count()
        == 3 * minutes_from_open + minutes_from_1105
    )


def test_hourly_weight_and_value(snapshots):
    assert_rows(
        intraday.window_weights_and_values(snapshots, SETTINGS),
        one_account.HOURLY_REPORT,
    )


def test_step_window_and_top_n_are_configurable(feeds):
    settings = replace(SETTINGS, top_n=1, step=6 * HOUR, window=DAY)

    metrics = intraday.window_weights_and_values(
        intraday.session_snapshots(feeds, settings), settings
    )

    # The 12:00, 18:00 and midnight snapshots are labelled 18:00, midnight and 06:00.
    weight = 11_000 / 14_900
    assert_rows(
        metrics,
        [
            (1, "2025-05-10 00:00:00", weight, 14_900.0),
            (1, "2025-05-11 00:00:00", weight, 29_800.0),
        ],
    )


@pytest.mark.parametrize(("signed_opening", "value"), [(False, 200.0), (True, -200.0)])
def test_short_opening_holding_is_negative_only_with_signed_opening(
    spark, signed_opening, value
):
    feeds = make_session_feeds(
        spark, [(1, "A", "Short", 100)], [], [("A", 2, timestamp_at("09:25:00"))]
    )

    values = intraday.holding_values(
        feeds, replace(SETTINGS, signed_opening=signed_opening)
    )

    assert_rows(values.select("holding_value"), [(value,)])


@pytest.mark.parametrize(
    "wrong", [{"session_open": "09:30"}, {"top_n": 0}, {"step": 7}, {"window": 90}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        replace(SETTINGS, **wrong)


def test_mark_to_market_handles_account_spanning_multiple_shards(spark):
    rng = Random(0)
    hours = TradingHours(open=10 * HOUR, close=10 * HOUR + 4 * MINUTE)
    session_opens = [
        epoch_seconds(timestamp_at("10:00:00")) + day * DAY for day in (0, 3)
    ]
    symbols = [f"I{i}" for i in range(3 * POSITIONS_PER_SHARD)]

    def random_event_time():
        return rng.choice(session_opens) + rng.randrange(-2, 11) * 30

    positions = [(1, symbol) for symbol in symbols] + [
        (2, symbol) for symbol in symbols[:12]
    ]
    fills = [
        (*position, random_event_time(), rng.randint(1, 9))
        for position in positions * 2
    ]
    ticks = [
        (symbol, random_event_time(), float(rng.randint(1, 50)))
        for symbol in symbols * 2
    ]

    expected = []
    for end in [
        start + minutes * MINUTE for start in session_opens for minutes in (1, 2, 3, 4)
    ]:
        prices = {symbol: price for symbol, ts, price in sorted(ticks) if ts < end}
        for account in (1, 2):
            values = {}
            for fill_account, symbol, ts, volume in fills:
                if fill_account == account and ts < end and symbol in prices:
                    values[symbol] = values.get(symbol, 0) + volume * prices[symbol]
            if ranked := sorted(values.values()):
                expected.append(
                    (
                        account,
                        format_epoch_second(end),
                        sum(ranked),
                        sum(ranked[-10:]) / sum(ranked),
                    )
                )

    trades = [
        (account, "O", symbol, "Long", "Open", 1, volume, format_epoch_second(ts))
        for account, symbol, ts, volume in fills
    ]
    feeds = make_session_feeds(
        spark,
        [],
        trades,
        [(symbol, price, format_epoch_second(ts)) for symbol, ts, price in ticks],
    )
    assert_rows(mark_to_market(feeds, SETTINGS, hours), expected)
