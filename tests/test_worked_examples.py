"""Test trading and risk metrics against small, hand-calculated examples."""

from datetime import date

from heftbook.plans import lateness, limits, network, risk, trading, valuation
from heftbook.plans.intraday import IntradaySettings
from heftbook.sources.schemas import (
    DAILY_HOLDINGS,
    DAILY_PRICES,
    OPENING_HOLDINGS,
    PRICE_TICKS,
    TRADES,
    SessionFeeds,
)
from tests.comparison import assert_rows, to_sorted_tuples
from tests.inputs import make_df

WEDNESDAY = "2025-05-07"
THURSDAY = "2025-05-08"
FRIDAY = "2025-05-09"


def make_fills_df(spark, *rows):
    """Build fills for account 1 and instrument A from (time, direction, volume, price) tuples in arrival order."""
    return make_df(
        spark,
        TRADES,
        [
            (
                1,
                "O",
                "A",
                direction,
                "Open",
                price,
                volume,
                f"{FRIDAY} {time}",
                f"{FRIDAY} 16:00:0{index}",
            )
            for index, (time, direction, volume, price) in enumerate(rows)
        ],
    )


def ticks(spark, *rows):
    """Build price ticks for instrument A from (time, price) tuples."""
    return make_df(
        spark,
        PRICE_TICKS,
        [("A", price, f"{FRIDAY} {time}", f"{FRIDAY} {time}") for time, price in rows],
    )


def holdings(spark, volumes_by_day):
    """Build daily holdings from a {day: {account: {instrument: volume}}} mapping."""
    portfolios = [
        (day, account, volumes)
        for day in volumes_by_day
        for account, volumes in volumes_by_day[day].items()
    ]
    rows = [
        (account, instrument, "Long", volumes[instrument], day)
        for day, account, volumes in portfolios
        for instrument in volumes
    ]
    return make_df(spark, DAILY_HOLDINGS, rows)


def make_closes_df(spark, prices_by_day):
    """Build daily closing prices from a {day: {instrument: price}} mapping."""
    rows = [
        (instrument, price, None, day)
        for day in prices_by_day
        for instrument, price in prices_by_day[day].items()
    ]
    return make_df(spark, DAILY_PRICES, rows)


def test_fifo_profit_matches_sales_to_oldest_lots(spark):
    trades = make_fills_df(
        spark,
        ("10:00:00", "Long", 100, 10),
        ("10:01:00", "Long", 100, 12),
        ("10:02:00", "Short", 150, 13),
    )

    assert_rows(trading.fifo_profit(trades), [(1, "A", 150, 50, 100 * 3.0 + 50 * 1.0)])


def test_slippage_uses_price_as_of_trade_time(spark):
    trades = make_fills_df(
        spark,
        ("09:00:00", "Long", 1, 5),
        ("10:00:30", "Long", 100, 10.5),
        ("10:01:00", "Short", 10, 10),
    )

    result_df = trading.slippage(
        trades, ticks(spark, ("10:00:00", 10), ("10:01:00", 12))
    )

    assert_rows(
        result_df, [(1, date.fromisoformat(FRIDAY), 3, 2, 100 * 0.5 + 10 * 2.0, 30)]
    )


def test_marked_profit_equals_holding_pnl_plus_trading_pnl(spark):
    feeds = SessionFeeds(
        make_df(
            spark, OPENING_HOLDINGS, [(1, "A", "Long", 100), (1, "A", "Short", 20)]
        ),
        make_fills_df(
            spark, ("10:00:00", "Long", 50, 11), ("11:00:00", "Short", 10, 13)
        ),
        ticks(spark, ("09:30:00", 10), ("15:00:00", 12)),
    )

    assert_rows(
        trading.marked_profit(feeds),
        [(1, 800.0, 550.0 - 130, 120 * 12.0, 80 * 2.0 + 50 * 1 + 10 * 1)],
    )


def test_dropped_late_trade_is_excluded_from_all_later_minutes(spark):
    trades = make_fills_df(
        spark,
        ("10:30:00", "Long", 1, 1),
        ("10:29:55", "Long", 10, 1),
        ("10:29:54", "Long", 100, 1),
    )
    feeds = SessionFeeds(
        make_df(spark, OPENING_HOLDINGS, []), trades, ticks(spark, ("09:00:00", 2))
    )

    result_df = lateness.late_row_impact(
        feeds, IntradaySettings(f"{FRIDAY} 09:30:00"), lateness.dropped_when_behind
    )

    assert [row[2:] for row in to_sorted_tuples(result_df)[:2]] == [
        (220 + 28 * 222, 20 + 28 * 22),
        (60 * 222, 60 * 22),
    ]


def test_weights_pushed_over_cap_by_redistribution_are_also_capped(spark):
    volumes = {"A": 60, "B": 20, "C": 8, "D": 8, "E": 4}
    prices = make_closes_df(spark, {FRIDAY: dict.fromkeys(volumes, 1)})

    result_df = limits.capped_weights(holdings(spark, {FRIDAY: {1: volumes}}), prices)

    assert_rows(
        result_df.select("instrument_id", "target_weight"),
        zip(volumes, [0.25, 0.25, 0.2, 0.2, 0.1]),
    )


def test_value_at_risk_applies_historical_returns_to_current_positions(spark):
    prices = make_closes_df(
        spark,
        {
            WEDNESDAY: {"A": 10, "B": 4},
            THURSDAY: {"A": 8, "B": 5},
            FRIDAY: {"A": 10, "B": 4},
        },
    )

    result_df = risk.historical_value_at_risk(
        holdings(spark, {FRIDAY: {1: {"A": 100, "B": 50}}}), prices, FRIDAY
    )

    thursday_loss = 1_000 * 0.2 - 200 * 0.25
    assert_rows(result_df, [(1, 1_200.0, thursday_loss, thursday_loss)])


def test_value_change_is_split_into_price_and_volume_effects(spark):
    holdings_df = holdings(
        spark, {THURSDAY: {1: {"A": 100, "B": 10}}, FRIDAY: {1: {"A": 120}}}
    )

    result_df = risk.value_change_attribution(
        holdings_df,
        make_closes_df(spark, {THURSDAY: {"A": 10, "B": 5}, FRIDAY: {"A": 11, "B": 4}}),
    )

    assert_rows(
        result_df, [(FRIDAY, 1, 1_050.0, 100 * 1.0 - 10 * 1, 20 * 11.0 - 10 * 4)]
    )


def test_crowding_scores_propagate_by_portfolio_weight(spark):
    holdings_df = holdings(spark, {FRIDAY: {1: {"A": 3, "B": 1}, 2: {"A": 5}}})

    result_df = network.crowding_scores(
        holdings_df, make_closes_df(spark, {FRIDAY: {"A": 1, "B": 1}}), passes=1
    )

    # Account 1 receives a score of 1/4 from A and 1/2 from B, and propagates a quarter of the total to B.
    assert_rows(
        result_df, [("A", 2, 0.075 + 0.85 * 13 / 16), ("B", 1, 0.075 + 0.85 * 3 / 16)]
    )


def test_new_breach_is_attributed_to_holdings_prices_or_missing_close(spark):
    thursday_volumes = {
        1: dict.fromkeys("ABC", 1),
        2: dict.fromkeys("ABD", 1),
        3: dict.fromkeys("ABE", 1),
        4: {"A": 1},
    }
    holdings_df = holdings(
        spark,
        {
            THURSDAY: thursday_volumes,
            FRIDAY: thursday_volumes | {1: {"A": 8, "B": 1, "C": 1}},
        },
    )
    prices = make_closes_df(
        spark,
        {THURSDAY: dict.fromkeys("ABCDE", 1), FRIDAY: {"A": 1, "B": 1, "C": 1, "D": 8}},
    )

    result_df = limits.breach_causes(holdings_df, prices).select(
        "account_id", "weight", "untraded_weight", "cause"
    )

    assert_rows(
        result_df,
        [
            (1, 0.9, 2 / 3, "holdings"),
            (2, 0.9, 0.9, "prices"),
            (3, 1.0, 1.0, "unpriced"),
        ],
    )


def test_archived_close_is_reconciled_against_last_tick(spark):
    holdings_df = holdings(
        spark, {FRIDAY: {1: {"A": 10}, 2: {"A": 5}, None: {"A": 99}}}
    )
    prices = make_closes_df(
        spark, {THURSDAY: {"A": 1}, FRIDAY: {"A": 12, "B": 3, "C": None}}
    )

    result_df = valuation.find_close_mismatches(
        holdings_df, prices, ticks(spark, ("14:00:00", 12), ("15:00:00", 10))
    )

    assert_rows(
        result_df,
        [(FRIDAY, "A", 12.0, 10.0, 15, 30.0), (FRIDAY, "B", 3.0, None, 0, 0.0)],
    )
