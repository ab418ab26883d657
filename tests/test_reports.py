"""Tests that compare every report expressible in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from heftbook.queries import (
    daily,
    daily_sql,
    feeds,
    feeds_sql,
    intraday,
    intraday_sql,
    live,
    live_sql,
    portfolios,
    portfolios_sql,
    trading,
    trading_sql,
)
from tests.comparison import assert_results_equal, run_sql, to_arrow_table

REFERENCE_SQL = {
    daily.daily_top_weight_report: daily_sql.TOP_WEIGHT_REPORT,
    daily.daily_top_weight_backfill: daily_sql.TOP_WEIGHT_HISTORY,
    daily.daily_top_weight_restatement: daily_sql.RESTATED_REPORT,
    daily.end_of_day_close: daily_sql.CLOSED_DAYS_REPORT,
    daily.daily_top_weight_carried_prices: daily_sql.FORWARD_FILLED_REPORT,
    daily.daily_closing_prices: daily_sql.CLOSING_PRICES,
    daily.closing_price_verification: daily_sql.CLOSE_MISMATCHES,
    daily.daily_holding_values: daily_sql.VALUATION_STATEMENT,
    daily.daily_top_holdings: daily_sql.TOP_HOLDINGS,
    daily.unpriced_holdings: daily_sql.UNPRICED_HOLDINGS,
    daily.concentration_profile: daily_sql.CONCENTRATION_PROFILE,
    daily.long_short_exposure: daily_sql.LONG_SHORT_EXPOSURE,
    daily.top_holding_changes: daily_sql.TOP_HOLDING_CHANGES,
    daily.instrument_holder_concentration: daily_sql.HOLDER_CONCENTRATION,
    daily.firm_concentration_by_exchange: daily_sql.FIRM_CONCENTRATION,
    daily.concentration_breach_episodes: daily_sql.BREACH_EPISODES,
    daily.concentration_breach_causes: daily_sql.BREACH_CAUSES,
    daily.capped_weight_rebalance: daily_sql.CAPPED_WEIGHTS,
    daily.value_change_attribution: daily_sql.VALUE_CHANGE_ATTRIBUTION,
    daily.historical_value_at_risk: daily_sql.VALUE_AT_RISK,
    intraday.position_changes: intraday_sql.POSITION_CHANGES,
    intraday.holding_values_asof: intraday_sql.HOLDING_VALUES,
    intraday.minute_snapshots: intraday_sql.MINUTE_SNAPSHOTS,
    intraday.minute_market_value: intraday_sql.MINUTE_MARKET_VALUE,
    intraday.minute_top_ten_weights: intraday_sql.MINUTE_TOP_WEIGHTS,
    intraday.hourly_top_ten_concentration: intraday_sql.HOURLY_CONCENTRATION,
    intraday.sliding_hour_concentration: intraday_sql.SLIDING_CONCENTRATION,
    intraday.hourly_weight_and_value_replay: intraday_sql.HOURLY_WEIGHT_AND_VALUE,
    intraday.hourly_late_row_impact: intraday_sql.LATE_ROW_IMPACT,
    intraday.hourly_replay_differences: intraday_sql.REPLAY_DIFFERENCES,
    intraday.mark_to_market_minutes: intraday_sql.MARK_TO_MARKET,
    intraday.position_reconciliation: intraday_sql.POSITION_BREAKS,
    intraday.holdings_roll_forward_merge: intraday_sql.ROLLED_HOLDINGS,
    intraday.price_versions_merge: intraday_sql.PRICE_VERSIONS,
    trading.order_fill_summary: trading_sql.ORDER_FILLS,
    trading.cumulative_turnover: trading_sql.CUMULATIVE_TURNOVER,
    trading.trade_slippage_asof: trading_sql.SLIPPAGE,
    trading.trade_tick_interval_match: trading_sql.FILLS_WITH_NEARBY_TICKS,
    trading.marked_profit_and_loss: trading_sql.MARKED_PROFIT,
    trading.fifo_realized_profit: trading_sql.FIFO_PROFIT,
    portfolios.similar_portfolios: portfolios_sql.SIMILAR_PORTFOLIOS,
    portfolios.linked_account_groups: portfolios_sql.LINKED_ACCOUNT_GROUPS,
    portfolios.instrument_crowding_scores: portfolios_sql.CROWDING_SCORES,
    feeds.load_daily_holding_files: feeds_sql.LOADED_HOLDINGS,
    feeds.load_daily_price_files: feeds_sql.LOADED_PRICES,
    feeds.daily_top_weight_from_files: feeds_sql.TOP_WEIGHT_FROM_RAW_FEEDS,
    feeds.stream_load_opening_files: feeds_sql.LOADED_OPENING_EVENTS,
    feeds.stream_load_tick_files: feeds_sql.LOADED_TICKS,
    feeds.stream_load_trade_files: feeds_sql.LOADED_TRADES,
    feeds.feed_reject_report: feeds_sql.REJECT_REPORT,
    feeds.input_quality_report: feeds_sql.QUALITY_REPORT,
    feeds.late_row_audit: feeds_sql.LATE_ROW_AUDIT,
    live.stream_hourly_weight_and_value: intraday_sql.HOURLY_WEIGHT_AND_VALUE,
    live.stream_hourly_value_restart: intraday_sql.HOURLY_MARKET_VALUE,
    live.stream_hourly_carry_late_trades: live_sql.HOURLY_WITH_LATE_TRADES,
    live.stream_session_rollover: live_sql.HOURLY_OVER_SESSIONS,
    live.stream_hourly_top_ten_concentration: intraday_sql.HOURLY_CONCENTRATION,
    live.stream_holding_values: intraday_sql.HOLDING_VALUES,
    live.stream_minute_snapshots: intraday_sql.MINUTE_SNAPSHOTS,
    live.stream_minute_market_value: intraday_sql.MINUTE_MARKET_VALUE,
    live.stream_minute_top_ten_weights: intraday_sql.MINUTE_TOP_WEIGHTS,
    live.stream_concentration_alerts: live_sql.CONCENTRATION_ALERTS,
    live.stream_live_concentration: live_sql.CURRENT_CONCENTRATION,
    live.stream_current_holdings_upsert: live_sql.CURRENT_HOLDINGS,
    live.stream_latest_prices_upsert: live_sql.LATEST_PRICES,
    live.stream_repeated_fills: live_sql.REPEATED_FILLS,
    live.stream_position_changelog: live_sql.POSITION_CHANGELOG,
    live.stream_minute_flow_drop_late: live_sql.ON_TIME_FLOW,
    live.stream_minute_price_bars: live_sql.PRICE_BARS,
    live.stream_top_ten_traded_instruments: live_sql.MOST_TRADED,
    live.stream_off_market_trades: live_sql.OFF_MARKET_TRADES,
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_archive):
    """Run the selected reports concurrently, since query planning dominates the runtime on such small inputs."""

    def run_report(report):
        return to_arrow_table(report(spark, awkward_archive))

    selected = [
        test.callspec.params["report"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {report: pool.submit(run_report, report) for report in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(report, results, awkward_archive):
    expected = run_sql(REFERENCE_SQL[report], awkward_archive)
    assert expected.num_rows > 0
    assert_results_equal(results[report].result(), expected)
