"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from heftbook.plans import valuation
from heftbook.queries import REPORT_DAY, daily, estimates, feeds, intraday, trading
from heftbook.session import session_settings
from heftbook.sources.archive import Archive


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        daily.daily_top_weight_carried_prices,
        daily.concentration_breach_episodes,
        daily.concentration_breach_causes,
        daily.closing_price_verification,
        daily.historical_value_at_risk,
        intraday.hourly_replay_differences,
        intraday.minute_snapshots,
        intraday.position_reconciliation,
        trading.trade_tick_interval_match,
        trading.fifo_realized_profit,
        feeds.feed_reject_report,
        feeds.late_row_audit,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(
    spark, awkward_archive, plan_of, report
):
    assert not re.findall(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        plan_of(report(spark, awkward_archive)),
    )


@pytest.mark.parametrize(
    "report", [intraday.hourly_late_row_impact, intraday.hourly_replay_differences]
)
def test_late_data_comparisons_scan_ticks_once(spark, awkward_archive, plan_of, report):
    df = report(spark, awkward_archive)
    df.collect()

    executed_plan = plan_of(df).partition("\n+- == Initial Plan ==")[0]

    assert len(re.findall("FileScan.*price_ticks", executed_plan)) == 1


def test_position_change_valuation_scans_trades_once(spark, awkward_archive, plan_of):
    df = intraday.holding_values_asof(spark, awkward_archive)
    df.collect()

    executed_plan = plan_of(df).partition("\n+- == Initial Plan ==")[0]

    assert len(re.findall("FileScan.*trades", executed_plan)) == 1


def test_arrival_delay_scan_is_not_coalesced(spark, awkward_archive, plan_of):
    assert "Coalesce" not in plan_of(
        estimates.approx_arrival_delays(spark, awkward_archive)
    )


def test_scans_push_down_date_filter_and_prune_columns(spark, awkward_archive, plan_of):
    report = valuation.build_top_weight_report(
        *Archive(spark, awkward_archive).daily_tables(REPORT_DAY)
    )

    scans = re.findall("FileScan.*", plan_of(report))

    assert scans
    assert all(
        f"EqualTo(dt,{REPORT_DAY})" in scan and "direction" not in scan
        for scan in scans
    )


def test_per_account_top_n_limit_is_applied_before_shuffle(
    spark, awkward_archive, plan_of
):
    report = valuation.build_top_weight_report(
        *Archive(spark, awkward_archive).daily_tables()
    )

    assert re.search(
        r"Exchange hashpartitioning\(dt#\d+, account_id.*\n.*WindowGroupLimit.*Partial",
        plan_of(report),
    )


def test_holdings_are_not_broadcast_even_when_smaller_than_prices(
    spark, awkward_archive, plan_of
):
    plan = plan_of(
        valuation.holding_values(*Archive(spark, awkward_archive).daily_tables())
    )

    assert "BuildRight" in plan
    assert "BuildLeft" not in plan


def test_skewed_instrument_is_split_across_tasks_when_prices_are_not_broadcast(spark):
    num_rows = 300_000
    holdings = spark.range(num_rows, numPartitions=16).selectExpr(
        "id AS account_id",
        "string(if(id % 2 = 0, 0, id % 1000)) AS instrument_id",
        "1 AS volume",
        "'day' AS dt",
    )
    prices = spark.range(1000).selectExpr(
        "string(id) AS instrument_id", "1D AS last_price", "'' AS ts", "'day' AS dt"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }

    with session_settings(spark, skew_join_conf):
        # Spark detects skew from compressed partition sizes, so keep account_id in the shuffle, as every report does.
        by_task = valuation.holding_values(holdings, prices).groupBy(
            F.spark_partition_id()
        )
        rows_per_task = [
            total
            for _, total, _ in by_task.agg(
                F.sum("holding_value"), F.max("account_id")
            ).collect()
        ]

    assert sum(rows_per_task) == num_rows
    assert max(rows_per_task) < num_rows / 4
