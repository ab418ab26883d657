"""Check sketch-based estimates against exact results from DuckDB."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from heftbook.plans import sketches
from heftbook.queries import daily_sql, estimates, live
from heftbook.queries.shared_sql import LIVE_FEED_CTES
from tests.comparison import run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward", "sf0.1"])
def archive(request, awkward_archive, data_root):
    return (
        awkward_archive
        if request.param == "awkward"
        else str(data_root / request.param)
    )


def assert_percentiles(percentiles, probabilities, sorted_values, rank_error):
    def get_value_at_rank(rank):
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    assert percentiles == sorted(percentiles)
    for estimate, probability in zip(percentiles, probabilities, strict=True):
        min_rank = floor((probability - rank_error) * len(sorted_values))
        max_rank = ceil((probability + rank_error) * len(sorted_values)) + 1
        assert (
            get_value_at_rank(min_rank) - 1e-9
            <= estimate
            <= get_value_at_rank(max_rank) + 1e-9
        )


def test_weight_quantiles(spark, archive):
    exact_sql = f"""
        SELECT dt, list(top_n_weight ORDER BY top_n_weight) FROM ({daily_sql.TOP_WEIGHT_HISTORY})
        WHERE top_n_weight IS NOT NULL GROUP BY dt"""
    weights = dict(to_sorted_tuples(run_sql(exact_sql, archive)))

    rows = to_sorted_tuples(estimates.approx_weight_quantiles(spark, archive))

    assert [row[:2] for row in rows] == [(day, len(weights[day])) for day in weights]
    for day, _, *percentiles in rows:
        assert_percentiles(
            percentiles, [0.25, 0.5, 0.75, 0.95], weights[day], rank_error=0.001
        )


def test_arrival_delays(spark, archive):
    exact_sql = f"""
        WITH {LIVE_FEED_CTES}
        SELECT feed, ts::DATE, list_sort(list(epoch(arrived_at - ts)))
        FROM (
            SELECT 'trades' AS feed, ts, arrived_at FROM timed_trades
            UNION ALL SELECT 'price_ticks', ts, arrived_at FROM timed_ticks
        )
        GROUP BY ALL"""
    delays = {
        (feed, day): sorted_delays
        for feed, day, sorted_delays in to_sorted_tuples(run_sql(exact_sql, archive))
    }

    rows = to_sorted_tuples(estimates.approx_arrival_delays(spark, archive))

    assert [row[:3] for row in rows] == [(*key, len(delays[key])) for key in delays]
    for feed, day, _, *percentiles in rows:
        assert_percentiles(
            percentiles, [0.5, 0.95, 0.99], delays[feed, day], rank_error=0.001
        )


def test_distinct_holders(spark, archive):
    exact_sql = """
        SELECT instrument_id, count(*), count(DISTINCT account_id) FROM daily_holdings
        WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL AND volume > 0 GROUP BY ALL"""

    assert to_sorted_tuples(estimates.approx_distinct_holders(spark, archive)) == [
        (instrument, n_rows, pytest.approx(n_holders, rel=0.03))
        for instrument, n_rows, n_holders in to_sorted_tuples(
            run_sql(exact_sql, archive)
        )
    ]


def test_busiest_instruments(spark, archive):
    exact_sql = "SELECT instrument_id, count(*) FROM price_ticks WHERE instrument_id IS NOT NULL GROUP BY ALL"
    counts = dict(to_sorted_tuples(run_sql(exact_sql, archive)))
    total = sum(counts.values())

    rows = to_sorted_tuples(estimates.approx_busiest_instruments(spark, archive))

    def get_heavy_hitters(min_share):
        return {
            instrument
            for instrument in counts
            if counts[instrument] >= min_share * total
        }

    assert (
        get_heavy_hitters(0.01) <= {row[0] for row in rows} <= get_heavy_hitters(0.005)
    )
    assert rows == [
        (instrument, pytest.approx(counts[instrument], abs=0.001 * total), total)
        for instrument, _, _ in rows
    ]


def test_active_accounts(spark, archive):
    exact_sql = f"""
        WITH {LIVE_FEED_CTES}
        SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR, count(*), count(DISTINCT account_id),
               count(DISTINCT (account_id, instrument_id))
        FROM timed_trades WHERE account_id IS NOT NULL AND instrument_id IS NOT NULL GROUP BY ALL"""

    assert to_sorted_tuples(live.stream_approx_active_accounts(spark, archive)) == [
        (
            hour,
            n_trades,
            pytest.approx(n_accounts, rel=0.03),
            pytest.approx(n_positions, rel=0.03),
        )
        for hour, n_trades, n_accounts, n_positions in to_sorted_tuples(
            run_sql(exact_sql, archive)
        )
    ]


def test_saturated_distinct_sketch_is_accurate_and_ignores_duplicates_and_order(spark):
    n = 20 * 2**sketches.DISTINCT_LOG_SIZE
    duplicated_df = spark.range(3 * n, numPartitions=7).select(
        (F.col("id") * 11 % n).alias("id")
    )

    unique_estimate, duplicated_estimate = (
        df.agg(sketches.distinct_estimate("id")).first()[0]
        for df in (spark.range(n), duplicated_df)
    )

    assert unique_estimate == duplicated_estimate == pytest.approx(n, rel=0.03)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n = 100 * sketches.INSTRUMENTS_TRACKED
    instrument_expr = "CASE WHEN id % 100 = 1 THEN 'busy' WHEN id % 250 = 2 THEN 'quiet' ELSE string(id) END"

    heavy_hitters_df = sketches.busiest_instruments(
        spark.range(n).selectExpr(f"{instrument_expr} AS instrument_id")
    )

    assert to_sorted_tuples(heavy_hitters_df) == [
        ("busy", pytest.approx(n / 100, abs=n / 1000), n)
    ]


def test_no_heavy_hitters_when_all_instrument_ids_are_null(spark):
    null_ids_df = spark.range(10).selectExpr("if(id < 0, 'A', NULL) AS instrument_id")

    assert to_sorted_tuples(sketches.busiest_instruments(null_ids_df)) == []
