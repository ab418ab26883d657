"""Tests for the ranking, running aggregate, join and window operators against brute-force Python results."""

from collections import defaultdict
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from heftbook.functions.times import DAY, HOUR, MINUTE
from heftbook.operators import spans
from heftbook.operators.joins import asof_join, band_join, lookup_join, sharded_join
from heftbook.operators.partitioning import ROWS_PER_SHARD
from heftbook.operators.ranking import top_rows, top_share, top_weights
from heftbook.operators.running import LAST, MAX, SUM, running_aggregate
from tests.comparison import assert_rows, assert_results_equal, to_sorted_tuples
from tests.inputs import make_df, format_epoch_second

SERIES_SCHEMA = "key string, ts timestamp, value bigint"


def generate_series(seed, values=range(-5, 20)):
    """Generate three days of (key, epoch second, value) rows at or near hour boundaries, unique by key and second."""
    rng = Random(seed)
    key_ts_pairs = {
        (rng.choice("aaabc"), rng.randrange(72) * HOUR + rng.randint(-2, 2))
        for _ in range(150)
    }
    return [(key, ts, rng.choice(values)) for key, ts in sorted(key_ts_pairs)]


def make_series_df(spark, series, schema=SERIES_SCHEMA):
    return make_df(
        spark,
        schema,
        [(key, format_epoch_second(ts), value) for key, ts, value in series],
    )


def values_between(series, key, start, end):
    return [
        value
        for row_key, ts, value in series
        if row_key == key and start <= ts <= end and value is not None
    ]


RANKING_ROWS = [
    ("tie", "b", 3.0),
    ("tie", "a", 3.0),
    ("tie", "c", 4.0),
    ("zero", "a", 2.0),
    ("zero", "b", -2.0),
]
NULL_VALUE_ROWS = [("some", "a", None), ("some", "b", -1.0), ("none", "a", None)]


def test_top_weights_break_ties_and_rank_nulls_last(spark):
    df = make_df(
        spark, "key string, name string, value double", RANKING_ROWS + NULL_VALUE_ROWS
    )

    assert_rows(
        top_weights(df, ["key"], "value", 2, ["name"]).select(
            "key", "rank", "name", "weight"
        ),
        [
            ("tie", 1, "c", 0.4),
            ("tie", 2, "a", 0.3),
            ("zero", 1, "a", None),
            ("zero", 2, "b", None),
            ("some", 1, "b", 1.0),
            ("some", 2, "a", None),
            ("none", 1, "a", None),
        ],
    )


def test_top_share_is_null_when_total_is_zero_or_null(spark):
    df = make_df(
        spark, "key string, name string, value double", RANKING_ROWS + NULL_VALUE_ROWS
    )

    assert_rows(
        top_share(df, ["key"], "value", 2),
        [
            ("tie", 10.0, 0.7),
            ("zero", 0.0, None),
            ("some", -1.0, 1.0),
            ("none", None, None),
        ],
    )


def test_top_rows_rejects_n_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_rows(spark.range(1), ["id"], "id", 0)


@pytest.mark.parametrize("blocks", [(), (DAY,), (MINUTE, DAY)])
def test_running_aggregates_are_independent_of_block_sizes(spark, blocks):
    series = generate_series(1, values=[None, None, 1, 2, 7, -3])
    df = make_series_df(spark, series).withColumns(
        {"max": F.col("value"), "last": F.col("value")}
    )
    expected = []
    for key, ts, _ in series:
        prefix = values_between(series, key, -DAY, ts)
        expected.append(
            (
                key,
                format_epoch_second(ts),
                *([sum(prefix), max(prefix), prefix[-1]] if prefix else [None] * 3),
            )
        )

    assert_rows(
        running_aggregate(
            df, ["key"], ["ts"], {"value": SUM, "max": MAX, "last": LAST}, blocks
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(
        spark, "key string, n int", [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    )
    lookup = make_df(
        spark, "key string, found int", [("a", 10), ("b", None), ("d", 40), (None, 50)]
    )

    assert_results_equal(
        lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how)
    )


def test_sharded_join_matches_standard_join(spark):
    left = make_df(spark, "key bigint, n int", [(0, 1), (0, 2), (1, 3), (9, 4)])
    right = spark.range(3 * ROWS_PER_SHARD).selectExpr(
        "if(id < 3, id, 0) AS key", "id AS member"
    )

    assert_results_equal(
        sharded_join(left, right, ["key"], "member"), left.join(right, "key")
    )


def test_asof_join_matches_latest_version_at_or_before_each_event(spark):
    versions = [row for row in generate_series(2) if row[0] != "c"]
    events = generate_series(3) + versions[:5] * 2
    expected = []
    for key, ts, n in events:
        matches = [
            (price, format_epoch_second(start))
            for row_key, start, price in versions
            if row_key == key and start <= ts
        ]
        expected.append(
            (
                key,
                format_epoch_second(ts),
                n,
                *(matches[-1] if matches else (None, None)),
            )
        )

    events_df = make_series_df(spark, events, "key string, ts timestamp, n bigint")
    assert_rows(
        asof_join(events_df, make_series_df(spark, versions), ["key"], "ts", "since"),
        expected,
    )


def test_band_join_has_inclusive_bounds_and_preserves_duplicate_events(spark):
    candidates = generate_series(4)
    events = generate_series(5) * 2
    bands = [
        (key, ts, n, values_between(candidates, key, ts - 1, ts + 1))
        for key, ts, n in events
    ]

    events_df = make_series_df(spark, events, "key string, ts timestamp, n bigint")
    assert_rows(
        band_join(
            events_df,
            make_series_df(spark, candidates),
            ["key"],
            "ts",
            1,
            F.sum("value").alias("total"),
        ),
        [
            (key, format_epoch_second(ts), n, sum(band))
            for key, ts, n, band in bands
            if band
        ],
    )


class TestSpans:
    series = generate_series(6)

    @pytest.fixture
    def sums(self, spark):
        return spans.cumulative_windows(
            make_series_df(spark, self.series),
            ["key"],
            "ts",
            HOUR,
            total=F.sum("value"),
        )

    @pytest.fixture
    def expected(self):
        """Return the cumulative daily sum for each key and hourly window end (exclusive)."""
        totals = defaultdict(int)
        for key, ts, value in self.series:
            for end in range(ts // HOUR * HOUR + HOUR, ts // DAY * DAY + DAY + 1, HOUR):
                totals[key, end] += value
        return totals

    def test_cumulative_windows_forward_fill_empty_steps_and_reset_daily(
        self, sums, expected
    ):
        assert_rows(
            spans.explode_steps(sums, ["key"], HOUR, "end").select(
                "key", "end", "total"
            ),
            [
                (key, format_epoch_second(end), total)
                for (key, end), total in expected.items()
            ],
        )

    def test_aligned_spans_can_be_aggregated_before_exploding(self, sums, expected):
        aligned = spans.align(sums, ["period_start"], "key")
        totals_df = aligned.groupBy(*spans.SPAN_COLUMNS).agg(
            F.sum("total").alias("total")
        )
        totals_by_end = defaultdict(int)
        for (_, end), total in expected.items():
            totals_by_end[format_epoch_second(end)] += total

        assert_rows(
            spans.explode_steps(totals_df, [], HOUR, "end").select("end", "total"),
            totals_by_end.items(),
        )

    def test_expired_spans_leave_no_floating_point_error_in_total(self, spark):
        values = [float("inf"), 1e300, 1e17, 0.1, 0.2, 0.0, None]
        rows = [(1, 0, end, value) for end, value in enumerate(values, start=1)] + [
            (1, 9, 10, -3.0)
        ]

        totals_df = spans.sum_active_spans(
            make_df(spark, "key int, span_from long, span_until long, x double", rows),
            ["key"],
            "x",
        )

        totals = [float("inf"), 1e300, 1e17, 0.3, 0.2, 0.0, None]
        assert to_sorted_tuples(totals_df) == [
            *[(1, n, n + 1, 7 - n, total) for n, total in enumerate(totals)],
            (1, 9, 10, 1, -3.0),
        ]

    def test_tumbling_windows_weight_spans_by_step_count(self, sums, expected):
        duration = 5 * HOUR
        windowed_df = spans.tumbling_windows(sums, HOUR, duration, "end")
        totals_by_window = defaultdict(int)
        for (key, end), total in expected.items():
            totals_by_window[
                key, format_epoch_second(end // duration * duration + duration)
            ] += total

        assert_rows(
            windowed_df.groupBy("key", "end").agg(F.expr("sum(total * n_steps)")),
            [(*window, total) for window, total in totals_by_window.items()],
        )

    def test_sliding_windows_cross_day_boundaries_and_gaps(self, sums, expected):
        def get_window_values(key, end):
            return [
                expected[key, step]
                for step in range(end - 3 * HOUR, end + 1, HOUR)
                if (key, step) in expected
            ]

        assert_rows(
            spans.sliding_windows(
                sums,
                ["key"],
                HOUR,
                4 * HOUR,
                "end",
                n=F.count("total"),
                mean=F.avg("total"),
            ),
            [
                (
                    key,
                    format_epoch_second(end),
                    len(get_window_values(key, end)),
                    float(mean(get_window_values(key, end))),
                )
                for key, end in expected
            ],
        )

    def test_step_must_divide_window_duration(self, sums):
        with pytest.raises(ValueError, match="does not divide"):
            spans.tumbling_windows(sums, 7, HOUR, "end")
