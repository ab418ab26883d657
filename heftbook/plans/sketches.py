"""Approximate aggregations using mergeable sketches: a single pass with fixed-size state per group."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import date_of
from heftbook.plans.concentration import filter_held_positions
from heftbook.plans.limits import daily_weights
from heftbook.plans.quality import arrivals

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** DISTINCT_LOG_SIZE, with a standard error of 0.8% above that.
DISTINCT_LOG_SIZE = 14
# Keeps the frequent-items sketch's count error per instrument below 0.05% of all ticks.
INSTRUMENTS_TRACKED = 6_000
# A KLL sketch of this size has a rank error of about 0.02%.
DELAY_SKETCH_SIZE = 16_384
_SKETCH_MERGE_GROUPS = 64


def percentiles(value: Column | str, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentile aggregates (`p50`, etc.) that share one sketch, so they are monotonic."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def distinct_estimate(value: Column | str) -> Column:
    """Return an approximate distinct count aggregate that is unaffected by row order and duplicates."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, DISTINCT_LOG_SIZE))


def _merge_group_key() -> Column:
    """Return a salt key for two-stage aggregation, so no single task merges every input partition's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))


def weight_quantiles(holdings: DataFrame, prices: DataFrame, n: int = 2) -> DataFrame:
    """Estimate daily percentiles of the accounts' top-N weights."""
    weights = daily_weights(holdings, prices, n)
    return weights.groupBy("dt").agg(
        F.count("*").alias("n_accounts"), *percentiles("weight", [25, 50, 75, 95])
    )


def distinct_holders(holdings: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts that have ever held each instrument."""
    n_holders = F.theta_sketch_estimate(F.theta_union_agg("sketch", DISTINCT_LOG_SIZE))
    return (
        filter_held_positions(holdings)
        .groupBy("instrument_id", _merge_group_key())
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("account_id", DISTINCT_LOG_SIZE).alias("sketch"),
        )
        .groupBy("instrument_id")
        .agg(F.sum("n").alias("n_rows"), n_holders.alias("n_holders"))
    )


def busiest_instruments(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find instruments with at least `min_share` of all ticks. May include false positives near the threshold."""
    # Upper bound on the sketch's count error, as a fraction of all ticks.
    error_bound = 3.5 * 0.75 / INSTRUMENTS_TRACKED
    if min_share <= 4 * error_bound:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    top_k = ceil(1 / (min_share - 2 * error_bound))
    sketch = F.expr(f"approx_top_k_accumulate(instrument_id, {INSTRUMENTS_TRACKED})")
    partial_sketches = (
        ticks.filter(all_not_null("instrument_id"))
        .groupBy(_merge_group_key())
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    # Group by a constant: a global aggregation would fail when merging an empty partition's sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_ticks"),
        F.expr(f"approx_top_k_combine(sketch, {INSTRUMENTS_TRACKED})").alias("sketch"),
    )
    return (
        merged.select(
            "total_ticks", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= (min_share - error_bound) * F.col("total_ticks"))
        .select(
            F.col("item").alias("instrument_id"),
            F.col("count").alias("n_ticks"),
            "total_ticks",
        )
    )


def arrival_delays(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate percentiles of event-to-arrival latency in seconds, per live feed and day."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1e6
    sketch = F.kll_merge_agg_double("sketch", DELAY_SKETCH_SIZE)
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(n / 100)).alias(f"p{n}")
        for n in (50, 95, 99)
    ]
    return (
        arrivals(tables)
        .groupBy("source_table", date_of("ts").alias("event_date"), _merge_group_key())
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double(delay, DELAY_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("source_table", "event_date")
        .agg(F.sum("n").alias("n_rows"), sketch.alias("sketch"))
        .select("source_table", "event_date", "n_rows", *estimates)
    )
