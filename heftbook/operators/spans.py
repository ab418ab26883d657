"""Cumulative, tumbling and sliding windows over slowly changing values.

A daily cumulative window with a one-minute step repeats each value up to 1,440 times. These operators
store each value once, as a span: a row that is valid for the steps in the half-open interval
[`span_from`, `span_until`), in epoch seconds. Ranking and aggregation run on spans, which are
exploded only at the end, and only if the output needs one row per step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.times import DAY, floor_seconds
from heftbook.operators.joins import lookup_join
from heftbook.operators.partitioning import repartition_fully, shard_count, shard_id

SPAN_COLUMNS = ("span_from", "span_until")
# Sentinel period for cumulative windows that never reset.
FOREVER = 10_000_000 * DAY


def cumulative_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    step: int,
    period: int = DAY,
    **aggregates: Column,
) -> DataFrame:
    """Compute cumulative windows that grow by `step` and reset every `period`, and return them as spans.

    At each step boundary after a key's first row in a period, up to and including the period end,
    `aggregates` cover the period's rows strictly before that boundary, in time order. The output
    contains the keys, `period_start`, the span bounds and the aggregates.

    Pre-aggregate `rows` to one row per key and second to bound the number of rows each task sorts.
    """
    if period % step:
        raise ValueError(
            f"a step of {step} seconds does not divide a period of {period}"
        )
    event_seconds = F.unix_seconds(time)
    bucketed = rows.withColumns(
        {
            "period_start": floor_seconds(event_seconds, period),
            "span_from": floor_seconds(event_seconds, step) + step,
        }
    )
    period_window = Window.partitionBy(*keys, "period_start").orderBy(time)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_span_end = F.col("period_start") + period + step
    spans = bucketed.select(
        *keys,
        "period_start",
        "span_from",
        F.coalesce(F.lead("span_from").over(period_window), last_span_end).alias(
            "span_until"
        ),
        *[
            aggregate.over(running_window).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )
    return spans.filter(F.col("span_from") < F.col("span_until"))


def shift(spans: DataFrame, seconds: int) -> DataFrame:
    """Shift spans forward in time by `seconds`."""
    return spans.withColumns({bound: F.col(bound) + seconds for bound in SPAN_COLUMNS})


def clip(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip spans to the half-open interval [`start`, `end`), dropping any that become empty."""
    clipped = spans.withColumns(
        {
            "span_from": F.greatest("span_from", start),
            "span_until": F.least("span_until", end),
        }
    )
    return clipped.filter(F.col("span_from") < F.col("span_until"))


def align(spans: DataFrame, group_keys: Sequence[str], shard_key: str) -> DataFrame:
    """Split each span wherever another span in its group starts or ends.

    Any two spans in a group are then identical or disjoint, so the group can be aggregated once per
    change instead of once per step. A group's boundary array is limited by the number of steps it
    covers, so include the period in `group_keys`. Large groups are sharded by `shard_key`; small groups
    stay in one partition, so downstream aggregation shuffles very little data.
    """
    boundaries = spans.groupBy(*group_keys).agg(
        F.sort_array(
            F.array_union(*[F.collect_set(bound) for bound in SPAN_COLUMNS])
        ).alias("_cuts"),
        shard_count().alias("_shards"),
    )
    start_pos, end_pos = (
        F.array_position("_cuts", F.col(bound)).cast("int") for bound in SPAN_COLUMNS
    )
    payload_cols = [name for name in spans.columns if name not in SPAN_COLUMNS]
    with_boundaries = lookup_join(spans, boundaries, group_keys).select(
        *payload_cols,
        F.slice("_cuts", start_pos, end_pos - start_pos + 1).alias("_cuts"),
        shard_id(shard_key, "_shards").alias("_shard"),
    )
    segment_index = F.explode(F.sequence(F.lit(1), F.size("_cuts") - 1))
    segments = repartition_fully(with_boundaries, *group_keys, "_shard").withColumn(
        "_piece", segment_index
    )
    return segments.select(
        *payload_cols,
        F.get("_cuts", F.col("_piece") - 1).alias("span_from"),
        F.get("_cuts", F.col("_piece")).alias("span_until"),
    )


def sum_active_spans(
    spans: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return disjoint spans per group, with the count of active spans (`n_spans`) and the sum of their `value_col`.

    Uses a sweep line: each span adds its value at its start and subtracts it at its end, producing two rows
    regardless of overlap. The running sum is a decimal with scale 12, so the two cancel exactly. Rare
    values that could overflow it, caused by corrupt prices, are tracked separately with their end times.
    """
    amount, sign = F.col(value_col), F.col("_sign")
    fits_decimal = F.abs(amount) < 1e18
    deltas = {
        "n_spans": sign,
        "_n_values": F.when(amount.isNotNull(), sign),
        "_sum": F.when(fits_decimal, sign * amount)
        .otherwise(0)
        .cast("decimal(30, 12)"),
    }
    overflows = F.collect_list(
        F.when(~fits_decimal & (sign > 0), F.struct("span_until", value_col))
    )
    running_window = Window.partitionBy(*group_keys).orderBy("span_from")
    seen_overflows = F.flatten(
        F.collect_list(F.when(F.size("_outsized") > 0, F.col("_outsized"))).over(
            running_window
        )
    )
    running_totals = (
        spans.selectExpr(
            "*", "stack(2, span_from, 1, span_until, -1) AS (_bound, _sign)"
        )
        .groupBy(*group_keys, F.col("_bound").alias("span_from"))
        .agg(
            overflows.alias("_outsized"),
            *[F.sum(delta).alias(name) for name, delta in deltas.items()],
        )
        .withColumns({name: F.sum(name).over(running_window) for name in deltas})
        .withColumns(
            {
                "_outsized": seen_overflows,
                "span_until": F.lead("span_from").over(running_window),
            }
        )
    )
    active_overflows = F.filter(
        "_outsized", lambda span: span["span_until"] > F.col("span_from")
    )
    total = F.aggregate(
        active_overflows[value_col],
        F.col("_sum").cast("double"),
        lambda acc, x: acc + x,
    )
    total = F.when(F.col("_n_values") > 0, total)
    return running_totals.filter("n_spans > 0").select(
        *group_keys, *SPAN_COLUMNS, "n_spans", total.alias(value_col)
    )


def _step_sequence_rows(step: int) -> Column:
    return F.explode(F.sequence("span_from", F.col("span_until") - step, F.lit(step)))


def explode_steps(
    spans: DataFrame, keys: Sequence[str], step: int, time: str
) -> DataFrame:
    """Explode each span into one row per step, with the step's timestamp in column `time`."""
    exploded = repartition_fully(spans, *keys, "span_from").withColumn(
        time, _step_sequence_rows(step)
    )
    return exploded.withColumn(time, F.timestamp_seconds(time)).drop(*SPAN_COLUMNS)


def _explode_overlapping_windows(length: int, lookback: int = 0) -> Column:
    first_window_start = floor_seconds(F.col("span_from"), length)
    return F.explode(
        F.sequence(
            first_window_start, F.col("span_until") - 1 + lookback, F.lit(length)
        )
    )


def tumbling_windows(
    spans: DataFrame, step: int, length: int, end_col: str
) -> DataFrame:
    """Explode each span into one row per tumbling window that it overlaps.

    Adds the window's exclusive end as timestamp column `end_col`, and `n_steps`, the number of the
    span's steps in the window. Use `n_steps` to weight the row in any sum or mean over the window.
    """
    if length % step:
        raise ValueError(
            f"a step of {step} seconds does not divide a window of {length}"
        )
    start = F.col("_window_start")
    clipped = clip(
        spans.withColumn("_window_start", _explode_overlapping_windows(length)),
        start,
        start + length,
    )
    n_steps = ((F.col("span_until") - F.col("span_from")) / step).cast("bigint")
    with_step_counts = clipped.withColumns(
        {end_col: F.timestamp_seconds(start + length), "n_steps": n_steps}
    )
    return with_step_counts.drop("_window_start", *SPAN_COLUMNS)


def sliding_windows(
    spans: DataFrame,
    keys: Sequence[str],
    step: int,
    length: int,
    time: str,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per span and step, with `aggregates` over the key's trailing `length` seconds.

    Each key and day is computed independently, from its own steps plus a copy of those in the lookback
    before it. Once the window is fully contained in a span its aggregates are constant, so they are
    forward-filled for the rest of the span instead of being recomputed.
    """
    lookback = length - step
    day, step_time = F.col("_day"), F.col("_step")
    stable_from = F.col("span_from") + lookback
    trailing_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_step")
        .rangeBetween(-lookback, Window.currentRow)
    )
    daily_spans = clip(
        spans.withColumn("_day", _explode_overlapping_windows(DAY, lookback)),
        day - lookback,
        day + DAY,
    )
    return (
        repartition_fully(daily_spans, *keys, "_day")
        .withColumn("_step", _step_sequence_rows(step))
        .filter(
            (step_time <= stable_from) | (step_time >= F.col("span_until") - lookback)
        )
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(step_time <= stable_from)
        .withColumns(
            {
                "span_from": step_time,
                "span_until": F.when(
                    step_time < stable_from, step_time + step
                ).otherwise(F.col("span_until")),
            }
        )
        .withColumn("_step", _step_sequence_rows(step))
        .filter(step_time >= day)
        .select(*keys, F.timestamp_seconds(step_time).alias(time), *aggregates)
    )
