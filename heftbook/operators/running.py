"""Running aggregates over each key's full history, computed in parallel time blocks."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heftbook.functions.times import DAY, window_start


class RunningAggregate(NamedTuple):
    """An associative aggregate: `in_order` runs over an ordered window, `of_block` over a block and its time column."""

    in_order: Callable[[str], Column]
    of_block: Callable[[str, str], Column]


SUM = RunningAggregate(F.sum, lambda value_col, time_col: F.sum(value_col))
MAX = RunningAggregate(F.max, lambda value_col, time_col: F.max(value_col))
# The latest non-null value. Each key must have at most one non-null value per timestamp.
LAST = RunningAggregate(
    lambda value_col: F.last(value_col, ignorenulls=True),
    lambda value_col, time_col: F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(time_col))
    ),
)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    blocks: Sequence[int] = (DAY,),
) -> DataFrame:
    """Replace each column in `measures` with its running aggregate per key, including the current row.

    The first column in `order_cols` must be a non-null timestamp.

    A plain window would sort all rows of a key in one task. Instead, each key's history is split into
    blocks of `blocks[0]` seconds that are scanned in parallel, each starting from a seed row that
    aggregates all earlier blocks. The seeds come from a recursive scan over one summary row per
    block, using the next size in `blocks`. Pass an empty `blocks` if each key has few rows.
    """
    return _scan(df, keys, order_cols, measures, blocks, through=Window.currentRow)


def preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    blocks: Sequence[int],
) -> DataFrame:
    """Like `running_aggregate`, but excluding the current row."""
    return _scan(df, keys, order_cols, measures, blocks, through=-1)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    blocks: Sequence[int],
    through: int,
) -> DataFrame:
    if not blocks:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, through)
        )
        return df.withColumns(
            {
                name: measure.in_order(name).over(window)
                for name, measure in measures.items()
            }
        )

    time_col = order_cols[0]
    block_start = window_start(time_col, blocks[0])
    summary_df = df.groupBy(*keys, block_start.alias("_block")).agg(
        *[
            measure.of_block(name, time_col).alias(name)
            for name, measure in measures.items()
        ]
    )
    seeds_df = _scan(
        summary_df.withColumnRenamed("_block", time_col),
        keys,
        [time_col],
        measures,
        blocks[1:],
        through=-1,
    )
    # Seed rows have a null timestamp, so they sort first in their block and are easy to filter out afterwards.
    seeded_df = df.withColumn("_block", block_start).unionByName(
        seeds_df.withColumnRenamed(time_col, "_block"), allowMissingColumns=True
    )
    scanned_df = _scan(seeded_df, [*keys, "_block"], order_cols, measures, (), through)
    return scanned_df.filter(F.col(time_col).isNotNull()).drop("_block")
