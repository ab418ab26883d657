"""Top-N rows per group and their share of the group total.

Ranks and totals are deliberately computed in separate branches of the plan. Spark can then reduce
each group to N rows and one partial sum per input partition, so no group is shuffled in full. Ranking
and summing in one window would send the largest group to a single task.

Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    ties: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per group by descending `value_col`, nulls last, ranked from 1.

    Ties are broken by the `ties` columns in ascending order.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col), *ties)
    return df.withColumn(rank_col, F.row_number().over(rank_window)).filter(
        F.col(rank_col) <= n
    )


def top_weights(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    ties: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Return `top_rows` with a `weight` column: the value divided by the group total, or null if the total is zero."""
    totals_df = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    ranked_df = top_rows(df, keys, value_col, n, ties, rank_col).join(
        totals_df, list(keys)
    )
    return ranked_df.withColumn("weight", F.try_divide(value_col, "_total")).drop(
        "_total"
    )


def top_share(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    ties: Sequence[str] = (),
    of_all: Sequence[Column] = (),
    of_top: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its `total` and `share`, the sum of its top `n` values divided by the total.

    Null values are skipped, and the share is null if the total is zero or null. `of_all` adds
    aggregates over the whole group; `of_top` adds aggregates over the top `n` rows and can use `rank`.
    """
    totals_df = df.groupBy(*keys).agg(F.sum(value_col).alias("total"), *of_all)
    top_df = (
        top_rows(df, keys, value_col, n, ties)
        .groupBy(*keys)
        .agg(F.sum(value_col).alias("_top"), *of_top)
    )
    return (
        totals_df.join(top_df, list(keys))
        .withColumn("share", F.try_divide("_top", "total"))
        .drop("_top")
    )


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the latest row per group by `order_col`, which must be unique within the group."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[F.max_by(name, order_col).alias(name) for name in value_cols]
    )
