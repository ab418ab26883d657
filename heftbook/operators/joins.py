"""Lookup, many-to-many, as-of and band joins, all planned as equi-joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.nulls import all_not_null
from heftbook.functions.times import DAY, seconds_around
from heftbook.operators.partitioning import repartition_fully, shard_count, shard_id
from heftbook.operators.running import LAST, RunningAggregate, running_aggregate

JoinType = Literal["inner", "left", "left_semi"]


def splittable_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split a hot key in `df`.

    AQE splits a skewed partition only if both sides of the join come straight from a shuffle. A
    lookup that was just aggregated by `keys` does not, because Spark reuses its partitioning, so the
    hot key would stay in one task. Adding a hash of the keys to the join key costs one shuffle of the
    lookup and makes the split possible. Spark still broadcasts a side whose measured size is small.
    """
    df, lookup_df = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*keys, "_key_hash"], how).drop("_key_hash")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join a large `df` to a much smaller `lookup_df` using `splittable_join`.

    Spark estimates an aggregated lookup's size from its source files, and would broadcast `df` whenever
    its files compress better. An inner join therefore runs as a left join, which cannot broadcast its
    left side, followed by a filter referencing both sides, which Spark cannot fold back into the join.
    """
    if how != "inner":
        return splittable_join(df, lookup_df, keys, how)
    key = F.col(keys[0])
    joined_df = splittable_join(
        df.filter(all_not_null(*keys)),
        lookup_df.withColumn("_found", key),
        keys,
        "left",
    )
    return joined_df.filter(F.col("_found").eqNullSafe(key)).drop("_found")


def sharded_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    shard_col: str,
    n_shards: Column | None = None,
) -> DataFrame:
    """Run a salted many-to-many inner join, sharding each key's `right_df` rows by `shard_col`.

    AQE detects skew from a join's input sizes, so it misses keys that are only large in the output.
    `n_shards` is an aggregate over each key's `right_df` rows; by default it is based on the row count.
    """
    counts_df = right_df.groupBy(*keys).agg(
        (shard_count() if n_shards is None else n_shards).alias("_shards")
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    replicated_df = (
        splittable_join(left_df, counts_df, keys)
        .withColumn("_shard", all_shards)
        .drop("_shards")
    )
    salted_df = (
        splittable_join(right_df, counts_df, keys)
        .withColumn("_shard", shard_id(shard_col, "_shards"))
        .drop("_shards")
    )
    join_keys = [*keys, "_shard"]
    return (
        repartition_fully(replicated_df, *join_keys)
        .join(repartition_fully(salted_df, *join_keys), join_keys)
        .drop("_shard")
    )


def asof_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    blocks: Sequence[int] = (DAY,),
    event_times_df: DataFrame | None = None,
    measure: RunningAggregate = LAST,
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before its `time_col`.

    `versions_df` must have one row per key and timestamp, with no nulls. Its other columns are added
    to the events, and its timestamp is added as `version_time_col`.

    Only distinct event timestamps are unioned with the versions, so the ordered scan sees at most two
    rows per key and timestamp regardless of event volume. See `running_aggregate` for `blocks`.
    If the events are expensive to compute, pass a cheaper DataFrame with the same keys and timestamps
    as `event_times_df`. With `measure=MAX`, the running maximum is used instead of the latest version,
    and multiple versions may share a timestamp.
    """
    join_keys = [*keys, time_col]
    timestamped_df = versions_df.withColumn(version_time_col, F.col(time_col))
    measures = {
        name: measure for name in timestamped_df.columns if name not in join_keys
    }
    probes_df = (
        (events_df if event_times_df is None else event_times_df)
        .select(*join_keys)
        .distinct()
    )
    timeline_df = timestamped_df.withColumn("_is_probe", F.lit(False)).unionByName(
        probes_df.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    asof_df = (
        running_aggregate(timeline_df, keys, [time_col, "_is_probe"], measures, blocks)
        .filter("_is_probe")
        .drop("_is_probe")
    )
    return lookup_join(events_df, asof_df, join_keys, "left")


def band_join(
    events_df: DataFrame,
    per_second_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    *aggs: Column
) -> DataFrame:
    """Join each event to `aggs` computed over its key's `per_second_df` rows within `tolerance` seconds.

    Unmatched events are dropped. Each band is aggregated once per distinct event timestamp, which
    avoids join fan-out even when one second has many events and many rows in `per_second_df`.
    """
    join_keys = [*keys, time_col]
    probes_df = (
        events_df.select(*join_keys)
        .distinct()
        .withColumn("_second", F.explode(seconds_around(time_col, tolerance)))
    )
    values_df = per_second_df.withColumn("_second", F.unix_seconds(time_col)).drop(
        time_col
    )
    bands_df = (
        lookup_join(values_df, probes_df, [*keys, "_second"])
        .groupBy(*join_keys)
        .agg(*aggs)
    )
    return lookup_join(events_df, bands_df, join_keys)
