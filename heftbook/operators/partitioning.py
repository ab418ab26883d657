"""Partitioning helpers for operations with high row fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.session import get_shuffle_partitions

ROWS_PER_SHARD = 2_000


def repartition_fully(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions; Spark would plan too few tasks from the size before fan-out."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def shard_count(rows_per_shard: int = ROWS_PER_SHARD) -> Column:
    """Return an aggregate expression for a group's shard count. Most groups need one shard; hot groups need many."""
    return F.ceil(F.count("*") / rows_per_shard)


def shard_id(shard_col: str, n_shards_col: str) -> Column:
    """Assign a shard by hashing `shard_col`, so the assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(shard_col), n_shards_col)
