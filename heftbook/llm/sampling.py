"""Deterministic, size-limited sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1_000


def training_sample(df: DataFrame, max_rows: int, balanced: bool = False) -> DataFrame:
    """Sample at most `max_rows` rows with a non-null `label`, selected by a hash of their content.

    The label distribution is preserved unless `balanced` is set, which gives each label an equal quota.
    Rows are filtered within their input partitions, so little more than the sample itself is shuffled.
    """
    labelled_df = df.filter(F.col("label").isNotNull())
    counts = dict(labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} different labels")
    if not counts:
        return labelled_df

    scale = F.lit(sum(counts.values()))
    if balanced:
        map_args = [
            F.lit(arg)
            for label, count in counts.items()
            for arg in (label, float(count * len(counts)))
        ]
        scale = F.create_map(*map_args)[F.col("label")]
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 52)) / (1 << 52) * scale
    return (
        labelled_df.filter(sample_key < max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
