"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.operators.joins import splittable_join
from heftbook.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `pairs_df` (`a`, `b`) with `component`, its smallest reachable node.

    Self-loops are ignored. The number of iterations is logarithmic in the longest path, the edge
    count never grows, and no node's adjacency list is collected in a single task.
    """
    directed_df = pairs_df.filter("a != b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    members_df = edges_df.select(
        F.col("child").alias("node"), F.col("parent").alias("component")
    )
    roots_df = members_df.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return members_df.unionByName(roots_df)


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if it has one."""
    joined_df = splittable_join(
        edges_df,
        _min_parents(edges_df).withColumnRenamed("child", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined_df = splittable_join(edges_df, _min_parents(edges_df), ["child"])
    return joined_df.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    is_inner = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
