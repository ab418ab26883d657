"""Graph analysis of shared holdings: similar portfolios and crowded instruments.

These functions expect holdings and prices for a single day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.operators.components import connected_components
from heftbook.operators.joins import lookup_join, splittable_join
from heftbook.operators.ranking import top_share
from heftbook.operators.similarity import SimilarSets
from heftbook.plans.concentration import filter_held_positions
from heftbook.plans.valuation import positions
from heftbook.session import materialize


def _portfolio_sets(
    holdings: DataFrame, threshold: float, min_instruments: int
) -> SimilarSets:
    members = filter_held_positions(holdings).select(
        F.col("account_id").alias("set_id"), F.col("instrument_id").alias("item")
    )
    return SimilarSets(members, threshold, min_instruments)


def similar_portfolios(
    holdings: DataFrame, threshold: float = 0.8, min_instruments: int = 5
) -> DataFrame:
    """Find all account pairs whose instrument sets have a Jaccard similarity of at least `threshold`."""
    pairs = _portfolio_sets(holdings, threshold, min_instruments).pairs()
    return pairs.withColumnsRenamed({"set_a": "account_a", "set_b": "account_b"})


def linked_account_groups(
    holdings: DataFrame,
    prices: DataFrame,
    n: int = 2,
    threshold: float = 0.8,
    min_instruments: int = 5,
) -> DataFrame:
    """Find connected components of similar portfolios and compute the top-N weight of each one's pooled holdings."""
    components = connected_components(
        _portfolio_sets(holdings, threshold, min_instruments).links()
    )
    members = components.select(
        F.col("node").alias("account_id"), F.col("component").alias("group_id")
    )
    pooled = lookup_join(
        filter_held_positions(holdings), members, ["account_id"]
    ).withColumn("account_id", F.col("group_id"))
    weights = top_share(
        positions(pooled, prices), ["account_id"], "holding_value", n
    ).select(
        F.col("account_id").alias("group_id"), F.col("share").alias("group_weight")
    )
    groups = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("n_accounts"))
        .join(weights, "group_id", "left")
    )
    return lookup_join(members, groups, ["group_id"]).select(
        "account_id", "group_id", "n_accounts", "group_weight"
    )


# Within one plan Spark shuffles the edges once per direction, but planning slows down as the plan grows.
_PASSES_PER_CHECKPOINT = 4


def crowding_scores(
    holdings: DataFrame, prices: DataFrame, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute instrument PageRank on the bipartite account-instrument graph. Scores sum to 1.

    In each iteration, an instrument splits its score equally among its holders, and each account
    redistributes its score to its instruments in proportion to position value.
    """
    positions_df = positions(holdings, prices)
    holder_counts = positions_df.groupBy("instrument_id").agg(
        F.count("*").alias("n_holders")
    )
    totals = positions_df.groupBy("account_id").agg(
        F.sum("holding_value").alias("total")
    )
    edges = materialize(
        lookup_join(
            lookup_join(positions_df, holder_counts, ["instrument_id"]),
            totals,
            ["account_id"],
        ).select(
            "account_id",
            "instrument_id",
            "n_holders",
            (F.col("holding_value") / F.col("total")).alias("weight"),
        )
    )
    instruments = edges.select("instrument_id", "n_holders").distinct()
    uniform_score = 1 / max(instruments.count(), 1)

    scores = instruments.select("instrument_id", F.lit(uniform_score).alias("score"))
    for iteration in range(1, passes + 1):
        account_scores = (
            splittable_join(edges, scores, ["instrument_id"])
            .groupBy("account_id")
            .agg(F.sum(F.col("score") / F.col("n_holders")).alias("received"))
        )
        scores = (
            splittable_join(edges, account_scores, ["account_id"])
            .groupBy("instrument_id")
            .agg(
                (
                    (1 - damping) * uniform_score
                    + damping * F.sum(F.col("received") * F.col("weight"))
                ).alias("score")
            )
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return instruments.join(scores, "instrument_id")
