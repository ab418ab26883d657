"""Exact Jaccard set similarity joins using prefix filtering.

With items sorted by ascending frequency, two sets with enough overlap must share items in their prefixes
(Chaudhuri et al., ICDE 2006; Xiao et al., WWW 2008). Only sets that share a *signature* from the
prefix are compared. A signature combines several items, so dissimilar sets rarely share one.

A large set would have too many combinations, so its items are hash-partitioned into groups and only
combined within a group (Wang et al., SIGMOD 2016): of any 2g + 1 shared items, three fall into one
of g groups. The group count depends on the smaller set of a pair, and doubles as its size doubles.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.operators.joins import sharded_join, splittable_join
from heftbook.session import materialize

# Sets up to this size keep all their items in a single group.
SMALL_SET_SIZE = 32
ITEMS_PER_SIGNATURE = 3
_CUTOFFS = 100
_CUTOFF_ACCURACY = 1_000
_COMPARED_ITEMS_PER_SHARD = 500_000


class SimilarSets:
    """Finds pairs of sets in `members_df` (`set_id`, `item`) with a Jaccard similarity of at least `threshold`.

    Sets with fewer than `min_size` items are excluded. Identical sets are deduplicated by a 128-bit
    fingerprint, and only the canonical set (the smallest id) is compared. `copies` maps each
    `set_id` to its canonical id, `original`.
    """

    def __init__(self, members_df: DataFrame, threshold: float, min_size: int = 1):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        # In a similar pair, at least this fraction of the smaller set's items is also in the larger set.
        self._share_of_smaller = 2 * self._threshold / (1 + self._threshold)
        self._width = min(
            ITEMS_PER_SIGNATURE, ceil(max(min_size, 1) * self._share_of_smaller)
        )

        members_df = members_df.select("set_id", "item").distinct()
        fingerprint = F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2)]
        )
        sets_df = members_df.groupBy("set_id").agg(
            F.count("*").alias("size"), fingerprint.alias("fingerprint")
        )
        sets_df = sets_df.filter(F.col("size") >= min_size)
        canonical_df = sets_df.groupBy("fingerprint").agg(
            F.min("set_id").alias("original")
        )
        self.copies = materialize(
            splittable_join(sets_df, canonical_df, ["fingerprint"]).drop("fingerprint")
        )

        sizes_df = self.copies.filter(F.col("set_id") == F.col("original")).select(
            "set_id", "size"
        )
        # The fractional part only breaks ties between items with the same frequency.
        frequency = F.count("*") + F.pmod(F.xxhash64("item"), F.lit(2**20)) / 2**20
        frequency_df = members_df.groupBy("item").agg(frequency.alias("rarity"))
        self._items = materialize(
            splittable_join(
                splittable_join(members_df, sizes_df, ["set_id"]),
                frequency_df,
                ["item"],
            )
        )
        self._signatures = materialize(
            self._combinations(
                self._small_prefixes().unionByName(self._large_prefixes())
            )
        )

    def candidates(self) -> DataFrame:
        """Return candidate pairs (`a`, `b`), with one row per shared signature."""
        signatures_df = self._signatures
        return sharded_join(
            _alias_join_side(signatures_df, "b"),
            _alias_join_side(signatures_df.filter("indexed"), "a"),
            ["signature"],
            "a",
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once (`set_a` < `set_b`), with `n_shared` and `similarity`."""
        self_pairs_df = self.copies.filter("set_id != original").selectExpr(
            "original AS a", "original AS b", "size AS n_shared", "1D AS similarity"
        )
        canonical_pairs_df = self._verified(self.candidates()).unionByName(
            self_pairs_df.distinct()
        )

        def select_copies(side: str) -> DataFrame:
            return self.copies.select(
                F.col("original").alias(side), F.col("set_id").alias(f"copy_{side}")
            )

        expanded_a_df = sharded_join(
            canonical_pairs_df, select_copies("a"), ["a"], "copy_a"
        )
        expanded_df = sharded_join(expanded_a_df, select_copies("b"), ["b"], "copy_b")
        return expanded_df.filter(
            (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
        ).select(
            F.least("copy_a", "copy_b").alias("set_a"),
            F.greatest("copy_a", "copy_b").alias("set_b"),
            "n_shared",
            "similarity",
        )

    def links(self) -> DataFrame:
        """Return a subset of the similar pairs (`a`, `b`) that yields the same connected components.

        An exact duplicate links only to its canonical set. Other sets are first compared with the leader
        (smallest set) of each of their signatures. Sets assigned to the same cluster (`camp`) by this step
        are already connected and are not compared, so a large group of near-duplicates costs one
        comparison per set rather than one per pair.
        """
        signatures_df = self._signatures
        leaders_df = (
            _alias_join_side(signatures_df.filter("indexed"), "a")
            .groupBy("signature")
            .agg(F.min(F.struct("size_a", "a")).alias("leader"))
            .select("signature", "leader.*")
        )
        leader_edges_df = materialize(
            self._verified(
                splittable_join(
                    _alias_join_side(signatures_df, "b"), leaders_df, ["signature"]
                )
            )
        )
        clusters_df = leader_edges_df.groupBy(F.col("b").alias("set_id")).agg(
            F.min("a").alias("camp")
        )
        clustered_df = splittable_join(
            signatures_df, clusters_df, ["set_id"], "left"
        ).withColumn("camp", F.coalesce("camp", "set_id"))

        indexed_df = _alias_join_side(clustered_df.filter("indexed"), "a", "camp")
        probes_df = _alias_join_side(clustered_df, "b", F.col("camp").alias("own_camp"))
        matches_df = sharded_join(
            probes_df,
            indexed_df.select("signature", "camp").distinct(),
            ["signature"],
            "camp",
        )
        cross_cluster_df = matches_df.filter(F.col("camp") != F.col("own_camp"))
        cross_edges_df = self._verified(
            sharded_join(cross_cluster_df, indexed_df, ["signature", "camp"], "a")
        )
        duplicate_edges_df = self.copies.select(
            F.col("original").alias("a"), F.col("set_id").alias("b")
        ).filter("a != b")
        return (
            leader_edges_df.unionByName(cross_edges_df)
            .select("a", "b")
            .unionByName(duplicate_edges_df)
        )

    def _with_prefix_lengths(self, sets_df: DataFrame) -> DataFrame:
        """Add prefix lengths, with one row per set and `n_groups` value it may need as the larger set of a pair.

        The first `n_probing` items probe for smaller sets, and the first `n_indexed` are indexed for larger sets.
        """
        size = F.col("size")

        def min_overlap(fraction: Fraction) -> Column:
            return F.ceil(size * fraction.numerator / fraction.denominator)

        def size_to_level(set_size: Column) -> Column:
            return F.length(
                F.ltrim(F.bin(F.floor((set_size - 1) / SMALL_SET_SIZE)), F.lit("0"))
            )

        level = F.explode(
            F.sequence(size_to_level(min_overlap(self._threshold)), size_to_level(size))
        )
        levels_df = sets_df.withColumn("level", level).withColumn(
            "n_groups", F.expr("shiftleft(1L, level)")
        )
        base_length = size + (self._width - 1) * F.col("n_groups") + 1
        n_indexed = F.when(
            F.col("level") == size_to_level(size),
            base_length - min_overlap(self._share_of_smaller),
        )
        return levels_df.withColumns(
            {
                "n_probing": base_length - min_overlap(self._threshold),
                "n_indexed": n_indexed,
            }
        )

    def _small_prefixes(self) -> DataFrame:
        """Return the probing prefix of each small set, sorted by ascending item frequency."""
        items = F.sort_array(F.collect_list(F.struct("rarity", "item")))["item"]
        sets_df = (
            self._items.filter(F.col("size") <= SMALL_SET_SIZE)
            .groupBy("set_id", "size")
            .agg(items.alias("items"))
        )
        prefix = F.slice("items", 1, F.col("n_probing").cast("int"))
        return self._with_prefix_lengths(sets_df).select(
            "set_id", "size", "n_groups", prefix.alias("rest"), "n_indexed"
        )

    def _large_prefixes(self) -> DataFrame:
        """Return the probing prefix of each large set, split by group and sorted by ascending item frequency.

        Large sets are never fully sorted. A quantile sketch estimates the prefix cutoff, with a margin
        for the sketch's error. This is safe because a longer prefix cannot cause false negatives.
        """

        def get_cutoff(length_col: str) -> Column:
            step = F.ceil(
                (F.col(length_col) / F.col("size") + 2 / _CUTOFF_ACCURACY) * _CUTOFFS
            )
            return F.element_at(
                "cutoffs", F.when(step > _CUTOFFS, _CUTOFFS).otherwise(step).cast("int")
            )

        large_sets_df = self._items.filter(F.col("size") > SMALL_SET_SIZE)
        quantiles = [step / _CUTOFFS for step in range(1, _CUTOFFS + 1)]
        cutoffs = F.percentile_approx("rarity", quantiles, _CUTOFF_ACCURACY).alias(
            "cutoffs"
        )
        bounds_df = self._with_prefix_lengths(
            large_sets_df.groupBy("set_id", "size").agg(cutoffs)
        ).select(
            "set_id",
            "n_groups",
            get_cutoff("n_probing").alias("last_probing"),
            get_cutoff("n_indexed").alias("last_indexed"),
        )
        prefixes_df = splittable_join(large_sets_df, bounds_df, ["set_id"]).filter(
            "rarity <= last_probing"
        )
        groups_df = prefixes_df.groupBy(
            "set_id",
            "size",
            "n_groups",
            F.pmod(F.hash("item"), "n_groups").alias("group"),
        ).agg(
            F.sort_array(F.collect_list(F.struct("rarity", "item")))["item"].alias(
                "rest"
            ),
            F.count_if(F.col("rarity") <= F.col("last_indexed")).alias("n_indexed"),
        )
        return groups_df.drop("group")

    def _combinations(self, prefixes_df: DataFrame) -> DataFrame:
        """Generate each set's probing signatures, flagging as `indexed` those that match it as the smaller set."""
        signatures_df = prefixes_df.withColumns(
            {"signature": F.col("n_groups"), "reached": F.lit(0)}
        )
        for _ in range(self._width):
            signatures_df = signatures_df.select(
                "*", F.posexplode("rest").alias("skipped", "item")
            ).select(
                *["set_id", "size", "n_indexed"],
                F.slice("rest", F.col("skipped") + 2, F.size("rest")).alias("rest"),
                F.xxhash64("signature", "item").alias("signature"),
                (F.col("reached") + F.col("skipped") + 1).alias("reached"),
            )
        return signatures_df.select(
            "set_id",
            "size",
            "signature",
            (F.col("reached") <= F.col("n_indexed")).alias("indexed"),
        )

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold, with `a` the smaller set."""
        size_a = F.col("size_a")
        size_b = F.col("size_b")
        n_shared = F.col("n_shared")

        def meets_threshold(numerator: Column, denominator: Column) -> Column:
            return (
                numerator * self._threshold.denominator
                >= denominator * self._threshold.numerator
            )

        a_is_smaller = (size_a < size_b) | (
            (size_a == size_b) & (F.col("a") < F.col("b"))
        )
        pair_cols = ["a", "b", "size_a", "size_b"]
        pruned_df = materialize(
            candidates_df.filter(a_is_smaller & meets_threshold(size_a, size_b))
            .select(pair_cols)
            .distinct()
        )
        items_a_df, items_b_df = (
            self._items.select(F.col("set_id").alias(side), "item") for side in "ab"
        )
        n_shards = F.least(
            F.count("*"), F.ceil(F.sum(size_a) / _COMPARED_ITEMS_PER_SHARD)
        )
        intersection_df = sharded_join(
            items_a_df, pruned_df, ["a"], "b", n_shards
        ).join(items_b_df, ["b", "item"])
        overlaps_df = intersection_df.groupBy(pair_cols).agg(
            F.count("*").alias("n_shared")
        )
        n_union = size_a + size_b - n_shared
        return overlaps_df.filter(meets_threshold(n_shared, n_union)).select(
            "a", "b", n_shared, (n_shared / n_union).alias("similarity")
        )


def _alias_join_side(
    signatures_df: DataFrame, side: str, *extra_cols: Column | str
) -> DataFrame:
    return signatures_df.select(
        "signature",
        F.col("set_id").alias(side),
        F.col("size").alias(f"size_{side}"),
        *extra_cols,
    )
