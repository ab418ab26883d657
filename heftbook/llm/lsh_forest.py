"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, WWW 2005).

Each signature is split into one label per tree. A tree is the prefix trie of its labels, stored as a sorted
list of leaves: a node is a contiguous range of that list, and a leaf's longest prefix match is with an adjacent leaf.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.arrays import mix64, counts_to_offsets
from heftbook.operators.joins import splittable_join
from heftbook.session import get_shuffle_partitions

_SYMBOL = np.dtype(np.uint16)


@dataclass(frozen=True)
class LshForest:
    """A forest of `trees` prefix tries with labels of `height` MinHash symbols, searched to reach `target_recall`."""

    trees: int = 32
    height: int = 8
    target_recall: float = 0.99999

    def __post_init__(self) -> None:
        if self.trees < 1 or self.height < 1 or not 0 < self.target_recall < 1:
            raise ValueError(
                "a forest needs trees, a height, and a target recall between 0 and 1"
            )

    def signatures(self, sets: Sequence[np.ndarray]) -> list[bytes | None]:
        """Return the MinHash signature of each set of 64-bit hashes, or None for an empty set."""
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
        starts = counts_to_offsets(sizes[sizes > 0])[:-1]
        permuted = np.empty_like(hashes)
        multipliers = (
            mix64(np.arange(1, self.trees * self.height + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = iter(np.stack(minhashes, axis=1).astype(_SYMBOL))
        return [next(signatures).tobytes() if size else None for size in sizes]

    def recall(self, similarity_counts: Mapping[float, float], depth: int) -> float:
        """Return the expected fraction of pairs that share a prefix of `depth` symbols in at least one tree.

        `similarity_counts` maps each similarity to its number of pairs.
        """
        missed = sum(
            count * (1 - similarity**depth) ** self.trees
            for similarity, count in similarity_counts.items()
        )
        return 1 - missed / sum(similarity_counts.values())

    def depth_for(self, similarity_counts: Mapping[float, float]) -> int:
        """Return the longest prefix length that reaches the target recall for the given similarity distribution."""
        for depth in range(self.height, 0, -1):
            if self.recall(similarity_counts, depth) >= self.target_recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at this threshold"
        )


def matched_leaves(forest: LshForest, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the leaves of `sets` (`doc_id`, `signature`) that match a neighbour to the depth `threshold` requires."""
    match_fn = partial(
        _match_neighbours, forest, shallowest=forest.depth_for({threshold: 1})
    )
    return _sorted_leaves(forest, sets).mapInArrow(
        match_fn, "path binary, doc_id long, matched long, similarity double"
    )


def neighbourhoods(forest: LshForest, leaves: DataFrame, threshold: float) -> DataFrame:
    """Return each `doc_id` that shares a node with another, with `leaders`, the smallest id in each shared node.

    `leaves` is the output of `matched_leaves`. Node depth adapts to the corpus: the similarity distribution
    is estimated from the first trie, and prefixes are shortened only as far as it requires. A corpus of very close
    duplicates keeps long prefixes and gets few false positives, while pairs near the threshold force short prefixes.
    """
    min_depth = forest.depth_for({threshold: 1})
    observed = (
        leaves.filter(F.col("similarity") > threshold)
        .groupBy("similarity")
        .count()
        .collect()
    )
    # Weight each count by the inverse probability that a pair with that similarity collides in one trie.
    # Pairs right at the threshold are the most likely to be missed, so always add a small pseudocount for them.
    estimated = {
        similarity: count / similarity**min_depth
        for similarity, count in [*observed, (threshold, 3)]
    }
    depth = forest.depth_for(estimated)

    node = F.substring("path", 1, (1 + depth) * _SYMBOL.itemsize)
    members = leaves.filter(F.col("matched") >= depth).select(
        node.alias("node"), "doc_id"
    )
    nodes = members.groupBy("node").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_leaves")
    )
    with_leader = splittable_join(members, nodes.filter("n_leaves > 1"), ["node"])
    return with_leader.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )


def _sorted_leaves(forest: LshForest, sets: DataFrame) -> DataFrame:
    """Return all leaves sorted by `path` (tree index and label). Range partitioning spreads hot nodes across tasks."""
    label_bytes = forest.height * _SYMBOL.itemsize
    tree = F.col("tree")
    tree_prefix = F.unhex(F.lpad(F.hex(tree), 2 * _SYMBOL.itemsize, "0"))
    leaves = sets.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    ).select(
        F.concat(
            tree_prefix, F.substring("signature", tree * label_bytes + 1, label_bytes)
        ).alias("path"),
        "doc_id",
        F.when(tree == 0, F.col("signature")).alias("signature"),
    )
    keys = ["path", "doc_id"]
    return leaves.repartitionByRange(
        get_shuffle_partitions(sets.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def _match_neighbours(
    forest: LshForest, batches: Iterator[pa.RecordBatch], shallowest: int
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves that share a prefix of at least `shallowest` symbols with an adjacent leaf.

    In the first trie, also estimate the similarity of each matching pair.
    """
    for leaves in filter(len, batches):
        paths = _to_symbol_matrix(leaves["path"], 1 + forest.height)
        prefix_lengths = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        # Neighbours outside the batch are unknown, so assume they fully match its first and last leaves.
        padded_lengths = np.pad(prefix_lengths, 1, constant_values=forest.height)
        matched = np.maximum(padded_lengths[:-1], padded_lengths[1:])

        signatures = _to_symbol_matrix(
            leaves["signature"].drop_null(), forest.trees * forest.height
        )
        pair_idx = np.flatnonzero(
            prefix_lengths[: max(len(signatures) - 1, 0)] >= shallowest
        )
        similarity = np.zeros(len(leaves))
        similarity[pair_idx] = (signatures[pair_idx] == signatures[pair_idx + 1]).mean(
            axis=1
        )
        columns = {
            "path": leaves["path"],
            "doc_id": leaves["doc_id"],
            "matched": matched,
            "similarity": similarity,
        }
        yield pa.record_batch(columns).filter(matched >= shallowest)


def _to_symbol_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert binary values of `width` symbols each to a matrix with one row per value."""
    if not len(values):
        return np.empty((0, width), _SYMBOL)
    packed = pa.concat_arrays([values]).buffers()[2]
    return np.frombuffer(packed, _SYMBOL, len(values) * width).reshape(-1, width)
