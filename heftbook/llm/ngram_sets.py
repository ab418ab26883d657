"""Word n-gram (shingle) set operations run by the tasks of a Jaccard similarity join."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heftbook.llm.arrays import hash_ngrams, counts_to_group_ids, find_runs
from heftbook.llm.batches import Columns
from heftbook.llm.lsh_forest import LshForest
from heftbook.llm.words import NON_SPACE, Words

_MATRIX_COLUMNS = 2_048


@dataclass(frozen=True)
class NgramSets:
    """Compare documents as sets of word `n`-grams, linking pairs with a similarity of at least `threshold`.

    A *tile* holds the candidates from two blocks of a cell, `low` and `high`, which may be the same block.
    It verifies the pairs with one document in each block, skipping those that belong to the same `clique`
    or share any of their `earlier_cells`.
    """

    threshold: float
    n: int
    forest: LshForest

    def hashes(self, texts: pa.Array) -> Columns:
        return {"ngrams": [ngrams.view(np.int64) for ngrams in self._sets(texts)]}

    def sketch(self, texts: pa.Array) -> Columns:
        sets = self._sets(texts)
        return {
            "digest": [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in sets],
            "size": [len(ngrams) for ngrams in sets],
            "signature": self.forest.signatures(sets),
        }

    def compare_with_leader(self, block: pa.Table) -> pa.Table:
        """Compute each document's `similarity` to the block's leader, whose `doc_id` equals the cell id."""
        sets = self._sets(block["text"].combine_chunks())
        leader_idx = pc.index(block["doc_id"], block["cell"][0]).as_py()
        similarity = _pairwise_jaccard(
            sets, np.arange(len(sets)), np.array([leader_idx])
        )[:, 0]
        return block.select(["doc_id", "cell"]).append_column(
            "similarity", pa.array(similarity)
        )

    def list_links(self, tile: pa.Table) -> pa.Table:
        a, b, similarity = self._verify(tile)
        ids = tile["doc_id"].to_numpy()
        a, b = ids[a], ids[b]
        return pa.table(
            {
                "doc_a": np.minimum(a, b),
                "doc_b": np.maximum(a, b),
                "similarity": similarity,
            }
        )

    def count_links(self, tile: pa.Table) -> pa.Table:
        """Return each linked document's link count and the minimum id of its connected component in the tile.

        The count includes the duplicates of each neighbour.
        """
        a, b, _ = self._verify(tile)
        ids = tile["doc_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        src = np.concatenate([a, b])
        dst = np.concatenate([b, a])
        n_links = np.bincount(src, n_copies[dst], len(ids)).astype(np.int64)
        roots = ids.copy()
        while (roots[a] != roots[b]).any():
            np.minimum.at(roots, src, roots[dst])
        return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _verify(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarities of this tile's candidate pairs that meet the threshold."""
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        earlier_cells = [
            np.array(cells, np.int64) for cells in tile["earlier_cells"].to_pylist()
        ]
        cliques = tile["clique"].combine_chunks().dictionary_encode().indices
        pair_mask = np.not_equal.outer(
            cliques.fill_null(-1).to_numpy()[left],
            cliques.fill_null(-2).to_numpy()[right],
        )
        pair_mask &= _overlaps(earlier_cells, left, right) == 0
        a, b = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
        if not len(a):
            return a, b, np.empty(0)
        similarity = _pairwise_jaccard(
            self._sets(tile["text"].combine_chunks()), left, right
        )[a, b]
        is_linked = similarity >= self.threshold
        return left[a[is_linked]], right[b[is_linked]], similarity[is_linked]

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        words = Words(pc.utf8_lower(texts), NON_SPACE)
        ngrams = hash_ngrams(words.hashes, self.n)
        sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count < self.n:
                sets.append(
                    hash_ngrams(words.hashes[start : start + count], self.n)[:1]
                )
            else:
                sorted_hashes = np.sort(ngrams[start : start + count - self.n + 1])
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return sets


def _pairwise_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity between each `left` set and each `right` set."""
    sizes = np.array([len(elements) for elements in sets])
    overlaps = _overlaps(sets, left, right)
    return np.where(
        np.equal.outer(left, right),
        1,
        overlaps / (np.add.outer(sizes[left], sizes[right]) - overlaps),
    )


def _overlaps(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each `left` set with each `right` set.

    Multiplies incidence matrices restricted to elements that occur in more than one set, so the result
    is not valid for a set paired with itself.
    """
    all_elements = np.concatenate(sets)
    order = np.argsort(all_elements)
    counts = find_runs(all_elements[order])[1]
    rows = counts_to_group_ids([len(elements) for elements in sets])[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    columns = counts_to_group_ids(counts)

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(len(counts) - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
