"""An FM-index over the passages of one shard, with vectorized search for many patterns at once.

See Ferragina and Manzini (FOCS 2000) for backward search, and Ohlebusch, Gog and Kügel (SPIRE 2010)
for matching statistics by backward search.
"""

import numpy as np

from heftbook.llm.arrays import counts_to_offsets, counts_to_group_ids


class WaveletTree:
    """An integer sequence stored as one packed bit vector per bit position (the pointerless wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> bit) & 1 == 1
            blocks = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = counts_to_offsets(np.bitwise_count(blocks)).astype(np.uint32)
            self._levels.append(
                (blocks, ones_before, len(symbols) - int(ones_before[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus the equal symbols before its position (LF mapping)."""
        for bit, (blocks, ones_before, n_zeros) in enumerate(self._levels):
            block_idx = positions >> 6
            mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            n_ones = ones_before.take(block_idx) + np.bitwise_count(
                blocks.take(block_idx) & mask
            )
            positions = np.where(
                (symbols >> bit) & 1 == 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class RangeMinimum:
    """Range minimum queries over an array, backed by a bottom-up segment tree."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range [start, end) contains a value below its bound."""
        found = np.zeros(len(starts), bool)
        query_ids = np.arange(len(starts))
        is_pending = starts < ends
        for values in self._levels:
            query_ids = query_ids[is_pending]
            starts = starts[is_pending]
            ends = ends[is_pending]
            if not len(query_ids):
                break
            found[query_ids] = is_below = (
                np.minimum(values[starts], values[ends - 1]) < bounds[query_ids]
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
            is_pending = ~is_below & (starts < ends)
        return found


class FMIndex:
    """An FM-index over passages, given as concatenated zero-based `symbols` with a length and owner id per passage.

    Stores only the Burrows-Wheeler transform (as a wavelet tree), the suffix tree topology, and the
    owner of each suffix. The passages and their suffix array are discarded after construction.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        # Append a unique terminator to each passage so that matches cannot cross passage boundaries.
        n_passages = len(lengths)
        text = np.insert(
            symbols + n_passages, np.cumsum(lengths), np.arange(n_passages)
        )
        suffix_array, self._shared = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - n_passages + 1, 0).astype(np.int32)
        )
        self._owners = RangeMinimum(
            owners.astype(np.int32)[counts_to_group_ids(lengths + 1)[suffix_array]]
        )
        self._enclosing = _enclosing_intervals(self._shared)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern position.

        Only passages with a lower owner id than the pattern's can match. Patterns use the same format
        and alphabet as the passages. Lengths below `min_length` are returned as 0, so a search can stop
        early once it can no longer reach that length.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = counts_to_offsets(lengths)
        pattern_ids = np.flatnonzero(lengths >= min_length)
        positions = offsets[pattern_ids + 1] - 1
        match_lengths = np.zeros(len(pattern_ids), np.int64)
        intervals = np.repeat([[0], [self._size]], len(pattern_ids), axis=1)
        while len(pattern_ids):
            extended = self._transform.sorted_rank(symbols[positions] + 1, intervals)
            found = self._owners.any_below(*extended, owners[pattern_ids])
            statistics[positions[found]] = match_lengths[found] + 1
            # If a match cannot be extended to the left, shorten it on the right and retry the same symbol.
            positions = positions - (found | (match_lengths == 0))
            boundaries = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
            )
            intervals = np.where(
                found, extended, self._enclosing.take(boundaries, axis=1)
            )
            match_lengths = np.where(found, match_lengths + 1, self._shared[boundaries])

            n_remaining = positions + 1 - offsets[pattern_ids]
            active = np.flatnonzero(
                (n_remaining > 0) & (n_remaining + match_lengths >= min_length)
            )
            pattern_ids = pattern_ids[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
        return np.where(statistics >= min_length, statistics, 0)


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and its zero-padded longest common prefix (LCP) array."""
    size = len(text)
    ranks = [text.astype(np.int32)]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array]) != 0
        if is_new_key.all():
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = counts_to_offsets(is_new_key)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each LCP entry, return the interval of all suffixes that start with that common prefix."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for depth in range(1, int(lcp.max()) + 1):
        boundaries = np.flatnonzero(lcp == depth)
        smaller = np.flatnonzero(lcp < depth)
        next_idx = np.searchsorted(smaller, boundaries)
        intervals[0, boundaries], intervals[1, boundaries] = (
            smaller[next_idx - 1],
            smaller[next_idx],
        )
    return intervals
