"""An Aho-Corasick automaton (Aho and Corasick, CACM 1975) over integer symbols, stored in flat arrays.

Each state takes 16 bytes, so the sliding windows of an entire benchmark suite fit in one task's memory.
"""

from itertools import pairwise

import numpy as np

from heftbook.llm.arrays import find, counts_to_offsets

_SYMBOL_BITS = 32
_SYMBOLS_PER_LANE = 64


class Automaton:
    """Matches patterns given as slices of `symbols`, defined by `starts` and positive `lengths`.

    Symbols are in the range [0, `n_symbols`). `finals` holds each pattern's final state, which
    identical patterns share.

    States are numbered breadth-first. The root is state 0 and has an edge for every symbol. Each edge packs
    its source state and symbol into one integer, and the k-th edge in sorted order leads to state k + 1.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        n_symbols: int,
    ):
        self._height = int(lengths.max(initial=1))
        self.finals = symbols[starts] + 1
        levels = [np.arange(n_symbols)]
        for depth in range(1, self._height):
            active = np.flatnonzero(lengths > depth)
            edges = (
                self.finals[active] << _SYMBOL_BITS | symbols[starts[active] + depth]
            )
            level, edge_indices = np.unique(edges, return_inverse=True)
            self.finals[active] = 1 + sum(map(len, levels)) + edge_indices
            levels.append(level)
        self._level_starts = 1 + counts_to_offsets([len(level) for level in levels])
        self._edges = np.concatenate(levels)
        levels.clear()

        # `_failure` links each state to its longest proper suffix that is also a state.
        # `_output` links it to its longest suffix that is a pattern, which may be the state itself.
        self._failure, self._output = np.zeros((2, 1 + len(self._edges)), np.int32)
        self._output[self.finals] = self.finals
        for start, end in pairwise(self._level_starts[1:]):
            parents, last_symbols = np.divmod(
                self._edges[start - 1 : end - 1], 1 << _SYMBOL_BITS
            )
            self._failure[start:end] = failure_links = self._step(
                self._failure[parents], last_symbols
            )
            direct_outputs = self._output[start:end]
            self._output[start:end] = np.where(
                direct_outputs > 0, direct_outputs, self._output[failure_links]
            )

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and final state of every pattern match, in no particular order."""
        ends = np.arange(1, len(text) + 1)
        states = self._states_after(text)
        match_batches = [np.empty((2, 0), np.int64)]
        while len(ends):
            final_states = self._output[states]
            ends = ends[final_states > 0]
            final_states = final_states[final_states > 0]
            match_batches.append(np.stack([ends, final_states]))
            states = self._failure[final_states]
        ends, final_states = np.concatenate(match_batches, axis=1)
        return (
            ends - np.searchsorted(self._level_starts, final_states, "right"),
            ends,
            final_states,
        )

    def _states_after(self, text: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, scanning the text in vectorized segments (lanes).

        A state depends on at most as many symbols as the longest pattern has. Each lane therefore starts at
        the root and overlaps the next lane by that distance to correct that lane's initial states.
        """
        states = np.zeros(len(text), np.int64)
        positions = np.arange(0, len(text), _SYMBOLS_PER_LANE)
        lane_states = np.zeros(len(positions), np.int64)
        for _ in range(_SYMBOLS_PER_LANE + self._height - 1):
            positions = positions[positions < len(text)]
            states[positions] = lane_states = self._step(
                lane_states[: len(positions)], text[positions]
            )
            positions = positions + 1
        return states

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, following failure links until an edge matches."""
        next_states = symbols + 1
        states = states.astype(np.int64)
        pending = np.flatnonzero(states)
        while len(pending):
            edge_keys = states[pending] << _SYMBOL_BITS | symbols[pending]
            # Sort the keys so consecutive binary searches follow similar paths, improving CPU cache locality.
            order = np.argsort(edge_keys)
            pending = pending[order]
            edge_indices = find(self._edges, edge_keys[order])
            has_edge = edge_indices < len(self._edges)
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            unmatched = pending[~has_edge]
            states[unmatched] = self._failure[states[unmatched]]
            pending = unmatched[states[unmatched] > 0]
        return next_states
