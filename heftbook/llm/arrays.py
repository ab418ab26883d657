"""Ragged arrays and 64-bit hashes in NumPy."""

import numpy as np

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group ID for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which every column is constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or the array's length if the value is not found."""
    indices = np.searchsorted(sorted_array, values)
    if len(sorted_array):
        indices[sorted_array.take(indices, mode="clip") != values] = len(sorted_array)
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = uint64_view[starts[range_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_ids] - offsets, mode="clip"
    )
    np.add.at(hashes, range_ids, mix64(mix64(blocks) + offsets.astype(np.uint64)))
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the window of `n` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, n):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)
