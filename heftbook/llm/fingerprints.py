"""Document fingerprints from content-defined chunks (normalized chunking: Xia et al., USENIX ATC 2016).

Chunk boundaries depend only on the preceding 16 bytes, so an insertion or deletion changes only
nearby chunks. The others stay the same even if their offsets shift.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from heftbook.llm.arrays import mix64
from heftbook.llm.batches import Columns, make_text_udf

_GEAR_BITS = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Each chunk is packed into one integer: its length in the low bits and its digest in the high bits.
_LENGTH_MASK = (1 << 12) - 1


@dataclass(frozen=True)
class Chunking:
    """Chunk sizes in bytes. A boundary is 4x less likely before `normal` and 4x more likely after it."""

    shortest: int = 16
    normal: int = 32
    longest: int = 256

    def __post_init__(self) -> None:
        if (
            not _GEAR_BITS
            <= self.shortest
            <= self.normal
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must be in order, and from {_GEAR_BITS} to {_LENGTH_MASK}"
            )


def fingerprint(text: Column | str, chunking: Chunking = Chunking()) -> Column:
    """Return the distinct chunks of the full text, encoded as a sorted array of integers.

    The result depends only on the text, so equal texts have equal fingerprints. Null and empty texts have no chunks.
    This is a column expression, so it does not affect a DataFrame's rows or other columns.
    """
    return make_text_udf(
        partial(_compute_fingerprints, chunking=chunking), "chunks array<long>"
    )(text)["chunks"]


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the byte-weighted fraction of the chunks in `inner` that also appear in `outer`, from 0 to 1.

    If `inner` is empty, the result is 1 when `outer` is also empty and 0 otherwise.
    """
    ratio = F.try_divide(_bytes_in(F.array_intersect(inner, outer)), _bytes_in(inner))
    return F.coalesce(ratio, (F.size(outer) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
    )


def _bytes_in(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _compute_fingerprints(texts: pa.Array, chunking: Chunking) -> Columns:
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    data = b"".join(encoded)
    hashes = _gear_hashes(data)
    base_threshold = (1 << _GEAR_BITS) // chunking.normal
    strict_mask = (hashes < base_threshold // 4).tobytes()
    loose_mask = (hashes < base_threshold * 4).tobytes()
    min_size = chunking.shortest
    normal_size = chunking.normal
    max_size = chunking.longest

    def iter_chunks(start: int, text_end: int) -> Iterator[int]:
        while start < text_end:
            # `find` returns -1 if there is no boundary, so adding 1 gives 0 and falls through to the next rule.
            end = (
                strict_mask.find(1, start + min_size - 1, start + normal_size - 1) + 1
                or loose_mask.find(1, start + normal_size - 1, start + max_size) + 1
                or start + max_size
            )
            chunk = data[start : min(end, text_end)]
            yield (xxhash.xxh3_64_intdigest(chunk) >> 1) & ~_LENGTH_MASK | len(chunk)
            start = end

    fingerprints, offset = [], 0
    for text in encoded:
        fingerprints.append(sorted(set(iter_chunks(offset, offset + len(text)))))
        offset += len(text)
    return {"chunks": fingerprints}


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash `2 * hash + gear[byte]` at each byte, doubling the window size on each pass."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
