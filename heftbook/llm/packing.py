"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006)."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.tokenizing import PIECES_SCHEMA, Encoder, tokenize_into_pieces


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts per gap (remaining capacity).

    This keeps many different gap sizes available, so most items find an exact fit. A new bin is
    opened only when an item does not fit in any open bin.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity, np.int64)
        self.n_bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        gap = self._best_gap(size)
        if gap is None:
            bin_id, gap = self.n_bins, self._capacity
            self.n_bins += 1
        else:
            bin_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > size:
            self._open[gap - size].append(bin_id)
            self._counts[gap - size] += 1
        return bin_id, self._capacity - gap

    def _best_gap(self, size: int) -> int | None:
        """Return the gap that minimizes the sum of squares, or None if none fits. Ties go to the tightest fit."""
        residuals = self._counts[size:].nonzero()[0]
        if not len(residuals):
            return None
        cost_delta = (
            1
            - 2 * self._counts[residuals + size]
            + (2 * self._counts[residuals] + 1) * (residuals > 0)
        )
        return int(residuals[cost_delta.argmin()]) + size


def pack_documents(
    docs_df: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    eos_id: int = 2,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset`, with no gaps between pieces.

    Pieces are hash-partitioned into shards of about `shard_bytes` of text. Each shard is packed
    independently, ordered by descending length and then by id. Every shard reflects the corpus's length
    distribution, so sharding wastes little space, and task retries are deterministic.

    No token is dropped or duplicated. Null or empty text yields only the EOS token. Every row is treated as a
    document, even if its id is null or duplicated, and other columns are ignored. Empty input yields no pieces.
    """
    total_bytes = (
        docs_df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 1
    )
    n_shards = ceil(total_bytes / shard_bytes)
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(n_shards)).cast("int")
    pieces_df = tokenize_into_pieces(docs_df, encoder, capacity, eos_id).withColumn(
        "shard", shard_id
    )
    sorted_df = pieces_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.desc("length"), "doc_id", "piece", "start", "ids"
    )
    return sorted_df.mapInArrow(
        partial(_pack_shard, capacity=capacity),
        f"{PIECES_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _pack_shard(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack one shard in a streaming pass, retaining only the ids of open sequences between batches."""
    packer = SumOfSquaresPacker(capacity)
    for batch in filter(len, batches):
        bin_ids, offsets = np.array(
            [packer.place(length) for length in batch["length"].to_pylist()]
        ).T
        sequence_ids = batch["shard"].to_numpy().astype(np.int64) << 32 | bin_ids
        packed_batch = batch.drop_columns("shard").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed_batch.append_column("offset", pa.array(offsets))
