"""Exact substring deduplication: remove passages found in an earlier document, using sharded FM-indexes.

Querying every shard's index with every document would be quadratic, so text is partitioned by content:

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams, where n is half the window length.
   Identical windows have the same anchor. Adjacent windows usually share one, and together form a *passage*.
2. Anchors are counted across the corpus. A passage whose anchor occurs in no other document cannot match.
3. The remaining passages are partitioned by anchor. Each shard builds an FM-index of its passages, queries
   it with the same passages, and emits the intervals whose matching statistics reach the window length.
4. The intervals are shuffled back to their documents and removed from the text.

Hashes are used only for routing. Matching compares the words themselves and is exact.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heftbook.llm.arrays import (
    find,
    hash_ngrams,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from heftbook.llm.batches import (
    to_record_batch,
    pack_by_shard,
    apply_per_cogroup,
    apply_per_group,
    flatten_list_columns,
)
from heftbook.llm.fm_index import FMIndex
from heftbook.llm.words import NON_SPACE, SPAN_FIELDS, Words, distinct

_ANCHORS_SCHEMA = "shard long, anchor array<long>, n_docs array<int>, sender long"
_SHARED_ANCHORS_SCHEMA = "shard long, anchor array<long>, is_crowded array<boolean>"
_PASSAGES_SCHEMA = "shard long, passage array<string>, owner array<long>, first array<int>, sender long"
_INTERVALS_SCHEMA = "shard long, first array<int>, length array<int>"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed array<struct<{SPAN_FIELDS}>>"
)


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 13, shard_bytes: int = 3 << 20, crowd: int = 1_000
) -> DataFrame:
    """Remove from `text` any `window` consecutive words that also occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. All windows are matched against
    the original input. Whitespace following a removed span is also removed; the rest of the text is unchanged.
    Adds `n_words`, `n_removed` and `removed` (the removed spans of the input text).

    Null and empty texts have no words and are unchanged. Rows with the same id, including duplicate rows, are
    never deduplicated against each other, and null ids sort last. Texts are searched in full, whatever their
    length, and empty input yields empty output. Other columns are preserved unless an added column has the
    same name. They are serialized through Arrow, so Spark rejects unsupported types such as year-month intervals.

    `shard_bytes` is the average text size per shard. `crowd` is the hot-key threshold: if an anchor occurs in
    more documents than this, its windows are spread across all shards. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    total_bytes = (
        docs_df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    n_shards = max(
        ceil(total_bytes / shard_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    sharded_df = docs_df.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).alias("home"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "doc_id"
        ),
        "text",
        F.struct("*").dropFields("text").alias("others"),
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    output_schema = StructType([*result_schema, sharded_df.schema["others"]])
    steps = _DedupSteps(window, n_shards, crowd, to_arrow_schema(output_schema))

    # The documents are shuffled once, and all three steps that read them reuse that shuffle.
    home_shards = sharded_df.groupBy("home")
    anchor_counts = apply_per_group(
        home_shards, steps.count_anchors, _ANCHORS_SCHEMA
    ).groupBy("shard")
    shared_anchors = apply_per_group(
        anchor_counts, steps.shared_anchors, _SHARED_ANCHORS_SCHEMA
    ).groupBy("shard")
    passages = apply_per_cogroup(
        home_shards, shared_anchors, steps.route_passages, _PASSAGES_SCHEMA
    ).groupBy("shard")
    intervals = apply_per_group(passages, steps.search, _INTERVALS_SCHEMA).groupBy(
        "shard"
    )
    deduped_df = apply_per_cogroup(home_shards, intervals, steps.cut, output_schema)
    # Let Spark resolve which columns the results replace, since name resolution may be case-insensitive.
    columns = docs_df.withColumns(
        dict.fromkeys(result_schema.names, F.lit(None))
    ).columns
    return deduped_df.select(
        *[
            c if c in result_schema.names else F.col("others")[c].alias(c)
            for c in columns
        ]
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Per-shard logic for each deduplication step.

    A document's *home shard* is the one it is hash-partitioned to. Words are addressed by their index in that shard.
    """

    window: int
    n_shards: int
    crowd: int
    output: pa.Schema

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Compute the document frequency of each distinct anchor within a home shard."""
        _, words = _sort_and_tokenize(docs)
        starts, _, anchors = self._passages(words)
        order = np.argsort(anchors, kind="stable")
        doc_anchors = anchors[
            order[find_runs(anchors[order], words.text_of[starts[order]])[0]]
        ]
        run_starts, n_docs = find_runs(doc_anchors)
        anchors = doc_anchors[run_starts]
        return _with_sender(
            docs,
            pack_by_shard(
                anchors % self.n_shards, anchor=anchors, n_docs=n_docs.astype(np.int32)
            ),
        )

    def shared_anchors(self, counts: pa.Table) -> pa.Table:
        """Route anchors that occur in multiple documents back to their home shards, flagging hot keys."""
        anchors, n_docs = flatten_list_columns(counts, "anchor", "n_docs")
        anchor_ids = np.unique(anchors, return_inverse=True)[1]
        doc_freq = np.bincount(anchor_ids, n_docs)[anchor_ids]
        is_shared = doc_freq > 1
        return pack_by_shard(
            _expand_senders(counts, "anchor")[is_shared],
            anchor=anchors[is_shared],
            is_crowded=doc_freq[is_shared] > self.crowd,
        )

    def route_passages(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Route each candidate passage so that it is co-located with the earliest occurrence of its windows."""
        docs, words = _sort_and_tokenize(docs)
        starts, n_windows, shard_keys = self._searched_passages(words, shared_anchors)
        passages, passage_ids = distinct(
            words.phrases(starts, n_windows + self.window - 1)
        )
        doc_ids = docs["doc_id"].to_numpy()[words.text_of[starts]]

        # Only a shard's earliest copy of a passage is routed by key. Later copies are searched in the home
        # shard alongside that copy, so a very common passage does not cause partition skew.
        is_earliest = (
            doc_ids == _min_per_group(doc_ids, passage_ids, len(passages))[passage_ids]
        )
        remote = np.flatnonzero(is_earliest)
        local = np.flatnonzero(np.isin(passage_ids, passage_ids[~is_earliest]))
        routed = np.concatenate(
            [remote, local[np.argsort(passage_ids[local], kind="stable")]]
        )
        shard_ids = np.concatenate(
            [
                shard_keys[remote] % self.n_shards,
                np.full(len(local), docs["home"][0].as_py()),
            ]
        )
        texts = passages.take(passage_ids[routed]).cast(pa.string())
        starts = starts[routed].astype(np.int32)
        return _with_sender(
            docs,
            pack_by_shard(
                shard_ids, passage=texts, owner=doc_ids[routed], first=starts
            ),
        )

    def search(self, candidates: pa.Table) -> pa.Table:
        """Index a shard's passages and return the intervals that also occur in a document with a smaller `doc_id`."""
        doc_ids, starts = flatten_list_columns(candidates, "owner", "first")
        passages, passage_ids = distinct(
            pc.list_flatten(candidates["passage"]).combine_chunks()
        )
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
        min_ranks = _min_per_group(doc_ranks, passage_ids, len(passages))
        words = Words(passages, NON_SPACE)
        symbols = distinct(words.strings())[1]
        index = FMIndex(symbols, words.counts, min_ranks)

        # All later documents containing a passage get the same result, so it is queried at most twice.
        query_keys, query_ids = np.unique(
            2 * passage_ids + (doc_ranks > min_ranks[passage_ids]), return_inverse=True
        )
        query_passage_ids, is_later = np.divmod(query_keys, 2)
        lengths = words.counts[query_passage_ids]
        query_symbols = symbols[
            concat_ranges(words.offsets[query_passage_ids], lengths)
        ]
        match_lengths = index.matching_statistics(
            query_symbols, lengths, min_ranks[query_passage_ids] + is_later, self.window
        )

        # Skip any match that is a suffix of the match starting one word earlier.
        match_starts = np.flatnonzero(
            (match_lengths > 0) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        offsets = counts_to_offsets(lengths)
        bounds = np.searchsorted(match_starts, offsets)
        counts = np.diff(bounds)[query_ids]
        candidate_idx = counts_to_group_ids(counts)
        positions = match_starts[concat_ranges(bounds[query_ids], counts)]
        return pack_by_shard(
            _expand_senders(candidates, "first")[candidate_idx],
            first=(
                starts[candidate_idx] + positions - offsets[query_ids[candidate_idx]]
            ).astype(np.int32),
            length=match_lengths[positions].astype(np.int32),
        )

    def cut(self, docs: pa.Table, intervals: pa.Table) -> pa.Table:
        """Remove the words covered by `intervals` from a home shard's documents."""
        docs, words = _sort_and_tokenize(docs)
        is_removed = np.zeros(len(words), bool)
        is_removed[
            concat_ranges(*flatten_list_columns(intervals, "first", "length"))
        ] = True
        starts, lengths = find_runs(is_removed, words.text_of)
        starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
        columns = {
            "text": pc.if_else(
                docs["text"].combine_chunks().is_valid(),
                _remove_word_spans(words, starts, lengths),
                None,
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(words.text_of[is_removed], minlength=len(docs)),
            "removed": words.spans(starts, lengths),
            # Passthrough columns are cast too: timestamps arrive in the session time zone, but Spark expects UTC back.
            "others": docs["others"].combine_chunks(),
        }
        return pa.table(to_record_batch(columns, self.output))

    def _passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, window count and anchor of each passage."""
        ngram_size = max(self.window // 2, 1)
        ngrams_per_window = self.window - ngram_size + 1
        ngram_hashes = hash_ngrams(words.hashes, ngram_size).view(np.int64)
        minimizers = ngram_hashes.copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(
                minimizers[:-shift], ngram_hashes[shift:], out=minimizers[:-shift]
            )
        window_starts = words.window_starts(self.window)
        run_starts, run_lengths = find_runs(
            minimizers[window_starts], words.text_of[window_starts]
        )

        # Periodic text can keep the same anchor indefinitely, so split runs at the normal maximum passage length.
        n_chunks = -(-run_lengths // ngrams_per_window)
        run_ids = counts_to_group_ids(n_chunks)
        chunk_offsets = ngrams_per_window * concat_ranges(0, n_chunks)
        starts = window_starts[run_starts[run_ids] + chunk_offsets]
        return (
            starts,
            np.minimum(run_lengths[run_ids] - chunk_offsets, ngrams_per_window),
            minimizers[starts],
        )

    def _searched_passages(
        self, words: Words, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter `_passages` to shared anchors, splitting those of hot anchors into windows keyed by their own hash."""
        starts, n_windows, anchors = self._passages(words)
        shared_keys, is_hot = flatten_list_columns(
            shared_anchors, "anchor", "is_crowded"
        )
        regular_mask, hot_mask = (
            find(np.sort(shared_keys[mask]), anchors) < mask.sum()
            for mask in (~is_hot, is_hot)
        )
        hot_starts = concat_ranges(starts[hot_mask], n_windows[hot_mask])
        return (
            np.concatenate([starts[regular_mask], hot_starts]),
            np.concatenate([n_windows[regular_mask], np.ones_like(hot_starts)]),
            np.concatenate(
                [
                    anchors[regular_mask],
                    hash_ngrams(words.hashes, self.window).view(np.int64)[hot_starts],
                ]
            ),
        )


def _sort_and_tokenize(docs: pa.Table) -> tuple[pa.Table, Words]:
    """Sort and tokenize a home shard, so that word indices are deterministic regardless of input row order."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return docs, Words(docs["text"].combine_chunks(), NON_SPACE)


def _with_sender(docs: pa.Table, packed: pa.Table) -> pa.Table:
    return packed.append_column("sender", pa.repeat(docs["home"][0], len(packed)))


def _expand_senders(packed: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        packed["sender"].to_numpy(), pc.list_value_length(packed[column]).to_numpy()
    )


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _remove_word_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_idx = words.text_of[starts]
    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_sizes = (
        np.minimum(
            np.append(words.starts, len(words.data))[starts + lengths],
            text_ends[text_idx],
        )
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_sizes)] = keep_mask[text_ends] = False
    output_sizes = text_ends - words.text_offsets[:-1]
    np.subtract.at(output_sizes, text_idx, byte_sizes)
    output_data = pa.py_buffer(np.frombuffer(words.data, np.uint8)[keep_mask])
    return pa.LargeStringArray.from_buffers(
        len(text_ends), pa.py_buffer(counts_to_offsets(output_sizes)), output_data
    )
