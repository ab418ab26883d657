"""Detect benchmark questions and answers in training documents using an Aho-Corasick automaton."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.llm.aho_corasick import Automaton
from heftbook.llm.arrays import counts_to_group_ids, concat_ranges
from heftbook.llm.batches import Columns, annotate
from heftbook.llm.columns import temp_column_name
from heftbook.llm.words import SPAN_FIELDS, Words, distinct, normalized_words
from heftbook.operators.joins import splittable_join
from heftbook.session import materialize

_SCAN_SCHEMA = f"n_words long, hits array<struct<{SPAN_FIELDS}, item_id: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    item_text_cols: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Find spans of each document's `text` that match `window` consecutive words of a benchmark item.

    `benchmark` has an `item_id` and the columns in `item_text_cols`, such as a question and an answer. Item
    texts shorter than the window must match in full. ASCII case and punctuation are ignored. Adds:

    * `hits`: the spans of the original text matched by each item, in order;
    * `item_ids`: the IDs of the matched items, sorted as strings;
    * `n_words`, `n_hit` (the number of words covered by any hit) and `contaminated`.

    Null and empty texts have no words, and an empty benchmark matches nothing. Items that share a window all
    match, and those that share an ID count as one. Items with a null ID match but are omitted from `item_ids`.
    Documents are scanned independently and in full, so duplicates get identical results.
    Other columns are preserved unless overwritten by an output column. Empty input yields empty output.

    A single automaton needs one pass and no shuffle, but uses tens of times the memory of its input text. A
    benchmark larger than `automaton_bytes` is hash-partitioned into shards of about that size, with one pass each.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*item_text_cols)).alias("text"),
    )
    items = items.filter(F.col("text") != "")
    n_shards = ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / automaton_bytes
    )

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        return annotate(
            df, _Scanner(shard_items.toArrow(), window).scan, _SCAN_SCHEMA, "text"
        )

    scanned_docs = scan_shard(docs, 0)
    if n_shards > 1:
        scanned_docs = _append_scan_hits(
            scanned_docs,
            (scan_shard(docs.select("text"), shard) for shard in range(1, n_shards)),
        )
    return scanned_docs.withColumns(
        {
            "n_hit": _count_covered_words(F.col("hits")),
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(F.col("hits")["item_id"]))
            ),
            "contaminated": F.size("hits") > 0,
        }
    )


def _append_scan_hits(scanned_docs: DataFrame, scans: Iterable[DataFrame]) -> DataFrame:
    """Append hits from additional scans. Scans run sequentially so each task holds one automaton at a time."""
    join_key = temp_column_name()
    extra_hits_col = temp_column_name()
    digest = F.sha2("text", 256).alias(join_key)
    scan_hits = [
        materialize(scan.filter(F.size("hits") > 0).select(digest, "hits").distinct())
        for scan in scans
    ]
    extra_hits = reduce(lambda acc, df: acc.union(df), scan_hits)
    hits_by_text = extra_hits.groupBy(join_key).agg(
        F.flatten(F.collect_list("hits")).alias(extra_hits_col)
    )
    keyed_docs = scanned_docs.select(digest, F.struct("*").alias("row"))
    joined = splittable_join(keyed_docs, hits_by_text, [join_key], "left").select(
        "row.*", extra_hits_col
    )
    return joined.withColumn(
        "hits", F.sort_array(F.coalesce(F.concat("hits", extra_hits_col), "hits"))
    ).drop(extra_hits_col)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start offset."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end_word"])
        n_new_words = end - F.greatest(acc["end"], span["start_word"])
        return F.struct((acc["n"] + n_new_words).alias("n"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), add_span)[
        "n"
    ]


class _Scanner:
    """Scans texts for word windows from benchmark items. Each task lazily builds its own automaton."""

    def __init__(self, items: pa.Table, window: int):
        self._items = items
        self._window = window

    def scan(self, texts: pa.Array) -> Columns:
        words = normalized_words(texts)
        return {"n_words": words.counts, "hits": self._windows.hits_in(words)}

    @cached_property
    def _windows(self) -> "_Windows":
        return _Windows(self._items, self._window)


class _Windows:
    """A word-level automaton over the items' sliding windows, with an inverted index from window to items."""

    def __init__(self, items: pa.Table, window: int):
        words = normalized_words(items["text"].combine_chunks())
        self._vocabulary, symbols = distinct(words.strings())
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], n_windows)
        text_ids = counts_to_group_ids(n_windows)
        # Reserve one extra symbol for out-of-vocabulary words.
        self._automaton = Automaton(
            symbols, window_starts, lengths[text_ids], len(self._vocabulary) + 1
        )

        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary
        state_item_pairs = np.unique(
            self._automaton.finals << 32 | encoded_ids.indices.to_numpy()[text_ids]
        )
        self._finals, self._items = np.divmod(state_item_pairs, 1 << 32)

    def hits_in(self, words: Words) -> pa.Array:
        """Return the matched spans in each text, merging overlapping windows from the same item."""
        starts, ends, final_states = self._automaton.matches(
            words.numbered_by(self._vocabulary)
        )
        in_same_text = words.text_of[starts] == words.text_of[ends - 1]
        # Repetitive text can match at every word, so merge each window's matches before fanning out to its items.
        starts, ends, final_states = _merge_intervals(
            starts[in_same_text], ends[in_same_text], final_states[in_same_text]
        )
        lo, hi = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        match_ids = counts_to_group_ids(hi - lo)
        starts, ends, items = _merge_intervals(
            starts[match_ids], ends[match_ids], self._items[concat_ranges(lo, hi - lo)]
        )
        order = np.lexsort([items, ends, starts])
        return words.spans(
            starts[order],
            (ends - starts)[order],
            item_id=self._item_ids.take(items[order]),
        )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping intervals within each group and return the resulting starts, ends and groups."""
    order = np.lexsort([starts, groups])
    starts = starts[order]
    ends = ends[order]
    groups = groups[order]
    prev_max_ends = np.maximum.accumulate(np.append(0, groups << 32 | ends))[:-1]
    first_indices = np.flatnonzero((groups << 32 | starts) >= prev_max_ends)
    return (
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        groups[first_indices],
    )
