"""Vectorized word tokenization for batches of texts, with words stored as UTF-8 byte ranges."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heftbook.llm.arrays import (
    hash_ranges,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

# Lookup tables that flag which bytes are word characters. Non-ASCII characters always count as word characters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))

SPAN_FIELDS = "start_word: long, end_word: long, start_char: long, end_char: long"


class Words:
    """The words in `texts`, indexed consecutively across the batch. A null text has no words."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_offsets = counts_to_offsets(pc.binary_length(lines).to_numpy())
        self.data = (
            lines.buffers()[2][: self.text_offsets[-1]].to_pybytes()
            if len(lines)
            else b""
        )

        in_word = np.frombuffer(b"\0" + self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` as strings, or all words by default."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each word span as a string, with its words joined by single spaces."""
        spans = pa.LargeListArray.from_arrays(
            counts_to_offsets(lengths), self.strings(concat_ranges(starts, lengths))
        )
        return pc.binary_join(spans, pa.scalar(" ", pa.large_string()))

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or `len(vocabulary)` for out-of-vocabulary words."""
        return (
            pc.index_in(self.strings(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            .astype(np.int64)
        )

    def window_starts(self, n: int) -> np.ndarray:
        """Return the start index of every `n`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))

    def locate(
        self, span_starts: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each span's start and end offsets within its own text, in words and in code points."""
        text_ids = self.text_of[span_starts]
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self.text_offsets[text_ids],
                self.starts[span_starts],
                self.ends[span_starts + lengths - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        start_word = span_starts - self.offsets[text_ids]
        return {
            "start_word": start_word,
            "end_word": start_word + lengths,
            "start_char": start - text_start,
            "end_char": end - text_start,
        }

    def spans(
        self,
        span_starts: np.ndarray,
        lengths: np.ndarray,
        **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        """Return a list of span structs per text, with `SPAN_FIELDS` and `fields`. `span_starts` must be sorted."""
        columns = {**self.locate(span_starts, lengths), **fields}
        records = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(
            np.searchsorted(span_starts, self.offsets), records
        )


def normalized_words(texts: pa.Array) -> Words:
    """Tokenize `texts`, dropping ASCII punctuation and lowercasing A-Z."""
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `strings` into the distinct values, in first-seen order, and each string's index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
