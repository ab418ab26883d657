"""Detect licence notices with an exact set-containment join between text blocks and templates.

Tokens are word bigrams, ordered by ascending frequency over the whole corpus. Candidates are pruned with
prefix, length and positional filters (Xiao et al., WWW 2008), none of which can drop a true match.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.arrays import (
    find,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from heftbook.llm.batches import Columns, annotate, iter_slices
from heftbook.llm.license_templates import PHRASES, TEMPLATES
from heftbook.llm.words import SPAN_FIELDS, Words, distinct, normalized_words

LabelledTexts = Sequence[tuple[str, str]]

_SCAN_SCHEMA = (
    f"n_words long, phrases array<struct<{SPAN_FIELDS}, label: string>>, "
    f"notices array<struct<{SPAN_FIELDS}, label: string, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licence notices and phrases in each `text`. `templates` and `phrases` are (label, text) pairs.

    Each text is split into blocks with 50% overlap and twice as many words as the longest template, so every
    notice fits entirely within some block. ASCII case and punctuation are ignored. Adds:

    * `notices`: every block that contains at least `threshold` of a template's tokens, with its `containment`;
    * `phrases`: every occurrence of a phrase as consecutive words;
    * `labels`: the sorted, distinct labels of the notices and phrases;
    * `n_words`: the word count;
    * `score`: 1 if a phrase matches, otherwise the highest notice containment, or 0 if there is none.

    Null and empty texts have no words. Tied templates are all reported. Each row is scanned in full,
    and its result does not depend on other rows. Only token counts are shuffled.
    Existing columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    patterns = _LicensePatterns(templates, phrases)
    token_counts = docs.select("text").mapInArrow(
        patterns.count_tokens, "token long, n long"
    )
    frequencies = np.zeros(len(patterns.tokens), np.int64)
    for token, n in token_counts.groupBy("token").sum("n").collect():
        frequencies[token] = n

    scanned = annotate(
        docs, _TemplateJoin(patterns, frequencies, threshold).scan, _SCAN_SCHEMA, "text"
    )
    labels = F.concat(F.col("phrases")["label"], F.col("notices")["label"])
    max_containment = F.coalesce(
        F.array_max(F.col("notices")["containment"]), F.lit(0.0)
    )
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment)
    return scanned.withColumns(
        {"labels": F.sort_array(F.array_distinct(labels)), "score": score}
    )


class _LicensePatterns:
    """Tokenized templates and phrases, with integer ids for their words and for the template tokens."""

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts):
        self.template_labels = pa.array([label for label, _ in templates], pa.string())
        self.phrase_labels = pa.array([label for label, _ in phrases], pa.string())
        self.templates = normalized_words(
            pa.array([text for _, text in templates], pa.string())
        )
        self.phrases = normalized_words(
            pa.array([text for _, text in phrases], pa.string())
        )
        if (
            not templates
            or (self.templates.counts < 2).any()
            or (self.phrases.counts < 1).any()
        ):
            raise ValueError(
                "there must be templates, each of at least two words, and a phrase needs one word"
            )
        self.vocabulary = distinct(
            pa.concat_arrays([self.templates.strings(), self.phrases.strings()])
        )[0]
        self.tokens = np.unique(
            self._word_pairs(
                self.templates, self.templates.numbered_by(self.vocabulary)
            )[1]
        )

    def tokens_in(
        self, words: Words, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of template tokens in `words`. Other tokens cannot affect containment."""
        positions, bigrams = self._word_pairs(words, word_ids)
        tokens = find(self.tokens, bigrams)
        is_known = tokens < len(self.tokens)
        return positions[is_known], tokens[is_known]

    def count_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.tokens), np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = normalized_words(batch["text"][row_slice])
                np.add.at(
                    counts,
                    self.tokens_in(words, words.numbered_by(self.vocabulary))[1],
                    1,
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def find_phrases(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        phrase_word_ids = self.phrases.numbered_by(self.vocabulary)
        matches = []
        for phrase_id, (offset, length) in enumerate(
            zip(self.phrases.offsets, self.phrases.counts)
        ):
            starts = np.flatnonzero(word_ids == phrase_word_ids[offset])
            starts = starts[starts + length <= words.offsets[words.text_of[starts] + 1]]
            for i in range(1, length):
                starts = starts[word_ids[starts + i] == phrase_word_ids[offset + i]]
            matches += [(start, phrase_id) for start in starts.tolist()]
        starts, phrase_ids = np.array(sorted(matches), np.int64).reshape(-1, 2).T
        return words.spans(
            starts,
            self.phrases.counts[phrase_ids],
            label=self.phrase_labels.take(phrase_ids),
        )

    def _word_pairs(
        self, words: Words, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_known = word_ids < len(self.vocabulary)
        positions = np.flatnonzero(is_known[:-1] & is_known[1:])
        positions = positions[words.text_of[positions] == words.text_of[positions + 1]]
        return (
            positions,
            word_ids[positions] * len(self.vocabulary) + word_ids[positions + 1],
        )


class _TokenSets:
    """Sets of token ranks, stored as one flat array sorted by set id and then by rank."""

    def __init__(self, set_ids: np.ndarray, ranks: np.ndarray):
        self._entries = np.unique(set_ids << 32 | ranks)
        self.owner, self.rank = self._entries >> 32, self._entries & 0xFFFFFFFF
        sizes = find_runs(self.owner)[1]
        self.size = np.repeat(sizes, sizes)
        # Number of entries from each entry to the end of its set, inclusive.
        self.remaining = self.size - concat_ranges(0, sizes)

    def have(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return find(self._entries, set_ids << 32 | ranks) < len(self._entries)


class _TemplateJoin:
    """An inverted index of template prefixes, probed with the blocks from each slice of texts."""

    def __init__(
        self, patterns: _LicensePatterns, frequencies: np.ndarray, threshold: float
    ):
        self._wording = patterns
        self._rank = np.argsort(np.argsort(frequencies, kind="stable"))
        words = patterns.templates
        self._stride = int(words.counts.max())
        positions, tokens = patterns.tokens_in(
            words, words.numbered_by(patterns.vocabulary)
        )
        self._templates = _TokenSets(words.text_of[positions], self._rank[tokens])
        self._firsts, self._sizes = find_runs(self._templates.owner)
        self._needed = np.array(
            [max(ceil(round(threshold * size, 9)), 1) for size in self._sizes.tolist()]
        )
        # Prefix filter: a block with none of a template's rarest tokens cannot reach the required overlap.
        prefixes = np.flatnonzero(
            self._templates.remaining >= self._needed[self._templates.owner]
        )
        self._index = prefixes[
            np.argsort(self._templates.rank[prefixes], kind="stable")
        ]

    def scan(self, texts: pa.Array) -> Columns:
        words = normalized_words(texts)
        word_ids = words.numbered_by(self._wording.vocabulary)
        blocks = self._blocks(words, word_ids)
        starts, template_ids = self._candidates(blocks)
        overlaps = self._overlaps(blocks, starts, template_ids)
        is_match = overlaps >= self._needed[template_ids]
        starts = starts[is_match]
        template_ids = template_ids[is_match]
        overlaps = overlaps[is_match]
        notices = words.spans(
            starts,
            np.minimum(
                2 * self._stride, words.offsets[words.text_of[starts] + 1] - starts
            ),
            label=self._wording.template_labels.take(template_ids),
            containment=overlaps / self._sizes[template_ids],
        )
        return {
            "n_words": words.counts,
            "phrases": self._wording.find_phrases(words, word_ids),
            "notices": notices,
        }

    def _blocks(self, words: Words, word_ids: np.ndarray) -> _TokenSets:
        """Build the token set of each block, keyed by the position of its first word."""
        positions, tokens = self._wording.tokens_in(words, word_ids)
        text_starts = words.offsets[words.text_of[positions]]
        block_starts = positions - (positions - text_starts) % self._stride
        in_prev_block = (block_starts > text_starts) & (
            positions + 1 < block_starts + self._stride
        )
        starts = np.concatenate(
            [block_starts, block_starts[in_prev_block] - self._stride]
        )
        return _TokenSets(
            starts, self._rank[np.concatenate([tokens, tokens[in_prev_block]])]
        )

    def _candidates(self, blocks: _TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (block, template) pairs that pass the prefix, length and positional filters."""
        indexed_ranks = self._templates.rank[self._index]
        lo, hi = (
            np.searchsorted(indexed_ranks, blocks.rank, side)
            for side in ("left", "right")
        )
        probe = counts_to_group_ids(hi - lo)
        posting = self._index[concat_ranges(lo, hi - lo)]
        min_overlap = self._needed[self._templates.owner[posting]]
        passes_length = blocks.size[probe] >= min_overlap
        # Positional filter: in a true match, both sets have enough tokens remaining at their rarest shared token.
        passes_position = (
            np.minimum(blocks.remaining[probe], self._templates.remaining[posting])
            >= min_overlap
        )
        pairs = np.stack([blocks.owner[probe], self._templates.owner[posting]])
        starts, template_ids = np.unique(
            pairs[:, passes_length & passes_position], axis=1
        )
        return starts, template_ids

    def _overlaps(
        self, blocks: _TokenSets, starts: np.ndarray, template_ids: np.ndarray
    ) -> np.ndarray:
        sizes = self._sizes[template_ids]
        hits = blocks.have(
            np.repeat(starts, sizes),
            self._templates.rank[concat_ranges(self._firsts[template_ids], sizes)],
        )
        return np.diff(counts_to_offsets(hits)[counts_to_offsets(sizes)])
