"""Word-level language identification with a conditional random field (CRF), which detects code-switching."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.arrays import (
    find,
    hash_ranges,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from heftbook.llm.batches import SLICE_BYTES, Columns, annotate
from heftbook.llm.crf import ChainCrf, Chains
from heftbook.llm.sampling import training_sample
from heftbook.llm.words import ALPHABETIC, SPAN_FIELDS, Words, distinct

UNDETERMINED = "und"
AFFIX_BYTES = (1, 2, 3, 5)
NGRAM_BYTES = (2, 4)

_N_FEATURES = 1 << 17
_BATCH_WORDS = 10_000
_MEAN_RUN_WORDS = 40


@dataclass(frozen=True)
class _Lexicon:
    """A lookup from sorted word hashes to their dominant language. `languages` ends with a code for unknown words."""

    words: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_labels: int) -> Self:
        words, word_ids, totals = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        pair_keys, counts = np.unique(word_ids * n_labels + labels, return_counts=True)
        pair_words, pair_labels = np.divmod(pair_keys, n_labels)
        is_dominant = (counts >= 5) & (counts >= 0.8 * totals[pair_words])
        return cls(
            words[pair_words[is_dominant]],
            np.append(pair_labels[is_dominant], n_labels).astype(np.uint64),
        )

    def chains(
        self, vocab: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> Chains:
        """Build CRF chains with hashed features for the words `vocab[word_ids]`, split into texts by `lengths`."""
        words = Words(vocab, ALPHABETIC)
        sizes = words.ends - words.starts
        vocab_ids = np.arange(len(words))
        groups = [
            (vocab_ids, words.hashes),
            (vocab_ids, self.languages[find(self.words, words.hashes)]),
        ]
        for n in AFFIX_BYTES:
            size = np.minimum(sizes, n)
            groups += [
                (vocab_ids, hash_ranges(words.data, start, size))
                for start in (words.starts, words.ends - size)
            ]
        for n in NGRAM_BYTES:
            counts = np.maximum(sizes - n + 1, 0)
            starts = concat_ranges(words.starts, counts)
            groups.append(
                (
                    counts_to_group_ids(counts),
                    hash_ranges(words.data, starts, np.full(len(starts), n)),
                )
            )
        features = np.concatenate(
            [
                (hashes + salt) & (_N_FEATURES - 1)
                for salt, (_, hashes) in enumerate(groups)
            ]
        )
        return Chains(
            lengths,
            word_ids,
            np.concatenate([ids for ids, _ in groups]),
            features.view(np.int64),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF over the affixes, byte n-grams and lexicon entries of words, with one label per language."""

    languages: list[str]
    lexicon: _Lexicon
    crf: ChainCrf

    @classmethod
    def fit(
        cls, docs: DataFrame, max_docs: int = 2_000, excerpt_chars: int = 1_200
    ) -> Self:
        """Fit on `text` and `lang`, using one excerpt from each of up to `max_docs` rows, balanced by language.

        Labels are per document, but the model needs one per word. Runs of words from the excerpts are
        therefore shuffled into synthetic code-switched text, where each word keeps its document's language.

        Rows with a null language or no letters are skipped. If no rows remain, the model always predicts `und`.
        """
        max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
        start = (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int")
        labelled = docs.filter(F.col("text").rlike(r"\pL")).select(
            "text", F.col("lang").alias("label")
        )
        excerpts = labelled.withColumn(
            "text", F.substring("text", start, excerpt_chars)
        )
        sample = training_sample(excerpts, max_docs, balanced=True).toArrow()

        languages = sorted(set(sample["label"].to_pylist())) or [UNDETERMINED]
        words, positions, vocab, word_ids = _extract_alphabetic_words(
            sample["text"].combine_chunks()
        )
        labels = (
            pc.index_in(sample["label"], pa.array(languages))
            .to_numpy()
            .astype(np.int64)[words.text_of[positions]]
        )
        lexicon = _Lexicon.of(
            Words(vocab, ALPHABETIC).hashes[word_ids], labels, len(languages)
        )

        batches = []
        shuffled = _shuffled_runs(len(word_ids))
        for batch_start in range(0, len(word_ids), _BATCH_WORDS):
            batch = shuffled[batch_start : batch_start + _BATCH_WORDS]
            unique_ids, local_ids = np.unique(word_ids[batch], return_inverse=True)
            batches.append(
                (
                    lexicon.chains(
                        vocab.take(unique_ids), local_ids, np.array([len(batch)])
                    ),
                    labels[batch],
                )
            )
        steps = max(2 * len(batches), 40) if batches else 0
        return cls(
            languages,
            lexicon,
            ChainCrf.fit(batches, len(languages), _N_FEATURES, steps),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Label each word with its language by running forward-backward over the full, untruncated `text`.

        Adds `lang_spans` (runs of words with the same most likely `lang`), `lang_pred` (the language with the
        highest expected word count) and `score` (its expected fraction of the words). Ties are broken alphabetically.

        Null texts and texts without letters get `und` with score 0. Rows are labelled independently,
        so duplicate rows get identical results and no shuffle is needed.
        Existing columns are preserved unless an output column has the same name. Empty input gives empty output.
        """
        schema = f"lang_pred string, score double, lang_spans array<struct<{SPAN_FIELDS}, lang: string>>"
        # Memory per word grows with the number of languages, so shrink the slices to compensate.
        slice_bytes = SLICE_BYTES // (1 + len(self.languages) // 10)
        return annotate(docs, self._label, schema, "text", slice_bytes=slice_bytes)

    def _label(self, texts: pa.Array) -> Columns:
        words, positions, vocab, word_ids = _extract_alphabetic_words(texts)
        text_ids = words.text_of[positions]
        lengths = np.bincount(text_ids, minlength=len(texts))
        marginals = self.crf.marginals(self.lexicon.chains(vocab, word_ids, lengths))
        scores = np.array(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(lengths, 1)

        names = np.array([*self.languages, UNDETERMINED], object)
        predicted = names[np.where(lengths > 0, scores.argmax(axis=0), -1)]
        word_labels = marginals.argmax(axis=1)
        starts, counts = find_runs(text_ids, word_labels)
        first = positions[starts]
        last = positions[starts + counts - 1]
        return {
            "lang_pred": predicted,
            "score": np.where(
                predicted == UNDETERMINED, 0, scores.max(axis=0).round(9)
            ),
            "lang_spans": words.spans(
                first,
                last + 1 - first,
                lang=pa.array(names[word_labels[starts]], pa.string()),
            ),
        }


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, pa.Array, np.ndarray]:
    """Tokenize `texts` and select the words that contain a letter.

    Returns all words, the selected positions, the lowercased vocabulary, and the word id at each selected position.
    """
    words = Words(texts, ALPHABETIC)
    vocab, word_ids = distinct(words.strings())
    has_letter = pc.utf8_is_alpha(vocab).to_numpy(zero_copy_only=False)
    non_alpha = np.flatnonzero(~has_letter)
    has_letter[non_alpha] = pc.match_substring_regex(
        vocab.take(non_alpha), r"\pL"
    ).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(has_letter[word_ids])
    return words, positions, pc.utf8_lower(vocab), word_ids[positions]


def _shuffled_runs(n_words: int) -> np.ndarray:
    """Split `range(n_words)` into runs of random length and shuffle the runs, using a fixed seed."""
    rng = np.random.default_rng(0)
    starts, counts = find_runs(
        counts_to_offsets(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)[1:]
    )
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], counts[order])
