"""Dense features for toxicity classification, and the learned lexicon used to compute some of them."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.arrays import find, hash_ranges, find_runs
from heftbook.llm.batches import Columns, annotate
from heftbook.llm.words import NON_SPACE, Words, distinct

FEATURES = (
    "weak_lexicon_density",
    "firm_lexicon_density",
    "strong_lexicon_density",
    "distinct_lexicon_words",
    "total_evidence",
    "greatest_evidence",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)
# Minimum evidence (log-likelihood ratio) for a term to be in the weak, firm and strong lexicon tiers.
EVIDENCE_TIERS = (5.0, 9.0, 16.0)
STEM_BYTES = (5, 6, 7)
N_FOLDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
# Maps leetspeak characters in obfuscated words back to the letters they replace.
_LEETSPEAK_TRANSLATION = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = r"[a-z][013457@$!*]+[a-z]"
_PUNCTUATION = string.punctuation.replace("$", "") + "¡¿«»„“”‘’…"


@dataclass(frozen=True)
class Lexicon:
    """Terms (words and word stems) that occur mostly in toxic texts.

    `terms` holds the sorted term hashes. `evidence[term, fold]` is fitted with that fold held out.
    The last column is fitted on all folds, and the last row is for out-of-vocabulary terms. Out-of-fold
    evidence prevents target leakage, which would make the tree model rely too heavily on the lexicon.
    """

    terms: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, toxic_rate: float, max_terms: int) -> Self:
        """Fit up to `max_terms` terms on `text`, `label` and `fold`. `toxic_rate` is the positive label rate."""
        terms_df = annotate(
            train_df, _distinct_terms, "terms array<long>", "text"
        ).select(F.explode("terms").alias("term"), "label", "fold")
        cells = [
            (F.col("label") == label) & (F.col("fold") == fold)
            for label in (0, 1)
            for fold in range(N_FOLDS)
        ]
        counts_df = terms_df.groupBy("term").agg(
            F.array(*map(F.count_if, cells)).alias("counts"),
            F.sum("label").alias("toxic"),
            F.count("*").alias("n"),
        )
        # A term's toxic rate must be at least halfway from the base rate to 1. This looser prefilter serves all folds.
        candidates_df = counts_df.filter(
            (F.col("toxic") >= 2)
            & (F.col("toxic") >= F.col("n") * (1 + 3 * toxic_rate) / 4)
        )
        top_terms = (
            candidates_df.orderBy(F.desc("toxic"), "term").limit(max_terms).toArrow()
        )

        terms = top_terms["term"].to_numpy().view(np.uint64)
        counts = (
            pc.list_flatten(top_terms["counts"])
            .to_numpy()
            .reshape(-1, 2, N_FOLDS)[np.argsort(terms)]
        )
        counts = np.pad(counts, [(0, 1), (0, 0), (0, 1)])
        n_clean, n_toxic = (counts.sum(axis=2, keepdims=True) - counts).transpose(
            1, 0, 2
        )
        n_total = np.maximum(n_clean + n_toxic, 1)
        evidence = sum(
            observed * np.log(np.maximum(observed, 1) / (n_total * prior))
            for observed, prior in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
        )
        evidence *= n_toxic >= n_total * (1 + toxic_rate) / 2
        in_lexicon = evidence[:-1].max(axis=1) >= EVIDENCE_TIERS[0]
        return cls(
            np.sort(terms)[in_lexicon],
            evidence[np.append(in_lexicon, True)].astype(np.float32),
        )

    def features(self, texts: pa.Array, folds: pa.Array | None = None) -> Columns:
        """Compute the `FEATURES` of each text. Pass `folds` for training examples to use out-of-fold evidence."""
        tokens = _Tokens(texts)
        words, n_texts = tokens.words, len(texts)

        def token_rate(vocab_mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                words.text_of[vocab_mask[tokens.kind_of]], minlength=n_texts
            ) / np.maximum(words.counts, 1)

        term_indices = find(self.terms, tokens.terms.ravel()).reshape(
            tokens.terms.shape
        )
        hits = np.flatnonzero(
            (term_indices < len(self.terms)).any(axis=0)[tokens.kind_of]
        )
        fold = N_FOLDS if folds is None else folds.to_numpy()[words.text_of[hits]]
        evidence = self.evidence[term_indices[:, tokens.kind_of[hits]], fold].max(
            axis=0
        )
        hits, evidence = (
            hits[evidence >= EVIDENCE_TIERS[0]],
            evidence[evidence >= EVIDENCE_TIERS[0]],
        )
        text_ids = words.text_of[hits]
        first_hits = np.unique(
            text_ids << 32 | tokens.kind_of[hits], return_index=True
        )[1]

        is_second_person = _to_numpy_mask(
            pc.is_in(tokens.bare, pa.array(SECOND_PERSON))
        )
        proximity = _target_proximity(
            words, hits, np.flatnonzero(is_second_person[tokens.kind_of])
        )
        columns = [
            *[
                np.bincount(text_ids, evidence >= tier, n_texts)
                / np.maximum(words.counts, 1)
                for tier in EVIDENCE_TIERS
            ],
            np.bincount(text_ids[first_hits], minlength=n_texts),
            np.bincount(text_ids[first_hits], evidence[first_hits], n_texts),
            _max_per_group(text_ids, evidence, n_texts),
            token_rate(is_second_person),
            _max_per_group(text_ids, proximity, n_texts),
            token_rate(
                _to_numpy_mask(pc.utf8_is_upper(tokens.kinds))
                & (pc.utf8_length(tokens.bare).to_numpy() > 1)
            ),
            token_rate(_to_numpy_mask(pc.not_equal(tokens.bare, tokens.lower))),
            token_rate(_to_numpy_mask(pc.ends_with(tokens.kinds, "!"))),
            token_rate(tokens.is_disguised),
        ]
        values = np.stack(columns, axis=1, dtype=np.float64)
        return {
            "features": pa.ListArray.from_arrays(
                np.arange(n_texts + 1) * len(FEATURES), values.ravel()
            )
        }


class _Tokens:
    """A tokenized batch of texts. Context-independent properties are computed once per distinct token (`kinds`)."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, NON_SPACE)
        self.kinds, self.kind_of = distinct(self.words.strings())
        self.lower = pc.utf8_lower(self.kinds)
        self.bare = pc.utf8_trim(self.lower, _PUNCTUATION)

        non_alpha = np.flatnonzero(~_to_numpy_mask(pc.utf8_is_alpha(self.bare)))
        self.is_disguised = np.zeros(len(self.kinds), bool)
        self.is_disguised[non_alpha] = _to_numpy_mask(
            pc.match_substring_regex(self.bare.take(non_alpha), _OBFUSCATION_PATTERN)
        )

        vocab_words = Words(self.bare, NON_SPACE)
        normalized_bytes = vocab_words.data.translate(_LEETSPEAK_TRANSLATION)
        # Each distinct token is followed by a newline, which distinguishes a whole word from an identical stem.
        starts = vocab_words.text_offsets[:-1]
        sizes = np.diff(vocab_words.text_offsets)
        term_sizes = [sizes, *[np.minimum(sizes, n) for n in STEM_BYTES]]
        self.terms = np.array(
            [hash_ranges(normalized_bytes, starts, size) for size in term_sizes]
        )


def _distinct_terms(texts: pa.Array) -> Columns:
    tokens = _Tokens(texts)
    terms_per_text = []
    for offset, count in zip(
        tokens.words.offsets.tolist(), tokens.words.counts.tolist()
    ):
        terms = np.sort(
            tokens.terms.take(tokens.kind_of[offset : offset + count], axis=1),
            axis=None,
        )
        terms_per_text.append(terms[find_runs(terms)[0]].view(np.int64))
    return {"terms": terms_per_text}


def _target_proximity(
    words: Words, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each position's inverse word distance to the nearest target in the same text, or 0 if there is none."""
    if not len(targets):
        return np.zeros(len(positions))
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets.take([next_indices - 1, next_indices], mode="clip")
    return (
        (words.text_of[neighbours] == words.text_of[positions])
        / np.maximum(abs(neighbours - positions), 1)
    ).max(axis=0)


def _max_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    max_values = np.zeros(n_groups, values.dtype)
    np.maximum.at(max_values, group_ids, values)
    return max_values


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
