"""Check word splitting, hashing and batch slicing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from heftbook.llm.batches import SLICE_BYTES, iter_slices
from heftbook.llm.sampling import training_sample
from heftbook.llm.words import NON_SPACE, Words, normalized_words
from tests.llm import corpora

TEXTS_STRATEGY = st.lists(st.none() | st.text() | st.text("aB é\n.\x00"), max_size=6)


@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]

    for words, split in (Words(column, NON_SPACE), corpora.spaced_words), (
        normalized_words(column),
        corpora.plain_words,
    ):
        assert words.strings().to_pylist() == [
            word for text in texts for word in split(text)
        ]
        assert words.counts.tolist() == [len(split(text)) for text in texts]


@given(TEXTS_STRATEGY)
def test_word_spans_use_code_point_offsets(texts):
    words = Words(pa.array(texts, pa.string()), NON_SPACE)

    spans = words.spans(
        np.arange(len(words)), np.ones(len(words), np.int64)
    ).to_pylist()

    for text, text_spans in zip(texts, spans, strict=True):
        assert [
            text[span["start_char"] : span["end_char"]] for span in text_spans
        ] == corpora.spaced_words(text)


@given(st.lists(st.text("ab\x00", min_size=1, max_size=40)))
def test_hashes_are_equal_iff_words_are_equal(strings):
    hashes = Words(pa.array([" ".join(strings * 2)]), NON_SPACE).hashes.tolist()

    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings * 2)))


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["a" * (SLICE_BYTES // 2)] * 3 + [None, "b" * 3 * SLICE_BYTES, ""])

    assert list(iter_slices(texts)) == [slice(0, 2), slice(2, 5), slice(5, 6)]


def test_training_sample_is_bounded_deterministic_and_supports_class_balancing(spark):
    labelled_df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id < 40 THEN 'rare' WHEN id > 99 THEN 'usual' END AS label"
    )

    sample = training_sample(labelled_df, 200, balanced=True).collect()

    assert 100 < len(sample) <= 200
    assert sum(row.label == "rare" for row in sample) == 40
    assert (
        sample
        == training_sample(labelled_df.repartition(3), 200, balanced=True).collect()
    )
    assert training_sample(labelled_df, 200).filter("label = 'rare'").count() < 10
