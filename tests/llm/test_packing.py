"""Tests for tokenization and sum-of-squares bin packing."""

import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heftbook.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from heftbook.llm.queries import TOKENIZER_FILE
from heftbook.llm.tokenizing import Encoder
from tests.comparison import assert_rows, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_extra_columns,
    make_documents_df_with_ids,
)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module")
def tokenizer():
    return load_reference_tokenizer(TOKENIZER_FILE)


@pytest.fixture
def encoder():
    return Encoder.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both(request):
    return Encoder.from_file(request.param), load_reference_tokenizer(request.param)


@settings(deadline=None)
@given(st.text() | st.text(" \n\t\u00a0\x85'sltA1é."))
@example("a<|endoftext|> b")
@example(" " * 1_100_000 + "a")
def test_token_ids_match_tokenizers_library(both, text):
    custom_encoder, reference_tokenizer = both

    assert (
        custom_encoder.encode(text).tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(bin_loads):
        return sum(count**2 for load, count in Counter(bin_loads).items() if load < 12)

    packer, bin_loads = SumOfSquaresPacker(12), []
    for size in sizes:
        candidates = [
            [*bin_loads[:n], load + size, *bin_loads[n + 1 :]]
            for n, load in enumerate(bin_loads)
            if load + size <= 12
        ]
        candidates = candidates or [[*bin_loads, size]]

        bin_index, offset = packer.place(size)

        bin_loads += [0] * (bin_index == len(bin_loads))
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += size
        assert bin_loads in candidates
        assert sum_of_squares(bin_loads) == min(map(sum_of_squares, candidates))


def test_sequences_are_contiguous_nearly_full_and_contain_each_token_once(
    spark, encoder, tokenizer
):
    rng = Random(0)
    texts = [
        " ".join(generate_words(n, rng.randrange(40))) for n in range(1_500)
    ] + EDGE_CASE_TEXTS
    texts += [" a" * n for n in (62, 63, 64, 127, 128)]

    pieces = pack_documents(
        make_documents_df(spark, texts), encoder, capacity=64, shard_bytes=200_000
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.piece, piece.start) == (
            ceil(piece.start / 64),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.length == len(token_ids) == (64 if piece.piece else piece.length)
        tokens_by_doc[piece.doc_id] += token_ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in enumerate(texts)
    }
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 64
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 1


def test_packing_is_independent_of_input_order(spark, encoder):
    docs = make_documents_df(spark, [" a" * (n % 7) for n in range(200)])
    encoder.encode("An encoder that has been used can still be sent to tasks.")

    assert to_sorted_tuples(pack_documents(docs, encoder, 8)) == to_sorted_tuples(
        pack_documents(docs.repartition(5, "text"), encoder, 8)
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark, encoder, tokenizer):
    (sequence,) = assemble_sequences(
        pack_documents(make_documents_df(spark, ["a", "b c"]), encoder)
    ).collect()

    assert (sequence.doc_ids, sequence.lengths) == ([1, 0], [3, 2])
    long_doc_tokens, short_doc_tokens = (
        tokenizer.encode(text).ids for text in ("b c", "a")
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *long_doc_tokens,
        2,
        *short_doc_tokens,
        2,
    ]


def test_packs_every_row_and_ignores_extra_columns(spark, encoder):
    docs = add_extra_columns(
        make_documents_df_with_ids(spark, [(1, "a"), (1, "a"), (None, None)]),
        "length",
        "shard",
        "offset",
        "ids",
    )

    packed_df = pack_documents(docs, encoder)

    assert_rows(
        packed_df.select("doc_id", "length", "offset"),
        [(1, 2, 0), (1, 2, 2), (None, 1, 4)],
    )
    assert pack_documents(make_documents_df(spark, []), encoder).collect() == []
