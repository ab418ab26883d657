"""Check the FM-index and substring deduplication against brute-force implementations."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heftbook.llm.fm_index import FMIndex
from heftbook.llm.substring_dedup import remove_repeated_passages
from tests.comparison import in_order
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    spaced_words,
    add_extra_columns,
    make_documents_df_with_ids,
)


@given(
    st.lists(
        st.tuples(st.text("012", min_size=1, max_size=25), st.integers(0, 3)),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_matching_statistics_return_longest_match_with_lower_owner_id(
    passages, threshold
):
    symbols = np.array([int(symbol) for text, _ in passages for symbol in text])
    lengths, owners = np.array([(len(text), owner) for text, owner in passages]).T

    match_lengths = FMIndex(symbols, lengths, owners).matching_statistics(
        symbols, lengths, owners, threshold
    )

    def get_longest_match_length(suffix, owner):
        earlier_texts = [text for text, other_owner in passages if other_owner < owner]
        return max(
            (
                n
                for n in range(threshold, len(suffix) + 1)
                if any(suffix[:n] in text for text in earlier_texts)
            ),
            default=0,
        )

    assert match_lengths.tolist() == [
        get_longest_match_length(text[start:], owner)
        for text, owner in passages
        for start in range(len(text))
    ]


def brute_force_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, remaining words) for each row."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, spaced_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def generate_overlapping_rows():
    """Generate overlapping, two-word-vocabulary, periodic and edge-case texts, including extreme, null and duplicate IDs."""
    rng = Random(0)
    passages = [
        generate_words(seed, length)
        for seed, length in enumerate([5, 12, 13, 14, 40, 90])
    ]
    texts = [
        " ".join(sum(rng.choices([*passages, generate_words(100 + n, 9)], k=4), []))
        for n in range(60)
    ]
    texts += [
        rng.choice([" ", "\n", " \t "]).join(generate_words(seed, 300, vocabulary=2))
        for seed in range(25)
    ]
    texts += [
        "la " * 12,
        "la " * 13,
        "la " * 500,
        " ".join(generate_words(7, 30_000)),
        " ".join(generate_words(7, 30_000)[29_000:]),
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts))
    unseen_text = " ".join(generate_words(99, 20))
    return [
        *rows,
        *rows[:3],
        (ids[5], unseen_text),
        (2**63 - 2, unseen_text),
        (-(2**63), texts[9]),
        (None, unseen_text),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [(13, {}), (13, {"shard_bytes": 20_000, "crowd": 3}), (1, {}), (50, {"crowd": 1})],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, window, options):
    rows = generate_overlapping_rows()

    deduped_rows = remove_repeated_passages(
        make_documents_df_with_ids(spark, rows), window, **options
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, spaced_words(row.text))
        for row in deduped_rows
    ]
    assert in_order(actual) == in_order(brute_force_dedup(rows, window))


def test_preserves_remaining_whitespace_and_reports_spans_as_input_offsets(spark):
    texts = ["a b ç", "ü  x\na\tb ç \ny\n", "z a b ç ", " a  b ", None]

    deduped_rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window=3)
    )

    assert [row.text for row in deduped_rows] == [
        "a b ç",
        "ü  x\ny\n",
        "z ",
        " a  b ",
        None,
    ]
    assert [[tuple(span) for span in row.removed] for row in deduped_rows] == [
        [],
        [(2, 5, 5, 10)],
        [(1, 4, 2, 7)],
        [],
        [],
    ]


def test_preserves_extra_columns_that_collide_with_internal_names(spark):
    extra_columns = ("home", "others", "shard")

    deduped_df = remove_repeated_passages(
        add_extra_columns(
            make_documents_df(spark, ["a", "a"]), "n_words", *extra_columns
        ),
        window=1,
    )

    assert_extra_columns_preserved(deduped_df, *extra_columns)
    assert [
        (row.n_words, row.n_removed) for row in collect_sorted_by_id(deduped_df)
    ] == [(1, 0), (1, 1)]


def test_output_columns_replace_input_columns_case_insensitively(spark):
    deduped_df = remove_repeated_passages(
        add_extra_columns(make_documents_df(spark, ["a", "a"]), "N_Words", "REMOVED"),
        window=1,
    )

    assert deduped_df.columns == ["doc_id", "text", "n_words", "removed", "n_removed"]
    assert deduped_df.filter("n_words = size(removed)").count() == 1


def test_preserves_extra_column_values_and_types(spark):
    expressions = [
        "map(1, array('a'))",
        "timestamp'0001-01-01 00:00:00'",
        "1.50BD",
        "parse_json('[1]')",
        "null",
    ]
    docs = make_documents_df(spark, ["a", None]).selectExpr(
        "*", *[f"{expr} AS `x.{n}`" for n, expr in enumerate(expressions)]
    )

    result_df = remove_repeated_passages(docs).drop("n_words", "n_removed", "removed")

    before, after = (
        sorted(df.selectExpr("to_json(struct(*))").collect())
        for df in (docs, result_df)
    )
    assert (after, result_df.dtypes) == (before, docs.dtypes)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
