"""Tests for benchmark decontamination against a brute-force reference implementation."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heftbook.llm.aho_corasick import Automaton
from heftbook.llm.arrays import counts_to_offsets
from heftbook.llm.decontamination import find_contamination
from tests.comparison import assert_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    collect_sorted_by_id,
    plain_words,
    generate_words,
    add_extra_columns,
    make_documents_df_with_ids,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@settings(deadline=None, database=None)
@given(
    patterns=st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=7), max_size=12),
    period=st.lists(st.integers(0, 3), max_size=40),
    n_copied=st.integers(0, 150),
)
def test_automaton_reports_nested_overlapping_and_long_matches_exactly_once(
    patterns, period, n_copied
):
    text = period * 9
    patterns = [pattern for pattern in [*patterns, text[1:n_copied]] if pattern]
    symbols = np.array(sum(patterns, []), np.int64)
    lengths = np.array(list(map(len, patterns)), np.int64)

    automaton = Automaton(
        symbols, counts_to_offsets(lengths)[:-1], lengths, n_symbols=4
    )

    expected = {
        (start, start + len(pattern), final_state)
        for pattern, final_state in zip(patterns, automaton.finals)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, np.int64)))) == sorted(expected)
    assert len(set(automaton.finals)) == len(set(map(tuple, patterns)))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 6_000])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = Random(0)
    sources = [
        generate_words(seed, length)
        for seed, length in enumerate([1, 3, 9, 10, 11, 40, 1_100])
    ]
    items = [(2 + 3 * n, " ".join(words)) for n, words in enumerate(sources)]
    items += [
        (100, " ".join(sources[5][20:])),
        (2, "la " * 12),
        (None, "no id"),
        (7, None),
        (8, " ?! "),
        items[3],
    ]

    def sample_excerpt():
        words = rng.choice(sources)
        start = rng.choice([0, 0, rng.randrange(len(words))])
        return rng.choice([" ", ", ", "\n-- "]).join(
            words[start : start + rng.choice([9, 10, 25])]
        )

    texts = [
        " ".join(sample_excerpt() for _ in range(3)).replace("w", rng.choice("wW"))
        for _ in range(80)
    ]
    texts += [
        "la " * 9,
        "la la",
        "LA! " * 30,
        "No, ID?",
        "no",
        "id",
        "xno id",
        " ".join(generate_words(9, 30_000) + sources[3]),
    ]
    texts += EDGE_CASE_TEXTS

    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        automaton_bytes=automaton_bytes,
    )

    summaries = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted_by_id(result_df)
    ]
    assert summaries == [brute_force_contamination(text, items) for text in texts]


def test_multi_megabyte_benchmark_runs_in_single_pass_without_shuffle(spark, capsys):
    items = [(n, " ".join(generate_words(n, 100))) for n in range(4_000)]

    result_df = find_contamination(
        make_documents_df(spark, [items[7][1], "clean", items[-1][1]]),
        make_df(spark, ITEMS_SCHEMA, items),
    )

    result_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert [(row.n_hit, row.item_ids) for row in collect_sorted_by_id(result_df)] == [
        (100, ["7"]),
        (0, []),
        (100, ["3999"]),
    ]


def test_question_and_answer_hits_have_offsets_into_original_text(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Who wrote it?", "Zoë did.")],
    )
    text = "Çà et là: WHO   wrote\nit... \U0001f600 zoë DID"

    (row,) = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()

    assert [text[hit.start_char : hit.end_char] for hit in row.hits] == [
        "WHO   wrote\nit",
        "zoë DID",
    ]
    assert (row.item_ids, row.n_hit) == (["q1"], 5)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = add_extra_columns(
        make_documents_df_with_ids(spark, [(1, "a b"), (1, "a b"), (None, "b")]),
        "item_id",
        "hits",
        "n_words",
    )

    result_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "a")]))

    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit"),
        [(1, 2, 1), (1, 2, 1), (None, 1, 0)],
    )
    assert_extra_columns_preserved(result_df, "item_id")


def test_empty_tables_have_no_hits(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, ["a"]), make_df(spark, ITEMS_SCHEMA, [])
        ).select("contaminated"),
        [(False,)],
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
