"""Tests for license scanning against a brute-force comparison of every block with every template."""

from fractions import Fraction
from itertools import pairwise

import pytest

from heftbook.llm.license_templates import TEMPLATES
from heftbook.llm.licenses import scan_licenses
from tests.comparison import assert_rows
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


def brute_force_license_matches(text, templates, threshold):
    words = plain_words(text)
    stride = max(len(plain_words(template)) for _, template in templates)
    for start in range(0, len(words), stride):
        block = words[start : start + 2 * stride]
        for label, template in templates:
            bigrams = set(pairwise(plain_words(template)))
            n_shared = len(bigrams & set(pairwise(block)))
            if n_shared >= threshold * len(bigrams):
                yield start, start + len(block), label, n_shared / len(bigrams)


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_filters_keep_every_block_that_meets_threshold(spark, threshold):
    templates = [
        (f"t{n}", " ".join(generate_words(n, length, vocabulary=5)))
        for n, length in enumerate([2, 4, 6, 11, 11, 16])
    ]
    templates.append(("tie", templates[2][1]))
    texts = [
        " ".join(generate_words(100 + n, 3 * n, vocabulary=5 + n % 3))
        for n in range(60)
    ] + EDGE_CASE_TEXTS

    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, texts), templates, [], float(threshold))
    )

    matches = [
        [
            (hit.start_word, hit.end_word, hit.label, hit.containment)
            for hit in row.notices
        ]
        for row in rows
    ]
    assert matches == [
        list(brute_force_license_matches(text, templates, threshold)) for text in texts
    ]
    assert sum(map(len, matches)) > 100


def test_detects_rewrapped_and_edited_notice_at_end_of_long_text(spark):
    clause = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    notice = clause.replace("any person", "anyone").replace(", ", ",\n * ").upper()
    shuffled = " ".join(sorted(clause.split()))

    notice_row, shuffled_row = collect_sorted_by_id(
        scan_licenses(
            make_documents_df(
                spark, [" ".join([*generate_words(1, 40_000), notice]), shuffled]
            )
        )
    )

    assert (notice_row.labels, shuffled_row.labels, shuffled_row.score) == (
        ["mit"],
        [],
        0,
    )
    assert 0.8 < notice_row.score < 1


def test_phrases_match_at_every_occurrence_but_not_across_documents(spark):
    texts = ["© All RIGHTS\nreserved; CC-BY, cc by-nc.", None]
    texts += ["all rights", "reserved cc", "by general public licenses"]

    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts)))

    matches = [
        (hit.start_word, hit.label, texts[0][hit.start_char : hit.end_char])
        for hit in rows[0].phrases
    ]
    assert matches == [
        (1, "reserved", "All RIGHTS\nreserved"),
        (4, "cc-by", "CC-BY"),
        (6, "cc-by", "cc by"),
    ]
    assert [(row.labels, row.score) for row in rows] == [
        (["cc-by", "cc-by-nc", "reserved"], 1),
        *[([], 0)] * 4,
    ]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    docs_df = add_extra_columns(
        make_documents_df_with_ids(spark, [(1, "cc by"), (1, "cc by"), (None, "")]),
        "token",
        "n",
        "labels",
        "score",
    )

    result_df = scan_licenses(docs_df)

    assert_rows(
        result_df.select("doc_id", "n_words", "score"),
        [(1, 2, 1.0), (1, 2, 1.0), (None, 0, 0.0)],
    )
    assert_extra_columns_preserved(result_df, "token", "n")
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
