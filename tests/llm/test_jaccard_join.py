"""Tests for the LSH forest and the Jaccard join against a brute-force reference implementation."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from heftbook.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from heftbook.llm.lsh_forest import LshForest
from heftbook.llm.ngram_sets import NgramSets
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_words,
    spaced_words,
    add_extra_columns,
    make_documents_df_with_ids,
)


def ngrams(text):
    words = spaced_words((text or "").lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_similar_pairs(texts):
    sets = [ngrams(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    ]
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    return [pair for pair in similarities if pair[2] >= 0.8]


def brute_force_duplicate_classes(texts):
    components = [{doc_id} for doc_id in range(len(texts))]
    n_links = [0] * len(texts)
    for a, b, _ in brute_force_similar_pairs(texts):
        n_links[a] += 1
        n_links[b] += 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for doc_id in merged:
                components[doc_id] = merged
    return [
        (doc_id, min(components[doc_id]), n_links[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(words, rng, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a near-threshold cluster, an edit chain, non-duplicates sharing a passage, duplicates and edge cases."""
    rng = Random(0)
    cluster = [
        apply_random_edits(generate_words(1, 150), rng, rng.randint(0, 3))
        for _ in range(120)
    ]
    edit_chain = [generate_words(2, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    non_duplicates = [
        generate_words(3, 60) + generate_words(100 + n, 15) for n in range(40)
    ]
    at_threshold = [generate_words(4, 9), generate_words(4, 8), generate_words(4, 7)]
    long_docs = [
        generate_words(5, 20_000),
        apply_random_edits(generate_words(5, 20_000), rng, 100),
    ]
    corpus = [
        " ".join(words)
        for words in cluster + edit_chain + non_duplicates + at_threshold + long_docs
    ]
    corpus += [
        corpus[0].upper(),
        corpus[0].replace(" ", "\n"),
        "two words",
        "Two  words",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_size", [400, 15])
def test_classes_and_link_counts_match_brute_force_for_any_block_size(
    spark, texts, block_size
):
    join = JaccardJoin(make_documents_df(spark, texts), block_size=block_size)

    assert_rows(join.classes(), brute_force_duplicate_classes(texts))
    assert_rows(
        join.classes(count_links=False),
        [row[:2] for row in brute_force_duplicate_classes(texts)],
    )


def test_large_groups_of_near_duplicates_and_non_duplicates_skip_pairwise_comparison(
    spark, monkeypatch
):
    n = 3_000
    near_duplicates = [
        " ".join([*generate_words(-1, 100), f"number{number}"]) for number in range(n)
    ]
    non_duplicates = [
        " ".join(generate_words(0, 80) + generate_words(seed, 25))
        for seed in range(2, n + 2)
    ]
    n_compared = spark.sparkContext.accumulator(0)
    original_count_links = NgramSets.count_links

    def count_links_spy(self, tile):
        n_compared.add(len(tile))
        return original_count_links(self, tile)

    monkeypatch.setattr(NgramSets, "count_links", count_links_spy)

    classes_df = JaccardJoin(
        make_documents_df(spark, near_duplicates + non_duplicates), block_size=100
    ).classes()

    assert_rows(
        classes_df,
        [
            (doc_id, 0, n - 1) if doc_id < n else (doc_id, doc_id, 0)
            for doc_id in range(2 * n)
        ],
    )
    assert n_compared.value < n


def test_representative_pairs_and_membership_cover_all_similar_pairs(spark, texts):
    first_id_by_ngrams = {}
    representatives = [
        first_id_by_ngrams.setdefault(ngrams(text) or doc_id, doc_id)
        for doc_id, text in enumerate(texts)
    ]

    join = JaccardJoin(make_documents_df(spark, texts), block_size=40)

    assert_rows(join.membership(), enumerate(representatives))
    assert_rows(
        join.pairs(),
        [
            pair
            for pair in brute_force_similar_pairs(texts)
            if {*pair[:2]} <= {*representatives}
        ],
    )


def test_deduplication_keeps_one_document_per_class_with_all_columns(spark):
    text = " ".join(generate_words(1, 100))
    unrelated = " ".join(generate_words(2, 100))
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, text),
        (8, unrelated),
        (None, text),
        (9, None),
        (10, None),
    ]
    extra_columns = ("digest", "version", "class_id", "size")

    deduplicated_df = drop_near_duplicates(
        add_extra_columns(make_documents_df_with_ids(spark, rows), *extra_columns)
    )

    assert_rows(
        deduplicated_df.select("doc_id"), [(5,), (5,), (8,), (9,), (10,), (None,)]
    )
    assert_extra_columns_preserved(deduplicated_df, *extra_columns)


def test_rows_with_same_id_count_as_one_document(spark):
    text = " ".join(generate_words(1, 100))
    rows = [(1, text), (1, text), (1, f"{text} too"), (2, f"{text} more"), (None, text)]

    assert_rows(
        JaccardJoin(make_documents_df_with_ids(spark, rows)).classes(),
        [(1, 1, 1), (2, 1, 1)],
    )


def test_empty_table_has_no_classes(spark):
    assert_rows(JaccardJoin(make_documents_df(spark, [])).classes(), [])


def test_selects_maximum_prefix_depth_that_meets_target_recall():
    forest = LshForest()

    depths = [forest.depth_for({similarity: 1}) for similarity in (0.95, 0.8, 0.6)]

    assert forest.height == depths[0] > depths[1] > depths[2]
    assert (
        forest.recall({0.8: 1}, depths[1])
        >= forest.target_recall
        > forest.recall({0.8: 1}, depths[1] + 1)
    )
    assert forest.depth_for({0.8: 1, 0.99: 1000}) > depths[1]
    with pytest.raises(ValueError, match="cannot reach"):
        forest.depth_for({0.1: 1})


def test_signature_collision_rate_matches_recall_formula():
    forest = LshForest()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (2_000, 100), np.uint64)

    left, right = (
        np.frombuffer(b"".join(forest.signatures(sets)), np.uint16).reshape(
            -1, forest.trees, forest.height
        )
        for sets in (unions[:, :90], unions[:, 10:])
    )

    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    assert (left == right).all(axis=2).mean() == pytest.approx(
        0.8**forest.height, abs=0.005
    )
    assert (left == right).all(axis=2).any(axis=1).mean() == pytest.approx(
        forest.recall({0.8: 1}, 8), abs=0.004
    )
