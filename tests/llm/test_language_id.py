"""Tests for the CRF against brute-force path enumeration, and for language identification on synthetic languages."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from heftbook.llm.crf import POSITIONS_PER_LANE, ChainCrf, Chains
from heftbook.llm.language_id import LanguageModel
from tests.comparison import assert_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    collect_sorted_by_id,
    add_extra_columns,
    make_documents_df_with_ids,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "north": "sk ø rn bj al en",
    "south": "la ri ña to al en",
    "east": "чи ка ны зо al en",
}


def generate_sentence(language, seed, n_words):
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_sentence(language, seed, 80), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    return LanguageModel.fit(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "north"), ("1 2 3", "digits"), ("sk", None)],
        )
    )


class TestChainCrf:
    chains = Chains(
        *map(
            np.array,
            ([1, 4, 3], [0, 1, 2, 1, 0, 2, 2, 1], [0, 0, 1, 2, 2], [0, 1, 1, 2, 3]),
        )
    )
    labels = np.array([0, 1, 1, 2, 0, 2, 2, 1])

    @pytest.fixture
    def crf(self):
        rng = np.random.default_rng(0)
        return ChainCrf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))

    def paths(self, crf):
        """Yield each chain's positions and the probability of every possible label path."""
        for positions in np.split(np.arange(8), np.cumsum(self.chains.lengths)[:-1]):
            features = [
                self.chains.features[self.chains.feature_items == item]
                for item in self.chains.items[positions]
            ]
            weights = {
                path: np.exp(
                    sum(
                        crf.weights[label, item_features].sum()
                        for label, item_features in zip(path, features)
                    )
                    + sum(crf.transitions[transition] for transition in pairwise(path))
                )
                for path in product(range(3), repeat=len(positions))
            }
            yield positions, {
                path: weight / sum(weights.values()) for path, weight in weights.items()
            }

    def test_marginals_match_sum_over_all_paths(self, crf):
        expected = np.zeros((8, 3))
        for positions, path_probs in self.paths(crf):
            for path, prob in path_probs.items():
                expected[positions, path] += prob

        np.testing.assert_allclose(crf.marginals(self.chains), expected)

    def test_gradients_match_finite_differences(self, crf):
        def compute_log_likelihood():
            return sum(
                np.log(path_probs[tuple(self.labels[positions])])
                for positions, path_probs in self.paths(crf)
            )

        for params, gradient in zip(
            (crf.weights, crf.transitions), crf.gradients(self.chains, self.labels)
        ):
            for index in np.ndindex(params.shape):
                baseline = compute_log_likelihood()
                params[index] += 1e-7
                assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                    gradient[index], abs=1e-4
                )


@pytest.mark.parametrize("evidence", [1, 0.01], ids=["telling items", "a long memory"])
def test_long_chain_marginals_match_sequential_forward_backward(evidence):
    rng = np.random.default_rng(0)
    crf = ChainCrf(
        evidence * rng.normal(size=(3, 5)),
        7 * np.eye(3) + evidence * rng.normal(size=(3, 3)),
    )
    lengths = np.array(
        [
            0,
            1,
            POSITIONS_PER_LANE,
            POSITIONS_PER_LANE + 1,
            POSITIONS_PER_LANE + 2,
            20 * POSITIONS_PER_LANE,
            0,
            2,
        ]
    )
    items = rng.integers(5, size=lengths.sum())
    transition_potentials = np.exp(crf.transitions)
    expected = []
    for potentials in np.split(np.exp(crf.weights.T[items]), np.cumsum(lengths)[:-1]):
        forward, backward = potentials.copy(), np.ones_like(potentials)
        for t in range(1, len(potentials)):
            forward[t] *= forward[t - 1] @ transition_potentials / forward[t - 1].sum()
            backward[-t - 1] = (
                transition_potentials
                @ (potentials[-t] * backward[-t])
                / backward[-t].sum()
            )
        expected += [row / row.sum() for row in forward * backward]

    np.testing.assert_allclose(
        crf.marginals(Chains(lengths, items, np.arange(5), np.arange(5))),
        expected,
        atol=1e-9,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        generate_sentence(language, seed, 8).title()
        for seed in range(100, 130)
        for language in SYLLABLES
    ]

    predictions = collect_sorted_by_id(model.identify(make_documents_df(spark, texts)))

    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == list(SYLLABLES) * 30
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    parts = ["skørn bjø al en rnsk øbj", "lari ñato al en toña rila", "чика нызо кака"]
    text = ", 42 ".join(parts)

    (row,) = model.identify(make_documents_df(spark, [text])).collect()

    assert [
        (text[span.start_char : span.end_char], span.lang) for span in row.lang_spans
    ] == [*zip(parts, SYLLABLES)]
    assert (model.crf.transitions.argmax(axis=1) == range(3)).all()


def test_labels_shared_words_from_context_at_any_position_in_long_text(spark, model):
    suffix = f"al en al en {generate_sentence('south', 2, 300)}"
    texts = [
        f"{generate_sentence('south', 1, n_prefix_words)} {suffix}"
        for n_prefix_words in range(250, 310)
    ]

    predictions = model.identify(make_documents_df(spark, texts)).collect()

    assert {span.lang for row in predictions for span in row.lang_spans} == {"south"}


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_sentence('north', 1, 10_000)} {generate_sentence('east', 2, 30_000)}"

    (row,) = model.identify(make_documents_df(spark, [text])).collect()

    assert (row.lang_pred, row.score) == ("east", pytest.approx(0.75, abs=0.02))


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\U0001f600 — ½ «»", "«é»"]

    predictions = collect_sorted_by_id(model.identify(make_documents_df(spark, texts)))

    undetermined = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [
        (row.lang_pred, row.score) == ("und", 0) for row in predictions
    ] == undetermined


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark, model):
    docs_df = add_extra_columns(
        make_documents_df_with_ids(spark, [(1, "bjørn"), (1, "bjørn"), (None, "ñato")]),
        "lang",
        "label",
        "lang_pred",
    )

    predictions_df = model.identify(docs_df)

    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(1, "north"), (1, "north"), (None, "south")],
    )
    assert_extra_columns_preserved(predictions_df, "lang", "label")
    assert model.identify(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("one", "only")], ("only", 1.0))]
)
def test_fits_on_empty_or_single_row_training_set(spark, rows, expected):
    predictions_df = LanguageModel.fit(make_df(spark, LABELLED_SCHEMA, rows)).identify(
        make_documents_df(spark, ["some words"])
    )

    assert_rows(predictions_df.select("lang_pred", "score"), [expected])
