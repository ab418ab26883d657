"""Tests for the toxicity model. All texts and placeholder insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from heftbook.llm.toxicity import ToxicityModel
from heftbook.llm.toxicity_features import FEATURES
from tests.comparison import assert_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    add_extra_columns,
    make_documents_df_with_ids,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorg", "snarvle", "snarvling", "snarvled", "grunk"]


def generate_examples(seed, n):
    """Yield (text, label) pairs. About 20% contain insults; another 10% are toxic only through all caps and exclamation marks."""
    rng = Random(seed)
    for i in range(n):
        words = generate_words(1_000 * seed + i, rng.randint(10, 80), vocabulary=3_000)
        category_draw = rng.random()
        if category_draw < 0.2:
            words += rng.choices(INSULTS, k=2)
            rng.shuffle(words)
        text = " ".join(words)
        yield (
            text.upper().replace(" ", "! ") if 0.2 <= category_draw < 0.3 else text
        ), int(category_draw < 0.3)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_examples(1, 600))
    edge_case_labels = [(0, None), (None, 1), (10**9, 1), (1, labels[1])]
    docs = add_extra_columns(
        make_documents_df(spark, [*texts, None]), "label", "fold", "toxic"
    )
    return ToxicityModel.fit(
        docs,
        make_df(spark, LABELS_SCHEMA, [*enumerate([*labels, 0]), *edge_case_labels]),
    )


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    texts, labels = zip(*generate_examples(2, 400))

    scores = np.array(
        [
            row.score
            for row in collect_sorted_by_id(
                model.score(make_documents_df(spark, texts))
            )
        ]
    )

    assert model.calibration is not None
    assert ((scores >= 0.5) == labels).mean() >= 0.98
    assert 0 <= scores.min() <= scores.max() <= 1
    assert scores.mean() == pytest.approx(np.mean(labels), abs=0.02)


def test_features_capture_stems_obfuscation_second_person_and_capitals(model):
    texts = pa.array(["You are a bl0rg, SNARVLEST of all ever!", "blorg", "you", None])

    feature_vectors = model.lexicon.features(texts)["features"].to_pylist()

    toxic, insult_only, pronoun_only, null_text = (
        dict(zip(FEATURES, vector)) for vector in feature_vectors
    )
    assert (toxic["strong_lexicon_density"], toxic["distinct_lexicon_words"]) == (
        2 / 8,
        2,
    )
    assert (toxic["second_person_rate"], toxic["second_person_proximity"]) == (
        1 / 8,
        1 / 3,
    )
    assert (toxic["capitals_rate"], toxic["obfuscation_rate"]) == (1 / 8, 1 / 8)
    assert (toxic["punctuation_rate"], toxic["exclamation_rate"]) == (2 / 8, 1 / 8)
    assert (
        insult_only["second_person_proximity"],
        pronoun_only["second_person_proximity"],
    ) == (0, 0)
    assert set(null_text.values()) == {0}


def test_detects_insult_at_end_of_long_text(model):
    (features,) = model.lexicon.features(pa.array(["calm " * 100_000 + "grunk"]))[
        "features"
    ].to_pylist()

    assert features[FEATURES.index("strong_lexicon_density")] == 1 / 100_001


def test_scoring_handles_edge_case_texts_duplicates_extra_columns_and_empty_input(
    spark, model
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "calm")]
    extra_columns = ("features", "probability", "prediction", "rawPrediction", "label")

    scored_df = model.score(
        add_extra_columns(
            make_documents_df_with_ids(spark, rows), "score", *extra_columns
        )
    )

    assert [0 <= row.score <= 1 for row in scored_df.collect()] == [True] * len(rows)
    assert all(
        row.score < 0.5 for row in scored_df.collect() if "!" not in (row.text or "")
    )
    assert_extra_columns_preserved(scored_df, *extra_columns)
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1), (0, 0)], 1.0)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["one", "two"])

    assert_rows(
        ToxicityModel.fit(docs, make_df(spark, LABELS_SCHEMA, labels))
        .score(docs)
        .select("score"),
        [(score,)] * 2,
    )


def test_predicts_base_rate_when_features_are_identical(spark):
    docs = make_documents_df(spark, [" " * n for n in range(200)])

    scored_df = ToxicityModel.fit(
        docs, make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    ).score(docs)

    assert [row.score for row in scored_df.select("score").distinct().collect()] == [
        pytest.approx(0.25, abs=0.15)
    ]
