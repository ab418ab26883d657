"""End-to-end tests for the corpus pipeline. All texts and placeholder insults are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows, assert_results_equal
from tests.inputs import make_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    generate_words,
    add_extra_columns,
    make_documents_df_with_ids,
)

EXTRA_COLUMNS = (
    "score",
    "others",
    "n_words",
    "contaminated",
    "class_id",
    "hits",
    "home",
)
PASSAGE = generate_words(-1_000, 60)
QUESTION = generate_words(-2_000, 20)
CLEAN_DOCS = {n: "\n".join(generate_words(n, 100)) for n in range(150)}
TOXIC_DOCS = {
    200 + n: " ".join([*generate_words(200 + n, 50), "blorg", "grunk"])
    for n in range(40)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[2]} and more"}
REPEATED_PASSAGE_DOCS = {
    400 + n: " ".join(generate_words(400 + n, 80) + PASSAGE) for n in range(2)
} | {402: " ".join(PASSAGE)}
CONTAMINATED_DOCS = {500: " ".join(generate_words(500, 80) + QUESTION[5:15])}
EDGE_CASE_DOCS = {600: None, 601: "", 602: " ".join(generate_words(602, 30_000))}
# This near-duplicate is retained because the toxic original is dropped before deduplication.
NON_TOXIC_NEAR_DUPLICATE = {700: " ".join(generate_words(200, 50))}


def write_corpus(spark, folder, texts):
    docs = make_documents_df_with_ids(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    add_extra_columns(docs, *EXTRA_COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, " ".join(QUESTION))]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
        | EDGE_CASE_DOCS
        | NON_TOXIC_NEAR_DUPLICATE
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_drops_only_expected_documents(spark, corpus, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def record_and_run(spark, docs, folder):
            stage_inputs.append({row.doc_id: row.text for row in docs.collect()})
            assert docs.columns == ["doc_id", "text", "n_chars", *EXTRA_COLUMNS]
            assert docs.filter("n_chars != length(text)").isEmpty()
            assert_extra_columns_preserved(docs, *EXTRA_COLUMNS)
            return stage(spark, docs, folder)

        return record_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    packed_df = corpus_pipeline.run(spark, corpus)

    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [
        TOXIC_DOCS.keys(),
        DUPLICATE_DOCS.keys(),
        {402},
        CONTAMINATED_DOCS.keys(),
    ]
    expected_docs = (
        CLEAN_DOCS
        | EDGE_CASE_DOCS
        | NON_TOXIC_NEAR_DUPLICATE
        | {
            400: REPEATED_PASSAGE_DOCS[400],
            401: " ".join([*generate_words(401, 80), ""]),
        }
    )
    assert stage_inputs[-1] == expected_docs
    assert_results_equal(
        packed_df,
        corpus_pipeline.pack(
            spark, make_documents_df_with_ids(spark, expected_docs.items()), corpus
        ),
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("toxicity_*"))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_preserves_clean_duplicate_and_null_rows(spark, corpus, name, stage):
    rows = [
        (1, "one " * 20, 80),
        (1, "one " * 20, 80),
        (None, "two " * 20, None),
        (None, None, None),
        (2, "", 0),
    ]

    result_df = stage(
        spark, make_df(spark, "doc_id long, text string, n_chars long", rows), corpus
    )

    assert_rows(result_df.select("doc_id"), [row[:1] for row in rows])
    if name != "packing":
        assert_rows(result_df, rows)
