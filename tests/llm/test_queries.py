"""Check corpus reports on the sample tables against reference SQL, plain Python and held-out labels."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heftbook.llm import queries, queries_sql
from heftbook.llm.license_templates import PHRASES
from tests.comparison import assert_rows, assert_results_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, plain_words
from tests.llm.test_jaccard_join import brute_force_duplicate_classes


@pytest.fixture(scope="module")
def corpus(data_root, tmp_path_factory):
    """Copy the smallest sample corpus, append edge-case documents and return the copy's path."""
    folder = tmp_path_factory.mktemp("corpus")
    sample_folder = data_root / "sf0.001"
    docs = pq.read_table(sample_folder / "documents.parquet").sort_by("doc_id")
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, len(docs))
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(edge_case_rows, docs.schema)]),
        folder / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(sample_folder / "benchmark.parquet"), folder / "benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def texts(corpus):
    return pq.read_table(f"{corpus}/documents.parquet")["text"].to_pylist()


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.repeated_passage_report, queries_sql.REPEATED_PASSAGES),
        (queries.contamination_report, queries_sql.CONTAMINATION),
    ],
    ids=["repeated_passages", "contamination"],
)
def test_report_matches_reference_sql(spark, corpus, report, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()

    assert_results_equal(report(spark, corpus), expected)


def test_near_duplicate_classes_match_brute_force(spark, corpus, texts):
    assert_rows(
        queries.near_duplicate_classes(spark, corpus),
        brute_force_duplicate_classes(texts),
    )


def test_license_report_matches_all_phrases_and_adds_extra_labels(spark, corpus, texts):
    def build_expected_row(doc_id, words):
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        positions = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )

    report_df = queries.license_report(spark, corpus)

    assert_rows(
        report_df.drop("labels", "score"),
        [build_expected_row(n, plain_words(text)) for n, text in enumerate(texts)],
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in report_df.collect()
    )
    assert report_df.filter("labels != base_labels").count() > 0


def test_packing_report_overhead_is_at_most_two_percent(spark, corpus, texts):
    report_df = queries.packing_report(spark, corpus)

    totals_df = report_df.selectExpr(
        "count(DISTINCT doc_id)", "count(DISTINCT sequence_id)", "sum(length)"
    )
    n_docs, n_sequences, n_tokens = totals_df.first()

    assert n_docs == len(texts)
    assert n_sequences <= 1.02 * n_tokens / 1024


def test_language_accuracy_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    held_out_df = queries.language_report(spark, folder).filter("held_out")

    labelled_df = held_out_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )

    assert labelled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_report(spark, folder).filter("held_out")

    labelled_df = held_out_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )

    n_true_positives, n_flagged, n_toxic = labelled_df.selectExpr(
        "sum(toxic * predicted)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert n_true_positives >= 0.9 * max(n_flagged, n_toxic)
