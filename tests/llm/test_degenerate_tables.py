"""Tests for every corpus report on tables that are empty or contain only null or blank text."""

import pytest

from heftbook.llm import queries
from tests.inputs import make_df

REPORTS = [
    queries.near_duplicate_classes,
    queries.repeated_passage_report,
    queries.contamination_report,
    queries.license_report,
    queries.language_report,
    queries.packing_report,
    queries.toxicity_report,
]


@pytest.fixture(
    scope="module",
    params=[[], [None] * 12, ["", " \n"] * 6],
    ids=["no rows", "nulls", "blanks"],
)
def corpus(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = list(enumerate(request.param))
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string",
            [(*row, "en") for row in rows],
        ),
        "benchmark": make_df(spark, "item_id long, text string", rows),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, doc_id // 2 % 2) for doc_id, _ in rows],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir), len(rows)


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_document(spark, corpus, report):
    corpus_dir, n_docs = corpus

    assert sorted(row.doc_id for row in report(spark, corpus_dir).collect()) == list(
        range(n_docs)
    )
