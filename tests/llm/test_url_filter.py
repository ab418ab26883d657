"""Tests for URL filter rules and the trained URL classifier. All URLs are synthetic."""

import re
from math import log
from random import Random
from statistics import mean

import pytest

from heftbook.llm.url_filter import Rule, UrlModel, classify_urls
from tests.comparison import assert_rows
from tests.inputs import make_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    collect_sorted_by_id,
    add_extra_columns,
)

LABELLED_SCHEMA = "url string, label int"
NEUTRAL_MODEL = UrlModel([0.0], 0.0)
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "tie.test"),
    Rule("block", "tie.test"),
]


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def generate_labelled_urls(seed, n):
    """Yield (url, label) pairs with a class-specific keyword in the host or path. Label 1 means block."""
    rng = Random(seed)
    for _ in range(n):
        parts = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3)
        ]
        label = rng.randrange(2)
        parts[rng.randrange(3)] += rng.choice(
            ["casino", "pills"] if label else ["library", "garden"]
        )
        yield "https://{}.{}.test/{}".format(*parts), label


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.net:80/a://b\nc#d": ("É.net:80", "/a://b\nc", None, "allow"),
        "://a.tie.test": ("a.tie.test", "", "tie.test", "block"),
        f"http://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    classified_rows = collect_sorted_by_id(
        classify_urls(make_pages_df(spark, cases), NEUTRAL_MODEL, RULES), "page_id"
    )

    assert [
        (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ] == list(cases.values())


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    model = UrlModel.fit(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*generate_labelled_urls(1, 300), (None, 1), ("https://a.test/", None)],
        )
    )
    held_out = [
        *generate_labelled_urls(2, 200),
        ("https://casino.example.net/en/pills", 0),
        ("https://garden.net/library", 1),
    ]

    classified_rows = collect_sorted_by_id(
        classify_urls(make_pages_df(spark, [url for url, _ in held_out]), model, RULES),
        "page_id",
    )

    is_correct = [
        (row.verdict == "block") == label
        for row, (_, label) in zip(classified_rows, held_out)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(is_correct[-2:])
    assert 0 < classified_rows[-1].score < 0.5 < classified_rows[-2].score < 1


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["https://a.test/", None]),
        UrlModel.fit(make_df(spark, LABELLED_SCHEMA, [])),
    )

    assert_rows(classified_df.select("score", "verdict"), [(0.5, "allow")] * 2)


@pytest.mark.parametrize(("label", "verdict"), [(0, "allow"), (1, "block")])
def test_model_fitted_on_single_class_always_predicts_that_class(spark, label, verdict):
    model = UrlModel.fit(
        make_df(spark, LABELLED_SCHEMA, [("https://a.test/", label), ("", label)])
    )

    classified_df = classify_urls(
        make_pages_df(spark, ["https://b.test/", None]), model
    )

    assert_rows(classified_df.select("score", "verdict"), [(float(label), verdict)] * 2)


def test_scoring_and_training_use_same_features(spark):
    examples = [
        *generate_labelled_urls(3, 80),
        ("https://bücher.test/日本語", 0),
        ("", 1),
    ]
    penalty = 0.01
    model = UrlModel.fit(
        make_df(spark, LABELLED_SCHEMA, examples), n_buckets=1_000, penalty=penalty
    )

    classified_rows = classify_urls(
        make_df(spark, LABELLED_SCHEMA, examples), model
    ).collect()

    # At the optimum, the regularized loss has zero gradient with respect to both the bias and the weight scale.
    scale_gradient = mean(
        (row.score - row.label) * log(row.score / (1 - row.score))
        for row in classified_rows
    )
    assert mean(row.score - row.label for row in classified_rows) == pytest.approx(
        0, abs=1e-3
    )
    assert scale_gradient == pytest.approx(
        -penalty * sum(weight**2 for weight in model.weights), rel=0.01
    )


def test_classification_handles_duplicates_extra_columns_and_empty_input(spark):
    urls_df = add_extra_columns(
        make_df(spark, "url string", [("x://net/",)] * 2),
        "length",
        "label",
        "host",
        "rule",
        "verdict",
    )

    classified_df = classify_urls(urls_df, NEUTRAL_MODEL, RULES)

    assert_rows(
        classified_df.select("host", "rule", "verdict"), [("net", "net/", "block")] * 2
    )
    assert_extra_columns_preserved(classified_df, "length", "label")
    assert classify_urls(make_pages_df(spark, []), NEUTRAL_MODEL, RULES).collect() == []


def test_classification_plan_has_no_python_udf_or_shuffle(spark, capsys):
    classify_urls(
        spark.range(3).selectExpr("string(id) AS url"), NEUTRAL_MODEL, RULES
    ).explain()

    assert not re.findall("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(make_pages_df(spark, []), NEUTRAL_MODEL, [Rule("deny", "net")])
