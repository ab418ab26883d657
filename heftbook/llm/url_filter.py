"""Classify URLs with rules and a logistic regression on hashed character n-grams, without Python UDFs."""

import json
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heftbook.functions.evaluation import with_pushdown_barrier
from heftbook.llm.columns import with_struct_fields
from heftbook.llm.sampling import training_sample

NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket.

    The weights are embedded in the query plan, so scoring needs no join or shuffle.
    """

    weights: Sequence[float]
    bias: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_rows: int = 20_000,
        n_buckets: int = 1 << 15,
        penalty: float = 1e-4,
    ) -> Self:
        """Fit on at most `max_rows` rows of `url` and `label` (1 to block, 0 to allow), with an L2 `penalty`.

        Rows with a null in either column are skipped, and rows are not deduplicated. A model fitted on
        empty input scores every URL 0.5, and one fitted on a single class returns that label as the score.
        """
        valid_df = train_df.filter(F.col("url").isNotNull()).select(
            "url", F.col("label").cast("int")
        )
        sample_df = _with_host_and_path(training_sample(valid_df, max_rows))
        if sample_df.isEmpty():
            return cls([0.0] * n_buckets, 0.0)
        stages = [
            HashingTF(
                inputCol="ngrams",
                outputCol="buckets",
                numFeatures=n_buckets,
                binary=True,
            ),
            Normalizer(inputCol="buckets", outputCol="features"),
            LogisticRegression(
                family="binomial", regParam=penalty, standardization=False
            ),
        ]
        lr_model = (
            Pipeline(stages=stages)
            .fit(sample_df.select(_ngrams().alias("ngrams"), "label"))
            .stages[-1]
        )
        return cls(
            lr_model.coefficients.toArray().round(6).tolist(), lr_model.intercept
        )

    def score(self) -> Column:
        """Return the probability that a URL should be blocked, given its `host` and `path` columns."""
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")
        margin = F.aggregate(
            _ngram_buckets(len(self.weights)),
            F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")),
            lambda acc, bucket: F.struct(
                (acc["total"] + weights[bucket]).alias("total"),
                (acc["n"] + 1).alias("n"),
            ),
            lambda acc: self.bias
            + acc["total"] / F.sqrt(F.greatest(acc["n"], F.lit(1))),
        )
        return 1 / (1 + F.exp(-margin))


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), threshold: float = 0.5
) -> DataFrame:
    """Add the `host`, `path`, model `score`, matching `rule` and `verdict` for each `url`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lowercased, and the path from
    there to a `?` or `#`. Both are empty for a null URL or one without `://`, which gets the model's prior.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a score
    above `threshold` blocks the URL. Rows are classified independently, so duplicates get identical results.
    Existing columns are preserved unless an added column has the same name. Empty input gives empty output.
    """
    scored_df = _with_host_and_path(df).withColumn(
        "score", with_pushdown_barrier(model.score())
    )
    prediction = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return with_struct_fields(scored_df, _match_longest_rule(rules)).withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _ngrams() -> Column:
    """Hash each character n-gram of `host` and `path`, including start and end markers."""

    def hash_ngrams(col_name: str, size: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), col_name, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}})).")
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(col_name), ngram))

    return F.concat(
        *[
            hash_ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in NGRAM_SIZES
        ]
    )


def _ngram_buckets(n_buckets: int) -> Column:
    """Return the distinct buckets that `HashingTF` assigns to `_ngrams`.

    `HashingTF` matches the SQL `hash` function for numbers, but not for strings.
    """
    return F.array_distinct(
        F.transform(_ngrams(), lambda ngram: F.pmod(F.hash(ngram), F.lit(n_buckets)))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching a row's `host` and `path`, and its `verdict`, using a host suffix lookup."""
    rules_by_host = defaultdict(list)
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        name = host.lower() + path
        rules_by_host[host.lower()].append(
            {"length": len(name), "verdict": verdict, "rule": name, "path": path}
        )
    rule_schema = "struct<length: int, verdict: string, rule: string, path: string>"
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_host)), f"map<string, array<{rule_schema}>>"
    )

    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)
    suffix_rules = [
        F.try_element_at(rule_map, F.substring_index("host", ".", -n))
        for n in range(1, max_labels + 1)
    ]
    host_rules = F.flatten(F.array_compact(F.array(*suffix_rules)))
    longest_match = F.array_max(
        F.filter(host_rules, lambda rule: F.col("path").startswith(rule["path"]))
    )
    return longest_match.dropFields("length", "path")
