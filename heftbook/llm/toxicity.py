"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heftbook.llm.batches import annotate, make_text_udf
from heftbook.llm.columns import temp_column_name
from heftbook.llm.sampling import training_sample
from heftbook.llm.toxicity_features import N_FOLDS, Lexicon
from heftbook.session import materialize

_FEATURES_SCHEMA = "features array<double>"
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a class prior and, given enough training data, a lexicon, GBT model and calibrator."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 100_000,
        n_trees: int = 20,
    ) -> Self:
        """Fit on up to `max_examples` rows of `docs_df` (`doc_id`, `text`) labelled in `labels_df` (`doc_id`, `toxic`).

        Labels are 0 or 1. There is no built-in word list: a lexicon of at most `max_terms` terms is learned
        from the examples, in whatever languages they contain. The trees are trained on four fifths of the
        examples, and the remaining fifth is used for calibration if it contains both classes.

        Null ids and labels are skipped, and a document with multiple labels is toxic if any of them is 1.
        Rows with the same id are deduplicated to one example, keeping the lexicographically smallest text.
        If the training split does not contain both classes, the model scores every text with the fraction
        of toxic examples, or 0 if there are no examples.
        """
        examples_df = materialize(_sample_examples(docs_df, labels_df, max_examples))
        counts = (
            examples_df.groupBy("label", (F.col("fold") == 0).alias("calibrates"))
            .count()
            .collect()
        )
        toxic_share = sum(label * n for label, _, n in counts) / max(
            sum(n for *_, n in counts), 1
        )
        n_calibration_labels = sum(is_calibration for _, is_calibration, _ in counts)
        if len(counts) - n_calibration_labels < 2:
            return cls(toxic_share)

        lexicon = Lexicon.fit(examples_df, toxic_share, max_terms)
        features_df = annotate(
            examples_df, lexicon.features, _FEATURES_SCHEMA, "text", "fold"
        ).drop("text")
        # The sample is bounded, with a dozen values per row. One sorted partition makes training fast and reproducible.
        vectors_df = materialize(
            features_df.repartition(1).sortWithinPartitions(*features_df.columns)
        )
        vectors_df = vectors_df.withColumn("features", array_to_vector("features"))
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=3,
            maxBins=128,
            minInstancesPerNode=3,
            stepSize=0.2,
            seed=0,
        )
        gbt_model = gbt.fit(vectors_df.filter("fold != 0"))
        if n_calibration_labels < 2:
            return cls(toxic_share, lexicon, gbt_model)
        calibration_df = _tree_scores(
            gbt_model, vectors_df.filter("fold = 0"), "features"
        )
        return cls(
            toxic_share, lexicon, gbt_model, IsotonicRegression().fit(calibration_df)
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each `text`, taken as a whole, is toxic.

        Null and empty texts have all-zero features and are scored normally. Rows are scored independently,
        so duplicate rows get the same score and no shuffle is needed. An existing `score` column is replaced
        and other columns are preserved. Empty input yields empty output.
        """
        if self.trees is None:
            return docs_df.withColumn("score", F.lit(float(self.toxic_share)))
        temp_col = temp_column_name()
        features = make_text_udf(
            self.lexicon.features, _FEATURES_SCHEMA
        ).asNondeterministic()("text")["features"]
        scored_df = _tree_scores(
            self.trees,
            docs_df.drop("score").withColumn(temp_col, array_to_vector(features)),
            temp_col,
        )
        if self.calibration is None:
            return scored_df.withColumnRenamed(temp_col, "score")
        params = {
            self.calibration.featuresCol: temp_col,
            self.calibration.predictionCol: "score",
        }
        return self.calibration.transform(scored_df, params).drop(temp_col)


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (`text`, `label`, `fold`) rows. Folds are assigned by text suffix hash, so duplicates mostly share one."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    )
    sample_df = training_sample(
        doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
    )
    fold = F.pmod(F.xxhash64(F.right("text", F.lit(200))), F.lit(N_FOLDS))
    texts_df = docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    deduped_df = texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduped_df.select("text", "label", fold.alias("fold")).coalesce(
        ceil(max_examples / _EXAMPLES_PER_TASK)
    )


def _tree_scores(
    gbt_model: GBTClassificationModel, df: DataFrame, features_col: str
) -> DataFrame:
    """Replace the feature vectors in `features_col` with the GBT model's uncalibrated scores."""
    probability_col = temp_column_name()
    params = {
        gbt_model.featuresCol: features_col,
        gbt_model.probabilityCol: probability_col,
    }
    scored_df = gbt_model.transform(
        df, {**params, gbt_model.rawPredictionCol: "", gbt_model.predictionCol: ""}
    )
    return scored_df.withColumn(
        features_col, vector_to_array(F.col(probability_col))[1]
    ).drop(probability_col)
