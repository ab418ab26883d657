"""Reports over a corpus directory containing the Parquet tables `documents`, `benchmark` and `labels`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.llm.decontamination import find_contamination
from heftbook.llm.jaccard_join import JaccardJoin
from heftbook.llm.language_id import LanguageModel
from heftbook.llm.licenses import scan_licenses
from heftbook.llm.packing import pack_documents
from heftbook.llm.substring_dedup import remove_repeated_passages
from heftbook.llm.tokenizing import Encoder
from heftbook.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on word 5-grams)."""
    return JaccardJoin(_read_texts(spark, corpus_dir)).classes()


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's removed word count and remaining-text hash after deduplicating 13-word windows."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduped_df = remove_repeated_passages(_read_texts(spark, corpus_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words per document match 10-word benchmark windows, with a hash of the matched item ids."""
    return find_contamination(
        _read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's base license labels (exact phrase matches) and all labels, including template matches."""
    positions = F.col("phrases")["start_word"]
    base_labels = F.col("phrases")["label"]
    return scan_licenses(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_labels)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's predicted language. A quarter of the documents are held out from training."""
    is_held_out = _fold_id(4) == 2
    model = LanguageModel.fit(
        read_table(spark, corpus_dir, "documents").filter(~is_held_out)
    )
    return model.identify(_read_texts(spark, corpus_dir)).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    packed_df = pack_documents(
        _read_texts(spark, corpus_dir), Encoder.from_file(TOKENIZER_FILE)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction. A fifth of the documents are held out from training."""
    docs_df = _read_texts(spark, corpus_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = fit_toxicity(docs_df, read_table(spark, corpus_dir, "labels")).score(
        docs_df
    )
    return scored_df.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_toxicity(docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
    """Fit the model used by `toxicity_report`, excluding the documents held out for evaluation."""
    return ToxicityModel.fit(docs_df, labels_df.filter(_fold_id(5) != 0))


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
