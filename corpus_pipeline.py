"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

A corpus directory contains the Parquet tables `documents`, `labels` and `benchmark`. Every stage except the
last preserves its input columns, regardless of their names. Null and empty texts pass through the deduplication
and decontamination stages unchanged, and empty input produces empty output.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heftbook.llm.decontamination import find_contamination
from heftbook.llm.jaccard_join import drop_near_duplicates
from heftbook.llm.packing import pack_documents
from heftbook.llm.queries import (
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    fit_toxicity,
    read_table,
)
from heftbook.llm.substring_dedup import remove_repeated_passages
from heftbook.llm.tokenizing import Encoder
from heftbook.session import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags.

    Each row is scored on its text only, with null treated as empty. If no label is toxic, all documents are kept.
    """
    scored_df = fit_toxicity(docs, read_table(spark, sf_dir, "labels")).score(
        _pack_other_columns(docs)
    )
    return _unpack_other_columns(
        scored_df.filter(F.col("score") < TOXICITY_THRESHOLD), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    All rows with that id are kept, as are rows with a null id or no words.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, update `n_chars`, and drop fully removed documents.

    Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    deduped_df = remove_repeated_passages(_pack_other_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("others")["n_chars"]
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_other_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Each row is checked on its text only."""
    flagged_df = find_contamination(
        _pack_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_other_columns(flagged_df.filter(~F.col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with a checksum and its position in a 1,024-token sequence.

    Every row is packed, regardless of its id. A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, Encoder.from_file(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes at most
    part of one stage. The final output is kept, and intermediate outputs are deleted once it is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES:
            folder = create_scratch_folder(spark, name)
            if stage is not STAGES[-1][1]:
                cleanup_stack.enter_context(folder)
            stage(spark, docs, sf_dir).write.parquet(folder.path)
            docs = spark.read.parquet(folder.path)
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all non-text columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_other_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(
        *[
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )
