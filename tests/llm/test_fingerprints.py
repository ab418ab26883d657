"""Tests for content-defined chunk fingerprints against a byte-by-byte reference chunker."""

import pytest
import xxhash
from pyspark.sql import functions as F

from heftbook.llm.fingerprints import (
    GEAR,
    Chunking,
    fingerprint_to_hex,
    containment,
    fingerprint,
)
from tests.inputs import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    collect_sorted_by_id,
    generate_words,
    add_extra_columns,
)


def chunks(text, sizes):
    chunk, rolling_hash = bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        base_threshold = 2**16 // sizes.normal
        is_boundary = rolling_hash < (
            base_threshold // 4 if len(chunk) < sizes.normal else base_threshold * 4
        )
        if len(chunk) == sizes.longest or len(chunk) >= sizes.shortest and is_boundary:
            yield bytes(chunk)
            chunk, rolling_hash = bytearray(), 0
    if chunk:
        yield bytes(chunk)


def compute_containment(spark, pairs):
    pairs_df = make_df(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            containment(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]


@pytest.mark.parametrize("sizes", [Chunking(), Chunking(64, 256, 300)])
def test_chunks_match_per_document_rolling_hash_reference(spark, sizes):
    texts = [
        " ".join(generate_words(seed, length))
        for seed, length in enumerate([1, 2, 3, 50, 50, 10_000])
    ] + EDGE_CASE_TEXTS

    rows = collect_sorted_by_id(
        make_documents_df(spark, texts * 2).select(
            "doc_id", fingerprint("text", sizes).alias("chunks")
        )
    )

    def pack_hash_and_length(chunk):
        return xxhash.xxh3_64_intdigest(chunk) >> 13 << 12 | len(chunk)

    assert [row.chunks for row in rows] == [
        sorted(set(map(pack_hash_and_length, chunks(text, sizes)))) for text in texts
    ] * 2


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = " ".join(generate_words(1, 3_000))
    unrelated = " ".join(generate_words(2, 3_000))
    two_thirds = text[: 2 * len(text) // 3]

    scores = compute_containment(
        spark,
        [
            (text, candidate)
            for candidate in (text, f"é{text}", unrelated + text, two_thirds, unrelated)
        ],
    )

    assert scores == pytest.approx([1, 1, 1, 2 / 3, 0], abs=0.02)


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containment(
        spark, [(None, ""), ("", ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 1, 0, 0, 1]


def test_hex_fingerprints_match_only_for_identical_texts(spark):
    docs_df = add_extra_columns(
        make_documents_df(spark, ["a b", "a b", "a c", None]), "chunks"
    )

    hex_df = docs_df.withColumn(
        "printed", fingerprint_to_hex(fingerprint(F.col("text")))
    )

    first, duplicate, different, empty = (
        row.printed for row in collect_sorted_by_id(hex_df)
    )
    assert (first == duplicate, first == different, len(first), empty) == (
        True,
        False,
        16,
        "",
    )
    assert_extra_columns_preserved(hex_df, "chunks")
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []


def test_rejects_chunk_size_smaller_than_hash_window():
    with pytest.raises(ValueError, match="chunk sizes"):
        Chunking(shortest=8)
