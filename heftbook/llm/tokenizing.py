"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heftbook.llm.batches import arrow_schema, iter_slices

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Encoder:
    """Encode text as token ids using a `tokenizers` JSON config, without adding special tokens.

    Plain byte-level BPE uses tiktoken, which produces the same ids about four times as fast. Any
    other config, and any text containing an added token, falls back to `tokenizers`.
    """

    def __init__(self, config_json: str):
        self._definition = config_json

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Self:
        """Load a config from `directory` (default: $TOKENIZER_DIR). Tasks receive its contents, not its path."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def __getstate__(self) -> dict[str, str]:
        """Pickle only the config; each task builds its own tokenizers."""
        return {"_definition": self._definition}

    def encode(self, text: str) -> np.ndarray:
        fast_encoder, added_tokens = self._quick
        if fast_encoder is not None and not any(
            token in text for token in added_tokens
        ):
            # tiktoken's regex engine fails on a run of a million spaces; fall back to `tokenizers`.
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tuple[tiktoken.Encoding | None, list[str]]:
        config = json.loads(self._definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_bpe(config):
            return None, added_tokens
        # The vocabulary represents printable bytes as themselves and all other bytes as code points starting at 256.
        unprintable = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or chr(byte) == " "
        ]
        codepoint_to_byte = dict(enumerate(unprintable, start=256))
        vocabulary = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        fast_encoder = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return fast_encoder, added_tokens


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether a config is byte-level BPE with no extra processing and with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extra_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if any(
        [*extra_options, config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    ):
        return False
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def tokenize_into_pieces(
    docs_df: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and return the pieces as `PIECES_SCHEMA` rows.

    Only documents longer than `capacity` tokens are split. Every piece has exactly `capacity` tokens except
    the first, which may be shorter. `start` is the piece's token offset in the document, and `ids` holds
    little-endian 32-bit token ids.

    Null or empty text yields only the EOS token. Every row is treated as a document, even if its `doc_id`
    is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a piece needs room for at least one token")
    schema = arrow_schema(PIECES_SCHEMA)

    def iter_pieces(doc_id: int | None, text: str | None) -> Iterator[dict]:
        token_ids = np.append(encoder.encode(text or ""), eos_id).astype("<u4")
        first_end = (len(token_ids) - 1) % capacity + 1
        for piece_idx, (start, end) in enumerate(
            pairwise([0, *range(first_end, len(token_ids) + 1, capacity)])
        ):
            yield dict(
                zip(
                    schema.names,
                    (
                        doc_id,
                        piece_idx,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    ),
                )
            )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                pieces = [
                    piece
                    for doc in batch[row_slice].to_pylist()
                    for piece in iter_pieces(**doc)
                ]
                yield pa.RecordBatch.from_pylist(pieces, schema)

    return docs_df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECES_SCHEMA
    )
