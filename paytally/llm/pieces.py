"""Tokenise documents and split them into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from paytally.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    positions_within_groups,
    iter_text_slices,
    clean_text,
)
from paytally.llm.vocabularies import SPLIT_PATTERN

_SLICE_BYTES = 2**21
# Very long whitespace pre-tokens cause a stack overflow in tiktoken, so they are split out beforehand.
_LONG_WHITESPACE_CHARS = 50_000
_LONG_WHITESPACE_PATTERN = rf"(?<!\s)(\s{{{_LONG_WHITESPACE_CHARS},}})(?!\S)"


class _Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._texts = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _blanks(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def encode(self, text: str, end_id: int) -> np.ndarray:
        parts = (
            regex.split(_LONG_WHITESPACE_PATTERN, text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        encodings = (
            self._blanks if index % 2 else self._texts for index in range(len(parts))
        )
        token_ids = [
            encoding.encode_to_numpy(part, disallowed_special=())
            for encoding, part in zip(encodings, parts)
        ]
        return np.concatenate([*token_ids, np.uint32([end_id])], dtype="<u4")


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    token_counts = np.fromiter(map(len, token_ids), np.int64)
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = positions_within_groups(piece_counts)
    end_offsets = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(end_offsets, capacity)
    position_columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": end_offsets - lengths,
    }
    return pa.record_batch(
        position_columns
        | {
            "length": lengths,
            "ids": to_binary_array(
                np.concatenate(token_ids), counts_to_offsets(lengths)
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian 32-bit integers). Null or empty text produces one piece containing ``end_id``. Special-token
    strings are encoded as plain text, so a document cannot inject a boundary. Duplicate rows each produce
    their own pieces. No shuffle is required.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks)
        for batch in filter(len, batches):
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids = [encoder.encode(text, end_id) for text in texts.to_pylist()]
                yield _build_piece_batch(
                    batch["doc_id"].slice(row_offset), token_ids, capacity
                )
                row_offset += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts_df = docs.select("doc_id", clean_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )
