"""Byte-level BPE tokenisation using a sentencepiece model built directly from a tiktoken rank file.

Both libraries repeatedly merge the adjacent pair that forms the highest-priority token, leftmost first.
A sentencepiece model with one character per byte, scores equal to negative ranks and no normalisation
therefore encodes a pre-token exactly as tiktoken does.
"""

import codecs
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    slices,
    iter_text_slices,
    clean_text,
)
from paytally.llm.vocabularies import SPLIT_PATTERN, CachedWordEncoder, read_ranks

# Map byte b to the letter U+0100 + b, since sentencepiece treats nothing in this range specially.
_LETTERS = "".join(chr(0x100 + byte) for byte in range(256))
_LETTER_TO_BYTE = {ord(letter): byte for byte, letter in enumerate(_LETTERS)}

# Field numbers and enum values of sentencepiece's protocol buffer messages.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE, _CONTROL_PIECE, _BPE = 2, 3, 2

_SLICE_BYTES = 2**21
_WORD_BATCH_SIZE = 1024


def _bytes_to_letters(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _LETTERS)[0]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_message(
    field_numbers: dict[str, int], **fields: int | float | bytes
) -> bytes:
    return b"".join(
        _encode_field(field_numbers[name], value) for name, value in fields.items()
    )


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece model that uses the ranks as piece ids. Unused ranks become control pieces."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokens = {rank: _bytes_to_letters(token) for token, rank in ranks.items() if token}
    pieces = [
        (
            _encode_message(
                _PIECE_FIELDS, piece=tokens[rank].encode(), score=float(-rank)
            )
            if rank in tokens
            else _encode_message(
                _PIECE_FIELDS, piece=b"<unused %d>" % rank, type=_CONTROL_PIECE
            )
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(_encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE))
    trainer_spec = _encode_message(
        _TRAINER_FIELDS, model_type=_BPE, vocab_size=len(pieces), unk_id=len(pieces) - 1
    )
    normalizer_spec = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    vocabulary = b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return vocabulary + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


def load_model(rank_file: str) -> bytes:
    return serialise_model(read_ranks(rank_file))


class Codec:
    """Tokeniser loaded from a serialised model inside a task. Ids starting at ``size`` decode to ``special_tokens``."""

    def __init__(self, model: bytes, special_tokens: Sequence[str] = ()):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.size = self._processor.unk_id()
        pieces = self._processor.id_to_piece(list(range(self.size)))
        self._whole_tokens = {
            piece: [token_id] for token_id, piece in enumerate(pieces)
        }
        tokens = [
            (
                None
                if piece.isascii()
                else piece.translate(_LETTER_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
        tokens += [*map(str.encode, special_tokens), None]
        self._tokens = pa.array(tokens, pa.binary()).fill_null(
            "\N{REPLACEMENT CHARACTER}".encode()
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            split_words = list(
                map(self._split, words[start : start + _WORD_BATCH_SIZE])
            )
            mapped_pre_tokens = [
                _bytes_to_letters(pre_token.encode())
                for pre_tokens in split_words
                for pre_token in pre_tokens
            ]
            # A pre-token found in the vocabulary encodes as one token, even if no sequence of merges produces it.
            ids = map(
                self._whole_tokens.get,
                mapped_pre_tokens,
                self._processor.encode(mapped_pre_tokens, num_threads=1),
            )
            for pre_tokens in split_words:
                yield (
                    next(ids)
                    if len(pre_tokens) == 1
                    else list(chain.from_iterable(islice(ids, len(pre_tokens))))
                )

    def encoder(self) -> CachedWordEncoder:
        return CachedWordEncoder(self._encode_words)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_bytes(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return to_binary_array(
            data,
            offsets[
                counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenise ``text`` into a ``token_ids`` column, without a shuffle.

    Special token strings are encoded as plain text. Null or empty text produces no ids, and text is never truncated.
    Duplicate rows get identical results, empty input returns no rows, and an existing ``token_ids`` is overwritten.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Codec(model).encoder()
        for texts in batches:
            yield from map(encoder.encode, iter_text_slices(texts, _SLICE_BYTES))

    return docs.withColumn("token_ids", encode(clean_text()))


def decode_tokens(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary because a truncated list may end mid-character.

    A null list decodes to empty bytes, and a null or unknown id to U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for id_lists in batches:
            yield from map(
                codec.decode, slices(id_lists, id_lists.value_lengths().to_numpy())
            )

    ids = F.coalesce(
        F.col("token_ids").try_cast("array<int>"), F.array().cast("array<int>")
    )
    return df.withColumn("decoded", decode(ids))
