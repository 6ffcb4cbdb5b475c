"""Load byte-level BPE vocabularies and tokenise batches of texts, caching the encoding of each distinct word."""

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from paytally.llm.batches import to_binary_array, flatten_bytes

# Pre-tokenisation regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 48 * 2**20
_BYTES_PER_ENTRY = 130


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. The file is read on the driver, so executors don't need it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file, where each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces where ``SPLIT_PATTERN`` always starts a pre-token.

    These are spaces followed by a non-whitespace character. In UTF-8, whitespace starts with a byte up to
    0x20, with 0xC2, or with 0xE1 to 0xE3.
    """
    next_bytes = data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: len(next_bytes)] = (
        (data[:-1] == 0x20)
        & (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    is_start[offsets[1:] - 1] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class CachedWordEncoder:
    """Encodes texts using a size-limited word cache. ``encode_words`` must split by ``SPLIT_PATTERN``."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _learn(self, words: list[bytes]) -> None:
        for word, token_ids in zip(
            words, self._encode_words([word.decode() for word in words])
        ):
            self._known[word] = np.array(token_ids, "<i4").tobytes()
            self._known_bytes += len(word) + 4 * len(token_ids) + _BYTES_PER_ENTRY

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        data, offsets = flatten_bytes(texts)
        starts = _word_starts(data, offsets)
        dict_encoded = to_binary_array(data, starts).dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in words if word not in self._known])
        id_bytes, id_offsets = flatten_bytes(
            pa.array(list(map(self._known.get, words)), pa.binary()).take(
                dict_encoded.indices
            )
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(starts, offsets)] // 4, id_bytes.view("<i4")
        )
