"""Split batches of texts into words and word n-grams, represented as arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from paytally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    positions_within_groups,
)

# 2**64 divided by the golden ratio, the standard constant for multiplicative (Fibonacci) hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words in a batch. ``counts`` has one entry per text; the other arrays have one per word, in text order."""

    counts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def ngrams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every n-gram within each text.

        With ``keep_short``, a text with fewer than ``n`` words yields a single n-gram of all its words.
        """
        positions = positions_within_groups(self.counts)
        remaining = np.repeat(self.counts, self.counts) - positions
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes *= HASH_MULTIPLIER
            hashes[:-offset] += self.hashes[offset:] * (remaining[:-offset] > offset)
        start_indices = np.flatnonzero(
            (remaining >= n) | (keep_short & (positions == 0))
        )
        return hashes[start_indices], start_indices

    def in_repeats(self, n: int) -> np.ndarray:
        """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
        hashes, start_indices = self.ngrams(n)
        ngram_ids = (
            pa.array(hashes + self.owners[start_indices].astype(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        duplicate_starts = start_indices[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(self.hashes), bool)
        for offset in range(n):
            covered[duplicate_starts + offset] = True
        return covered


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    dict_encoded = to_binary_array(
        data[in_word], counts_to_offsets(lengths)
    ).dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        counts,
        np.repeat(np.arange(len(texts)), counts),
        hashes[dict_encoded.indices.to_numpy()],
        starts,
        lengths,
    )
