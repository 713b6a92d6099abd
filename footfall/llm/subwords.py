"""Word tokenization and hashed character n-grams. N-grams are computed once per distinct word."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import lengths_to_offsets, utf8_bytes

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


class WordLists(NamedTuple):
    """Dictionary-encoded words that contain a letter, lowercased and stripped of surrounding punctuation."""

    distinct: pa.Array
    occurrences: np.ndarray
    """Each word's index into ``distinct``, concatenated across all texts."""
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordLists":
        tokens = pc.utf8_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), string.punctuation
        ).dictionary_encode()
        word_ids = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        has_letter = pc.match_substring_regex(normalized.dictionary, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_positions = np.flatnonzero(has_letter[word_ids])
        offsets = np.searchsorted(
            valid_positions, lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
        return cls(normalized.dictionary, word_ids[valid_positions], offsets)


class Subwords(NamedTuple):
    """Hashed character n-grams of words, with each word padded by a space on both sides."""

    buckets: np.ndarray
    """Hash bucket of each n-gram, indexed by size and start position. Bucket 0 means no n-gram."""
    offsets: np.ndarray
    bits: int

    @classmethod
    def of(cls, words: pa.Array, ngram_sizes: Sequence[int], bits: int) -> "Subwords":
        padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        lengths = pc.utf8_length(padded).to_numpy()
        offsets = lengths_to_offsets(lengths)
        concatenated = utf8_bytes(padded)[0].tobytes().decode() + " " * max(ngram_sizes)
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        remaining_chars = (
            np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        ).astype(np.int32)
        hashes = np.zeros(offsets[-1], np.uint32)
        buckets = []
        for size in range(1, max(ngram_sizes) + 1):
            hashes ^= hashes >> 15
            hashes += code_points[size - 1 : size - 1 + len(hashes)]
            hashes *= _ODD_MULTIPLIER
            if size in ngram_sizes:
                buckets.append((hashes >> (32 - bits)) * (remaining_chars >= size))
        return cls(np.stack(buckets), offsets, bits)

    def counts(self) -> np.ndarray:
        """Return the number of n-grams in each word."""
        return np.add.reduceat(
            (self.buckets > 0).sum(axis=0, dtype=np.int32), self.offsets[:-1]
        )

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the bucket values of each word's n-grams. ``bucket_values[0]`` must be zero."""
        return np.add.reduceat(
            sum(bucket_values.take(row) for row in self.buckets), self.offsets[:-1]
        )

    def scatter(self, word_values: np.ndarray) -> np.ndarray:
        """Add each word's value to the buckets of its n-grams, and return the per-bucket sums."""
        char_values = np.repeat(word_values.astype(float), np.diff(self.offsets))
        sums = sum(np.bincount(row, char_values, 2**self.bits) for row in self.buckets)
        sums[0] = 0
        return sums
