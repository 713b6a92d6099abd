"""Vectorised word splitting for batches of texts, with words stored as byte offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    strings_from_buffers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    utf8_bytes,
)

_CHUNK = 8
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK + 1)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words delimited by ASCII whitespace, indexed consecutively across all texts."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_words: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        content, offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_whitespace = (content == ord(" ")) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts, ends = np.ascontiguousarray(boundaries.reshape(-1, 2).T)
        return cls(content, starts, ends, np.searchsorted(starts, offsets))

    def strings(self) -> pa.Array:
        """Return the words as a string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        return strings_from_buffers(self.content, boundaries).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.content, np.zeros(_CHUNK, np.uint8)])
        chunk_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                chunk_view[starts] & _CHUNK_MASKS[np.minimum(remaining_bytes, _CHUNK)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _ODD_MULTIPLIER)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > _CHUNK)
        extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // _CHUNK
        word_indices = np.repeat(long_words, extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + concat_ranges(1, extra_chunks) * _CHUNK,
                self.ends[word_indices],
            ),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word sliding window within a text."""
        counts = np.maximum(np.diff(self.first_words) - length + 1, 0)
        return segment_ids(counts), concat_ranges(self.first_words[:-1], counts)

    def spelled(self, span_starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of each span of ``lengths`` words, including the whitespace after each word."""
        words = strings_from_buffers(
            self.content, np.append(self.starts, len(self.content))
        )
        content, offsets = utf8_bytes(words.take(concat_ranges(span_starts, lengths)))
        return strings_from_buffers(content, offsets[lengths_to_offsets(lengths)])


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete n-gram of ``length`` consecutive words."""
    num_ngrams = max(len(word_hashes) - length + 1, 0)
    hashes = np.full(num_ngrams, length, np.uint64)
    for shift in range(length):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[shift : shift + num_ngrams]
    return mix64(hashes)
