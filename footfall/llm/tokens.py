"""Encode text to token ids using a ``tokenizers`` file, caching the encoding of each distinct word."""

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import strings_from_buffers, utf8_bytes

TOKEN_ID = np.dtype("<u4")
WORD_CACHE_SIZE = 2**19

_WORDS_PER_CALL = 2**14
_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
# In UTF-8, every whitespace or control character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Plain byte-level BPE never merges across the start of a word or the end of a run of letters.
    Texts are split at those boundaries, and the ids of recently seen words are cached. Any other
    kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null."""
        content, offsets = utf8_bytes(texts)
        split_offsets = self._cuts(texts, content, offsets)
        words = strings_from_buffers(content, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        self._learn([word for word in distinct_words if word not in self._known])
        encoded = list(map(self._known.__getitem__, distinct_words))
        if len(self._known) > WORD_CACHE_SIZE or not self._splits_at_words:
            self._known = dict(zip(distinct_words, encoded))
        id_bytes, word_offsets = utf8_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        bounds = word_offsets[np.searchsorted(split_offsets, offsets)]
        return [
            id_bytes[start:end].view(TOKEN_ID)
            for start, end in pairwise(bounds.tolist())
        ]

    def _cuts(
        self, texts: pa.Array, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._splits_at_words:
            is_letter = _ASCII_LETTERS[content]
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
            spaces = np.flatnonzero(content[:-1] == ord(" "))
            is_boundary[
                spaces[~np.isin(content[spaces + 1], _WHITESPACE_LEAD_BYTES)]
            ] = True
            for token in self._added_tokens:
                contains_token = pc.match_substring(texts, token).fill_null(False)
                for row in np.flatnonzero(contains_token):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: list[str]) -> None:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, TOKEN_ID).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * TOKEN_ID.itemsize
            )
            self._known.update(
                zip(
                    batch,
                    (id_bytes[start:end] for start, end in pairwise(bounds.tolist())),
                )
            )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return one shared encoder per Python worker, so that its word cache is reused across tasks."""
    return Encoder(definition)
