"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Corpus and benchmark are normalised the same way: A-Z is lower-cased, and a word is a run of letters,
digits and non-ASCII characters. Every word n-gram (window) of every benchmark item becomes a pattern,
so a document is scanned once per automaton rather than once per item. The corpus is never shuffled.
"""

import math
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    strings_from_buffers,
    segment_ids,
    concat_ranges,
    utf8_bytes,
)
from footfall.llm.automaton import NO_WORD, Automaton
from footfall.llm.frames import stored, text_or_empty
from footfall.llm.tasks import Columns, with_computed_columns
from footfall.llm.words import Words

WINDOW_WORDS = 10
# In each Python worker, an automaton uses 16 bytes per word of each window: about 25 times its text size.
AUTOMATON_TEXT_BYTES = 2**23

_HIT_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in _HIT_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hits {_HITS_TYPE}, item_ids array<string>"
)
# Normalisation maps bytes one to one, which preserves word offsets in the original text.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap.

    Adds ``n_words``; ``hits``, the merged spans of matching windows, as half-open word and code point
    ranges in the original text; ``n_hit``, the number of words in those spans; and ``item_ids``, the
    distinct ids of the matched items, sorted as strings.

    An item shorter than a window counts as one window, and an item with no words matches nothing.
    Items with a null id produce hits but are omitted from ``item_ids``. ``doc_id`` is not used.

    Args:
        fields: The columns of ``benchmark`` to search for, such as a question and its answer.
        automaton_text_bytes: How much benchmark text to broadcast at once. A larger benchmark is
            hash-partitioned into shards of about this size, each requiring its own pass over the corpus.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = explode(array_compact(array(*fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / automaton_text_bytes)

    annotated = docs.withColumns(
        {"hits": array().cast(_HITS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        scan = partial(
            _scan,
            docs.sparkSession.sparkContext.broadcast(shard_items.toArrow()),
            window,
        )
        scan_input = stored(annotated) if shard else annotated
        annotated = with_computed_columns(
            scan_input, scan, _CONTAMINATION_SCHEMA, text_or_empty(), "hits", "item_ids"
        )
    return annotated


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, unchanged."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(col("n_hit") == 0).select("row.*")


class _Benchmark(NamedTuple):
    """An automaton over the windows of benchmark items, with an inverted index from nodes to items."""

    vocabulary: pa.Array
    automaton: Automaton
    window_nodes: np.ndarray
    """The terminal node of each window, sorted ascending."""
    window_items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Benchmark":
        words = _normalize_words(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        word_counts = np.diff(words.first_words)
        window_lengths = np.minimum(word_counts, window)
        window_counts = word_counts - window_lengths + (word_counts > 0)
        item_indices = segment_ids(window_counts)
        starts = concat_ranges(words.first_words[:-1], window_counts)
        automaton, nodes = Automaton.build(
            encoded.indices.to_numpy(), starts, window_lengths[item_indices]
        )
        order = np.argsort(nodes)
        return cls(
            encoded.dictionary,
            automaton,
            nodes[order],
            item_indices[order],
            items["item_id"].combine_chunks(),
        )

    def items_at(self, nodes: np.ndarray) -> list[str]:
        """Return the ids of the items with a window that ends at any of ``nodes``."""
        starts, ends = (
            np.searchsorted(self.window_nodes, np.unique(nodes), side)
            for side in ("left", "right")
        )
        return (
            self.item_ids.take(
                np.unique(self.window_items[concat_ranges(starts, ends - starts)])
            )
            .drop_null()
            .to_pylist()
        )


@lru_cache(maxsize=1)
def _get_cached_benchmark(items: Broadcast, window: int) -> _Benchmark:
    """Build the automaton once per Python worker, so only the raw items need to be broadcast."""
    return _Benchmark.of(items.value, window)


def _normalize_words(texts: pa.Array) -> Words:
    content, offsets = utf8_bytes(texts)
    return Words.of(strings_from_buffers(_NORMALIZATION_TABLE[content], offsets))


def _scan(
    items: Broadcast, window: int, texts: pa.Array, hits: pa.Array, item_ids: pa.Array
) -> Columns:
    """Match the windows of ``items`` and merge the results with ``hits`` and ``item_ids`` from earlier passes.

    The automaton scans all texts as one stream of word ids, with a separator after each text.
    """
    benchmark = _get_cached_benchmark(items, window)
    words = _normalize_words(texts)
    word_ids = (
        pc.index_in(words.strings(), benchmark.vocabulary).fill_null(NO_WORD).to_numpy()
    )
    starts, ends, nodes = benchmark.automaton.find(
        np.insert(word_ids, words.first_words[1:], NO_WORD)
    )
    text_offsets = words.first_words + np.arange(len(texts) + 1)

    order = np.argsort(starts)
    matched_ids = item_ids.to_pylist()
    bounds = np.searchsorted(starts[order], text_offsets)
    for row in np.flatnonzero(np.diff(bounds)):
        matched_ids[row] = sorted(
            {
                *matched_ids[row],
                *benchmark.items_at(nodes[order[bounds[row] : bounds[row + 1]]]),
            }
        )

    previous_hits = hits.flatten()
    shifts = text_offsets[segment_ids(hits.value_lengths().to_numpy())]
    starts, ends = _merge_spans(
        np.append(starts, previous_hits.field("first_word").to_numpy() + shifts),
        np.append(ends, previous_hits.field("end_word").to_numpy() + shifts),
    )
    rows = np.searchsorted(text_offsets, starts, "right") - 1
    return {
        "n_words": np.diff(words.first_words),
        "n_hit": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        "hits": _locate_spans(
            texts, words, rows, starts - text_offsets[rows], ends - text_offsets[rows]
        ),
        "item_ids": matched_ids,
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = starts > np.append(-1, ends)[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _locate_spans(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Return each text's word spans together with their code point offsets in the original text."""
    continuation_bytes = np.flatnonzero((words.content & 0xC0) == 0x80)
    text_starts = utf8_bytes(texts)[1][rows] + rows
    first_words = words.first_words[rows]
    byte_offsets = np.stack(
        [
            text_starts,
            words.starts[first_words + starts],
            words.ends[first_words + ends - 1],
        ]
    )
    char_base, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        pa.array(values, pa.int32())
        for values in (starts, ends, char_starts - char_base, char_ends - char_base)
    ]
    list_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, _HIT_FIELDS)
    )
