"""Filter out text that cannot be duplicated before running the expensive duplicate search.

Each word window is represented by its anchor (minimizer): the half-window n-gram with the smallest
hash. Identical windows have the same anchor, and adjacent windows usually share one. A window whose
anchor occurs in no other document is therefore unique. Hash collisions only cause false positives.

The remaining text is split into short passages by content-defined chunking. Duplicated text thus
produces identical passages, and only those from the first document need to be searched.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sha2, unhex, when

from footfall.llm.arrays import segment_ids, concat_ranges, run_offsets, mix64
from footfall.llm.frames import stored
from footfall.llm.tasks import Columns, slice_batches, map_partitions, map_reduce_groups
from footfall.llm.words import Words, ngram_hashes
from footfall.operators.joins import salted_join
from footfall.runtime.session import shuffle_partitions

# This much text yields about a million anchors, which are compared in memory at once.
TEXT_BYTES_PER_GROUP = 24 * 2**20

_WINDOWS_PER_PASSAGE = 24
# An anchor with more occurrences than this is treated as shared, even within a single doc_id.
_MAX_REPEATS = 64
_ANCHORS_SCHEMA = (
    "anchor int, doc_id bigint, start int, windows smallint, is_shared boolean"
)
_SPANS_SCHEMA = "doc_id bigint, span bigint"
_PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, n_words int, text string"
)
_LOW_32_MASK = 2**32 - 1


def find_shared_passages(
    texts: DataFrame, window: int, text_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(originals, duplicates)``: passages covering every window that occurs under multiple ids.

    ``texts`` must have non-null ``doc_id``, ``text_hash`` and ``text``; ``text_bytes`` is its total
    text size. Passages have the same columns, with ``text`` holding the ``n_words`` words from word
    offset ``start``, joined by single spaces. A duplicate is a passage that also occurs under a
    smaller id, and is returned without its text. The originals are distinct.
    """
    groups = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_GROUP),
        shuffle_partitions(texts.sparkSession),
    )
    # A record's target group depends on its neighbours, so a retried task must see the same row order.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    spans = map_reduce_groups(
        sorted_texts,
        partial(_emit_anchors, window, groups),
        _ANCHORS_SCHEMA,
        _find_shared_spans,
        _SPANS_SCHEMA,
    )
    with_spans = texts.join(
        stored(spans.groupBy("doc_id").agg(collect_set("span").alias("spans"))),
        "doc_id",
    )
    digest = unhex(sha2("text", 256))
    passages = stored(
        map_partitions(
            with_spans, partial(_extract_passages, window), _PASSAGES_SCHEMA
        ).withColumn("digest", digest)
    )

    digest_stats = stored(
        passages.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    is_original = col("doc_id") == col("first_id")
    classified = stored(
        salted_join(passages, digest_stats, ["digest"], "copies").select(
            "doc_id",
            "text_hash",
            "start",
            "n_words",
            when(is_original, col("text")).alias("text"),
            "copies",
        )
    )
    # Duplicate input rows repeat an original. Passages that occur only once can skip the deduplication shuffle.
    original_rows = classified.dropna()
    is_unique = col("copies") == 1
    originals = original_rows.filter(is_unique).unionByName(
        original_rows.filter(~is_unique).distinct()
    )
    return stored(originals.drop("copies")), classified.filter(
        col("text").isNull()
    ).drop("text", "copies")


def _emit_anchors(
    window: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Emit one record for each run of consecutive ``windows`` with the same anchor."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        rows, starts = words.windows(window)
        if not len(rows):
            continue
        anchor_words = (window + 1) // 2
        candidates = ngram_hashes(words.hashes(), anchor_words)
        anchor_positions = _sliding_argmin(candidates, window - anchor_words + 1)[
            starts
        ]
        runs = run_offsets(anchor_positions)
        rows = rows[runs[:-1]]
        starts = starts[runs[:-1]]
        anchors = candidates[anchor_positions[runs[:-1]]]
        doc_ids = batch["doc_id"].to_numpy()[rows]

        # If an anchor is already shared within this batch, only one record has to reach its group to
        # flag matches from other tasks. Salt the rest so that a very common passage causes no skew.
        is_shared, is_first = _flag_shared_anchors(
            anchors, doc_ids, np.zeros(len(anchors), bool)
        )
        salt = np.where(is_shared & ~is_first, doc_ids + starts, 0)
        yield (
            mix64(anchors + salt.view(np.uint64)) % np.uint64(groups),
            {
                "anchor": anchors.astype(np.int32),
                "doc_id": doc_ids,
                "start": starts - words.first_words[rows],
                "windows": np.diff(runs),
                "is_shared": is_shared,
            },
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    keys = (hashes & ~np.uint64(_LOW_32_MASK)) | np.arange(len(hashes), dtype=np.uint64)
    min_keys = keys[: len(keys) - width + 1].copy()
    for shift in range(1, width):
        np.minimum(min_keys, keys[shift : shift + len(min_keys)], out=min_keys)
    return min_keys.view(np.int64) & _LOW_32_MASK


def _flag_shared_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: records whose anchor is shared or ``known_shared``, and each anchor's first record."""
    order = np.argsort(anchors)
    runs = run_offsets(anchors[order])
    run_ids = np.empty(len(order), np.int64)
    run_ids[order] = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    first_indices = order[runs[:-1]][run_ids]
    is_shared = np.diff(runs) > _MAX_REPEATS
    is_shared[run_ids[known_shared | (doc_ids != doc_ids[first_indices])]] = True
    return is_shared[run_ids], first_indices == np.arange(len(order))


def _find_shared_spans(records: pa.Table) -> Columns:
    """Return the runs of windows with shared anchors, packing each run's start and length into one integer."""
    anchors, doc_ids, starts, window_counts, known_shared = (
        column.to_numpy() for column in records.columns
    )
    is_shared, _ = _flag_shared_anchors(anchors, doc_ids, known_shared)
    return {
        "doc_id": doc_ids[is_shared],
        "span": starts[is_shared].astype(np.int64) << 32 | window_counts[is_shared],
    }


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        rows = segment_ids(batch["spans"].value_lengths().to_numpy())
        span_starts, window_counts = np.divmod(
            batch["spans"].flatten().to_numpy(), 2**32
        )
        # Different texts with the same id get each other's spans, which may be out of bounds.
        window_counts = np.clip(
            np.diff(words.first_words)[rows] - window + 1 - span_starts,
            0,
            window_counts,
        )
        starts = np.flatnonzero(
            np.bincount(
                concat_ranges(words.first_words[rows] + span_starts, window_counts)
            )
        )

        prefixes = words._replace(
            starts=words.starts[starts], ends=words.ends[starts + min(window, 2) - 1]
        )
        is_boundary = (prefixes.hashes() % _WINDOWS_PER_PASSAGE == 0) | (
            np.diff(starts, prepend=-2) > 1
        )
        boundaries = np.flatnonzero(is_boundary | np.isin(starts, words.first_words))
        starts, lengths = (
            starts[boundaries],
            np.diff(boundaries, append=len(starts)) + window - 1,
        )
        rows = np.searchsorted(words.first_words, starts, "right") - 1
        content, byte_ranges = words.content.tobytes(), zip(
            words.starts[starts], words.ends[starts + lengths - 1]
        )
        yield {
            **{name: batch[name].take(rows) for name in ("doc_id", "text_hash")},
            "start": starts - words.first_words[rows],
            "n_words": lengths,
            "text": [
                b" ".join(content[start:end].split()) for start, end in byte_ranges
            ],
        }
