"""A word-level suffix tree over a corpus, built as independent subtrees that each fit in memory.

As in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011), a hot prefix (one shared by too many
suffixes) is extended until it is no longer hot, and small subtrees are packed into groups. A group's
subtrees are expanded top-down, one word at a time. An internal node that is ``depth`` words deep
is a repeat of at least that length, and its leaves are all its occurrences. Deeper nodes hold
subsets of the same leaves, so the tree is not expanded further: a longer repeat appears as leaves
at consecutive positions, which can be merged into the maximal repeat.

Adjacent suffixes overlap in all but one word. Prefixes are therefore hashed so that adjacent ones
usually collide: their subtrees share a group, and the overlapping words are shuffled only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from footfall.functions.numeric import total
from footfall.llm.arrays import concat_ranges
from footfall.llm.frames import stored
from footfall.llm.tasks import Columns, slice_batches, map_partitions, map_reduce_groups
from footfall.llm.words import Words, ngram_hashes
from footfall.operators.joins import union_by_name
from footfall.runtime.session import shuffle_partitions

GROUP_SUFFIXES = 2**17
# Caps the number of hot prefixes per length, which bounds the lookup table sent to every task.
MAX_HOT_PREFIXES = 2**21

_LEAVES_SCHEMA = "doc_id bigint, text_hash bigint, start int"
_LEAF_BYTES = 32
_PASSAGE_SLICE_BYTES = 2**20
# Many prefixes share a hash. Assigning several hashes to each group keeps group sizes balanced.
_HASHES_PER_GROUP = 2


@dataclass(frozen=True)
class _Partitioning:
    """Assigns suffixes to shuffle groups."""

    depth: int
    groups: int
    max_suffixes: int
    """A prefix hash is hot if more than this many suffixes share it."""
    crowded: dict[int, pa.Table]
    """Hot prefixes by length: hash (``prefix``), count (``suffixes``) and lowest document id (``first_id``)."""

    def prefixes(
        self, words: Words, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each suffix's shortest prefix that is not known to be hot, falling back to its longest.

        Also returns the indices of the suffixes whose prefixes are hot at every length checked so far.
        """
        word_hashes = words.hashes()
        hot_indices = np.arange(len(window_starts))
        prefixes = np.empty(len(window_starts), np.int64)
        for length in _prefix_lengths(self.depth):
            prefixes[hot_indices] = _prefix_hashes(
                word_hashes, window_starts[hot_indices], length, self.depth
            )
            if length not in self.crowded:
                break
            hot_hashes = self.crowded[length]["prefix"].to_numpy()
            hot_indices = hot_indices[_isin_sorted(prefixes[hot_indices], hot_hashes)]
            if not len(hot_indices):
                break
        return prefixes, hot_indices

    def deal(
        self,
        words: Words,
        window_starts: np.ndarray,
        doc_ids: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> np.ndarray:
        """Assign suffixes to groups, returning a two-row array of suffix indices and group ids.

        A prefix that is still hot at full depth cannot be extended. Its leaves are salted across several
        groups, and a leaf from the first document is replicated to each group for comparison.
        """
        prefixes, hot_indices = self.prefixes(words, window_starts)
        assignments = np.stack([np.arange(len(window_starts)), prefixes % self.groups])
        if not len(hot_indices):
            return assignments
        hot_prefixes = self.crowded[self.depth]
        prefix_rows = np.searchsorted(
            hot_prefixes["prefix"].to_numpy(), prefixes[hot_indices]
        )
        num_salts = (
            hot_prefixes["suffixes"].to_numpy()[prefix_rows] // self.max_suffixes + 1
        )
        first_doc_leaves = np.flatnonzero(
            hot_prefixes["first_id"].to_numpy()[prefix_rows] == doc_ids[hot_indices]
        )
        first_doc_leaves = first_doc_leaves[
            np.unique(prefix_rows[first_doc_leaves], return_index=True)[1]
        ]
        replicas = np.repeat(
            assignments[:, hot_indices[first_doc_leaves]],
            num_salts[first_doc_leaves],
            axis=1,
        )
        replicas[1] = (
            replicas[1] + concat_ranges(0, num_salts[first_doc_leaves])
        ) % self.groups
        salt = (doc_ids[hot_indices] % num_salts + doc_offsets[hot_indices]) % num_salts
        assignments[1, hot_indices] = (assignments[1, hot_indices] + salt) % self.groups
        return np.concatenate([assignments, replicas], axis=1)


def find_duplicate_occurrences(
    passages: DataFrame,
    depth: int,
    shuffle_bytes: int,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``start`` of each ``depth``-word window also found in an earlier document.

    Args:
        passages: The original passages from :func:`footfall.llm.shared_passages.find_shared_passages`.
        shuffle_bytes: Approximate size limit per shuffle. Groups are processed in rounds to stay within it.
        group_suffixes: Approximate maximum number of leaves held in one task's memory.
    """
    num_leaves = col("n_words") - depth + 1
    leaf_bytes = octet_length("text") / col("n_words") * depth + _LEAF_BYTES
    num_suffixes, total_bytes = passages.agg(
        total(num_leaves), total(num_leaves * leaf_bytes)
    ).first()
    turns = math.ceil(total_bytes / shuffle_bytes) or 1
    num_groups = max(
        math.ceil(num_suffixes / group_suffixes),
        turns * shuffle_partitions(passages.sparkSession),
    )
    max_suffixes = max(
        num_suffixes // min(num_groups * _HASHES_PER_GROUP, MAX_HOT_PREFIXES),
        math.isqrt(group_suffixes),
    )
    partitioning = _extend_hot_prefixes(
        passages, _Partitioning(depth, num_groups, max_suffixes, {})
    )

    def process_round(turn: int) -> DataFrame:
        map_fn = partial(_emit_suffixes, partitioning, turn, turns)
        return map_reduce_groups(
            passages,
            map_fn,
            f"{_LEAVES_SCHEMA}, text string",
            partial(_find_duplicate_leaves, depth),
            _LEAVES_SCHEMA,
        )

    return union_by_name(stored(process_round(turn)) for turn in range(turns))


def _prefix_lengths(depth: int) -> list[int]:
    """Return the prefix lengths to try. The excess over half the depth doubles, so few passes reach full depth."""
    lengths = (depth // 2 + 2**power for power in range(depth.bit_length()))
    return [*(length for length in lengths if length < depth), depth]


def _prefix_hashes(
    word_hashes: np.ndarray, window_starts: np.ndarray, length: int, depth: int
) -> np.ndarray:
    """Hash each prefix to its minimum n-gram hash (minimizer), which adjacent prefixes usually share.

    At full depth the whole prefix is hashed instead, since a hot hash must identify a single node.
    """
    max_shift = depth // 2 if length < depth else 0
    hashes = ngram_hashes(word_hashes, length - max_shift).view(np.int64)
    return reduce(
        np.minimum, (hashes[window_starts + shift] for shift in range(max_shift + 1))
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def _extend_hot_prefixes(
    passages: DataFrame, partitioning: _Partitioning
) -> _Partitioning:
    """Extend and recount hot prefixes over all passages until none is hot or full depth is reached."""
    for length in _prefix_lengths(partitioning.depth):
        counts = map_partitions(
            passages.select("doc_id", "text"),
            partial(_count_prefixes, partitioning),
            "prefix bigint, suffixes bigint, first_id bigint",
        )
        totals = counts.groupBy("prefix").agg(
            F.sum("suffixes").alias("suffixes"), F.min("first_id").alias("first_id")
        )
        hot_prefixes = totals.filter(
            col("suffixes") > partitioning.max_suffixes
        ).toArrow()
        partitioning.crowded[length] = hot_prefixes.sort_by("prefix").combine_chunks()
        if not len(hot_prefixes):
            break
    return partitioning


def _count_prefixes(
    partitioning: _Partitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        rows, window_starts = words.windows(partitioning.depth)
        prefixes, hot_indices = partitioning.prefixes(words, window_starts)
        occurrences = pa.table(
            {
                "prefix": prefixes[hot_indices],
                "id": batch["doc_id"].take(rows[hot_indices]),
            }
        )
        counts = occurrences.group_by("prefix", use_threads=False).aggregate(
            [("id", "count"), ("id", "min")]
        )
        source_columns = {
            "prefix": "prefix",
            "suffixes": "id_count",
            "first_id": "id_min",
        }
        yield {
            name: counts[source].to_numpy() for name, source in source_columns.items()
        }


def _emit_suffixes(
    partitioning: _Partitioning,
    turn: int,
    turns: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield the suffixes of the groups in round ``turn``, truncated to the tree depth.

    Consecutive suffixes assigned to the same group are merged into one record whose text covers them all.
    """
    for batch in slice_batches(batches, max_bytes=_PASSAGE_SLICE_BYTES):
        words = Words.of(batch["text"])
        rows, window_starts = words.windows(partitioning.depth)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        doc_offsets = (
            window_starts - words.first_words[rows] + batch["start"].to_numpy()[rows]
        )
        assignments = partitioning.deal(words, window_starts, doc_ids, doc_offsets)
        suffix_indices, group_ids = assignments[:, assignments[1] % turns == turn]
        is_record_start = np.ones(len(suffix_indices), bool)
        is_record_start[1:] = (
            (np.diff(suffix_indices) != 1)
            | (np.diff(rows[suffix_indices]) != 0)
            | (np.diff(group_ids) != 0)
        )
        record_starts = np.flatnonzero(is_record_start)
        first_suffixes = suffix_indices[record_starts]
        counts = np.diff(record_starts, append=len(suffix_indices))
        yield (
            group_ids[record_starts],
            {
                "doc_id": doc_ids[first_suffixes],
                "text_hash": batch["text_hash"].take(rows[first_suffixes]),
                "start": doc_offsets[first_suffixes],
                "text": words.spelled(
                    window_starts[first_suffixes], counts + partitioning.depth - 1
                ),
            },
        )


def find_max_depth_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand a suffix tree to full depth, given one row of word ids per suffix.

    Returns the leaves under the internal nodes at that depth, and the node id of each leaf.
    """
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for next_words in suffixes.T:
        children = (
            pa.array(nodes << 32 | next_words[leaves])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal].astype(np.int64)
    return leaves, nodes


def _find_duplicate_leaves(depth: int, group: pa.Table) -> Columns:
    words = Words.of(group["text"].combine_chunks())
    rows, window_starts = words.windows(depth)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    leaves, nodes = find_max_depth_nodes(
        sliding_window_view(word_ids, depth)[window_starts]
    )
    doc_ids = group["doc_id"].to_numpy()[rows[leaves]]
    min_doc_ids = np.full(len(window_starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    duplicate_leaves = leaves[doc_ids > min_doc_ids[nodes]]
    duplicate_rows = rows[duplicate_leaves]
    return {
        **{
            name: group[name].to_numpy()[duplicate_rows]
            for name in ("doc_id", "text_hash")
        },
        "start": group["start"].to_numpy()[duplicate_rows]
        + window_starts[duplicate_leaves]
        - words.first_words[duplicate_rows],
    }
