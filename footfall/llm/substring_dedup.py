"""Substring deduplication: remove long word sequences that also occur in a document with a smaller id.

The result is exact. Short hashes are only used to partition suffixes: the suffix trees compare the
actual words, and whole passages are deduplicated beforehand by SHA-256 digest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
)

from footfall.llm.frames import document_key, stored, with_lookup_columns
from footfall.llm.shared_passages import find_shared_passages
from footfall.llm.suffix_trees import GROUP_SUFFIXES, find_duplicate_occurrences
from footfall.llm.tasks import Columns, with_computed_columns
from footfall.llm.words import Words

MIN_REPEAT_WORDS = 13
# In-flight suffix data is capped at this multiple of the text size or at MIN_SHUFFLE_BYTES, whichever is larger.
SHUFFLE_SHARE = 2
MIN_SHUFFLE_BYTES = 2**27

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<first_word: int, end_word: int>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove from ``text`` every n-gram of ``min_words`` words that also occurs under a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are found in the
    original input. Each span is removed with its trailing whitespace; all other text is preserved.

    Adds ``n_words`` (before removal), ``n_removed``, and ``repeats``: the maximal removed spans as
    half-open word ranges. A null text stays null. Rows with the same id are not deduplicated against
    each other, and rows with a null id are left unchanged and excluded from matching.
    """
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    texts = (
        docs.dropna(subset=["doc_id", "text"])
        .select(document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    originals, duplicates = find_shared_passages(texts, min_words, text_bytes)
    shuffle_bytes = max(SHUFFLE_SHARE * text_bytes, MIN_SHUFFLE_BYTES)
    repeats = (
        find_duplicate_occurrences(originals, min_words, shuffle_bytes, group_suffixes)
        .unionByName(_covering_runs(duplicates, min_words))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .select(struct("doc_id", "text_hash").alias("key"), "starts")
    )
    with_repeats = with_lookup_columns(
        docs, document_key(), repeats, lambda match: {"repeats": match["starts"]}
    )
    return with_computed_columns(
        with_repeats,
        partial(_remove_repeats, min_words),
        _RESULT_SCHEMA,
        "text",
        "repeats",
    )


def _covering_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return the fewest n-gram start offsets that cover each duplicate passage.

    Duplicates need no suffix tree search, as their leaves would all be siblings of the original's.
    """
    last_start = col("start") + col("n_words") - min_words
    starts = array_append(sequence("start", last_start, lit(min_words)), last_start)
    return duplicates.select("doc_id", "text_hash", explode(starts).alias("start"))


def _merge_repeats(starts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats at sorted ``starts``, returning start and end word offsets."""
    gaps = np.flatnonzero(np.diff(starts) > min_words)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + min_words


def _remove_repeats(
    min_words: int, texts: pa.Array, repeat_starts: pa.Array
) -> Columns:
    words = Words.of(texts)
    word_starts = np.append(words.starts, len(words.content))
    output_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    repeats = [[]] * len(texts)
    for row in np.flatnonzero(repeat_starts.is_valid()):
        starts, ends = _merge_repeats(repeat_starts[row].values.to_numpy(), min_words)
        text, byte_offsets = output_texts[row], word_starts[words.first_words[row] :]
        text_start = byte_offsets[0] - (len(text) - len(text.lstrip()))
        keep_starts, keep_ends = (byte_offsets[ends] - text_start).tolist(), (
            byte_offsets[starts] - text_start
        ).tolist()
        output_texts[row] = b"".join(
            text[start:end] for start, end in zip([0, *keep_starts], [*keep_ends, None])
        )
        n_removed[row], repeats[row] = (ends - starts).sum(), list(
            zip(starts.tolist(), ends.tolist())
        )
    return {
        "text": output_texts,
        "n_words": np.diff(words.first_words),
        "n_removed": n_removed,
        "repeats": repeats,
    }
