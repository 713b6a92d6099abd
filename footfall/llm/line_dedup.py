"""Corpus-wide deduplication of runs of lines using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum line hash in every window of
lines, so two identical runs that span a window share a fingerprint at the same offset. Positions
are grouped by fingerprint and extended over the neighbouring lines in both directions. Each
extension is compared only with the first occurrence of the same lines, so a fingerprint shared by
millions of documents needs no pairwise comparison. Longer runs are covered by overlapping
extensions of consecutive fingerprints.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from footfall.llm.frames import document_key, stored, with_lookup_columns
from footfall.llm.tasks import Columns, slice_batches, map_partitions
from footfall.operators.joins import salted_join

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 50

_FINGERPRINTS_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint, at int, "
    "hashes array<bigint>, words array<int>, lines array<int>"
)


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_RUN_LINES, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Delete duplicate runs of lines from ``text``, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. Lines are compared
    by a 64-bit hash of their words; blank lines are ignored and preserved. Occurrences are ordered
    by document id, then by starting line. Duplicates are detected on the input, before any deletion.

    Adds ``n_lines`` and the zero-based ``deleted_lines``. A null text stays null and has no lines.
    Rows with the same id and text get the same result, different texts with the same id are ordered
    by their hash, and rows with a null id are excluded from matching and keep all their lines.
    """
    deletions = find_repeated_lines(docs, min_lines, min_words)

    def build_columns(deletion: Column) -> dict[str, Column]:
        return {
            "n_lines": coalesce(array_size(split("text", "\n")), lit(0)).cast("bigint"),
            "deleted_lines": coalesce(deletion["lines"], array()),
            "text": _remove_lines(deletion["lines"]),
        }

    return with_lookup_columns(docs, document_key(), deletions, build_columns)


def deduplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Like :func:`delete_repeated_lines`, but add no columns and drop rows left blank by the deletion."""
    deduped = delete_repeated_lines(
        docs.select("doc_id", "text", _other_columns().alias("row")), **options
    )
    keep_row = (size("deleted_lines") == 0) | col("text").rlike(r"\S")
    return (
        deduped.filter(keep_row)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _other_columns() -> Column:
    return struct("*").withField("text", lit(None).cast("string"))


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. The set difference takes linear time however many are removed."""
    lines = split("text", "\n")
    retained = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    selected = zip_with(
        array(lines),
        array(retained),
        lambda texts, idx: transform(idx, lambda i: texts[i]),
    )
    return when(line_numbers.isNull(), col("text")).otherwise(
        array_join(selected[0], "\n")
    )


def find_repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the ``key`` of each document with duplicate runs and their sorted line numbers (``lines``)."""
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    texts = docs.dropna(subset=["doc_id", "text"]).select(
        document_key().alias("key"), col("text").cast("binary")
    )
    positions = stored(
        map_partitions(
            texts,
            partial(_compute_fingerprints, min_lines, min_words),
            _FINGERPRINTS_SCHEMA,
        )
    )
    duplicate_fingerprints = stored(
        positions.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    matches = salted_join(positions, duplicate_fingerprints, ["fingerprint"], "count")
    runs = stored(_extend_matches(matches, min_lines, min_words))

    run_start = struct("key", col("lines")[0].alias("line"))
    first_occurrences = runs.groupBy("hashes").agg(
        F.min(run_start).alias("first"), count("*").alias("count")
    )
    return (
        salted_join(
            runs,
            stored(first_occurrences.filter(col("count") > 1)),
            ["hashes"],
            "count",
        )
        .filter(run_start > col("first"))
        .select("key", explode("lines").alias("line"))
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Expand each fingerprint into every qualifying run of up to ``min_lines`` lines that contains it."""
    offset = col("at")
    start = col("start")
    length = col("length")
    max_length = least(lit(min_lines), size("hashes") - start)
    word_count = aggregate(
        F.slice("words", start + 1, length), lit(0), lambda acc, x: acc + x
    )
    return (
        matches.withColumn("start", explode(sequence(lit(0), offset)))
        .withColumn("length", explode(sequence(offset - start + 1, max_length)))
        .filter((length == min_lines) | (word_count >= min_words))
        .select(
            "key",
            *(
                F.slice(name, start + 1, length).alias(name)
                for name in ("hashes", "lines")
            ),
        )
    )


def winnow(
    hashes: list[int], word_counts: list[int], min_lines: int, min_words: int
) -> list[int]:
    """Return the indices of the window minima, choosing the leftmost on a tie.

    The window starting at each line is the shortest run that reaches ``min_lines`` or ``min_words``.
    """
    selected = set()
    for start in range(len(hashes)):
        for length, total in enumerate(
            accumulate(word_counts[start : start + min_lines]), 1
        ):
            if length == min_lines or total >= min_words:
                selected.add(min(range(start, start + length), key=hashes.__getitem__))
                break
    return sorted(selected)


def _compute_fingerprints(
    min_lines: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each fingerprint with its surrounding lines and its offset (``at``) within them."""
    for batch in slice_batches(batches):
        rows, columns = [], defaultdict(list)
        for row, text in enumerate(batch["text"].to_pylist()):
            lines = {
                number: words
                for number, line in enumerate(text.split(b"\n"))
                if (words := line.split())
            }
            hashes = [
                xxh3_64_intdigest(b" ".join(words)) - 2**63 for words in lines.values()
            ]
            line_numbers = list(lines)
            word_counts = list(map(len, lines.values()))
            for pos in winnow(hashes, word_counts, min_lines, min_words):
                context = slice(max(pos - min_lines + 1, 0), pos + min_lines)
                rows.append(row)
                columns["fingerprint"].append(hashes[pos])
                columns["at"].append(pos - context.start)
                columns["hashes"].append(hashes[context])
                columns["words"].append(word_counts[context])
                columns["lines"].append(line_numbers[context])
        if rows:
            yield {"key": batch["key"].take(rows), **columns}
