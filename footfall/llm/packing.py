"""Packing of tokenised examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments, and tokens that contribute to the loss. The
dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time,
always choosing the example whose demand vector best aligns with the remaining capacity.

Each task packs its own partition, choosing from a candidate pool that is continuously refilled.
Nothing is shuffled, texts are tokenised once, and memory use does not grow with partition size.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, substring

from footfall.llm.tasks import Columns, slice_batches, map_partitions
from footfall.llm.tokens import TOKEN_ID, Encoder, worker_encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
POOL_SIZE = 256

_SEQUENCES_PER_BATCH = 512
_PIECE_FIELDS = "doc_id: bigint, start: bigint, length: bigint, loss_tokens: bigint, doc_tokens: bigint, offset: bigint"
_SEQUENCES_SCHEMA = (
    f"sequence_id bigint, token_ids binary, pieces array<struct<{_PIECE_FIELDS}>>"
)


class SequenceLimits(NamedTuple):
    """The maximum capacity of one sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """The slice ``ids[start:end]`` of an example whose first ``prompt_tokens`` are excluded from the loss."""

    doc_id: int | None
    ids: np.ndarray
    prompt_tokens: int
    start: int
    end: int

    @property
    def demand(self) -> SequenceLimits:
        return SequenceLimits(
            self.end - self.start,
            1,
            max(self.end - max(self.start, self.prompt_tokens), 0),
        )

    def cut_to_fit(self, capacity: SequenceLimits) -> tuple["Piece", "Piece | None"]:
        """Return the longest prefix that fits ``capacity`` and the remainder, if any."""
        split_at = min(
            self.start + capacity.tokens,
            max(self.start, self.prompt_tokens) + capacity.loss_tokens,
        )
        return (
            (self, None)
            if split_at >= self.end
            else (self._replace(end=split_at), self._replace(start=split_at))
        )


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    top_up: bool = True,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` and its ``pieces``, contiguous from offset 0.

    An example consists of its prompt tokens, if any, then its ``text`` tokens and ``end_id``, so a
    null or empty text still takes one token. Every token belongs to exactly one piece. Each row is
    a separate example, even if its ``doc_id`` is null or duplicated. Ties go to the first
    candidate, and the output is deterministic for a given partitioning.

    ``token_ids`` holds little-endian unsigned 32-bit ids. It is padded with zeros to the token
    limit, unless its length is already a power of two.

    Args:
        prompt: The name of a text column that precedes ``text`` and is excluded from the loss. Only
            the last ``loss_tokens`` ids of each piece contribute to the loss.
        top_up: Whether to split an example to fill the remaining capacity when no whole one fits.
            Disable it for instruction data, so that only examples exceeding the limits are split.
        tokenizer_file: The path of a ``tokenizers`` file on the submitting machine. Defaults to
            ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = examples.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))
    rows = examples.select(
        "doc_id", "text", (col(prompt) if prompt else lit("")).alias("prompt")
    )
    # A retried task must produce the same sequences regardless of input row order.
    ordered = rows.sortWithinPartitions("doc_id", "text", "prompt")
    return map_partitions(
        ordered,
        partial(_pack_partition, definition, limits, top_up, end_id),
        _SEQUENCES_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output to one row per piece, with its ``token_ids`` and their ``ids_crc32``."""
    width = TOKEN_ID.itemsize
    piece_ids = substring(
        "token_ids",
        (col("offset") * width + 1).cast("int"),
        (col("length") * width).cast("int"),
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        piece_ids.alias("token_ids"),
    )


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack a stream of examples into sequences using the dot-product heuristic."""
    pool = _CandidatePool(_split_to_limits(examples, limits), limits)
    while pool.pieces:
        sequence, capacity = [], limits
        while pool.pieces and capacity.tokens and capacity.segments:
            piece = pool.take(capacity, may_cut=top_up and capacity.loss_tokens > 0)
            if piece is None:
                break
            sequence.append(piece)
            capacity = SequenceLimits(
                *(available - used for available, used in zip(capacity, piece.demand))
            )
        yield sequence


def _split_to_limits(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    for rest in examples:
        while rest:
            head, rest = rest.cut_to_fit(limits)
            yield head


class _CandidatePool:
    """A bounded pool of candidate pieces, refilled from the stream as pieces are consumed."""

    def __init__(self, stream: Iterator[Piece], limits: SequenceLimits) -> None:
        self._stream = stream
        self.pieces = list(islice(stream, POOL_SIZE))
        self._demands = np.array(
            [piece.demand for piece in self.pieces], float
        ).reshape(-1, len(limits))
        # Demand and remaining capacity are both normalised by the limit, hence the square.
        self._weights = 1 / np.array(limits, float) ** 2

    def take(self, capacity: SequenceLimits, may_cut: bool) -> Piece | None:
        """Remove and return the piece with the highest dot product among those that fit.

        If none fits, return a prefix of the highest-scoring piece when ``may_cut`` is set, or None
        otherwise. With ``may_cut``, that piece also fills the last segment to avoid unused capacity.
        """
        scores = self._demands @ (self._weights * capacity)
        fits = (self._demands[:, 0] <= capacity.tokens) & (
            self._demands[:, 2] <= capacity.loss_tokens
        )
        best = (scores * fits).argmax()
        if may_cut and (capacity.segments == 1 or not fits[best]):
            best = scores.argmax()
        elif not fits[best]:
            return None
        head, rest = self.pieces[best].cut_to_fit(capacity)
        if replacement := rest or next(self._stream, None):
            self.pieces[best], self._demands[best] = replacement, replacement.demand
        else:
            del self.pieces[best]
            self._demands = np.delete(self._demands, best, axis=0)
        return head


def _pack_partition(
    definition: Broadcast,
    limits: SequenceLimits,
    top_up: bool,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    sequences = fill_sequences(
        _tokenize_examples(worker_encoder(definition.value), end_id, batches),
        limits,
        top_up,
    )
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        yield {
            "sequence_id": list(islice(sequence_ids, len(sequence_batch))),
            "token_ids": [
                _padded_ids(sequence, limits.tokens) for sequence in sequence_batch
            ],
            "pieces": list(map(_piece_metadata, sequence_batch)),
        }


def _tokenize_examples(
    encoder: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_ID)
    for batch in slice_batches(batches):
        prompts = encoder.encode(batch["prompt"])
        texts = encoder.encode(batch["text"])
        for doc_id, prompt, text in zip(batch["doc_id"].to_pylist(), prompts, texts):
            ids = np.concatenate([prompt, text, end_token])
            yield Piece(doc_id, ids, len(prompt), 0, len(ids))


def _padded_ids(sequence: list[Piece], max_tokens: int) -> bytes:
    ids = b"".join(piece.ids[piece.start : piece.end] for piece in sequence)
    is_power_of_two = (len(ids) // TOKEN_ID.itemsize).bit_count() == 1
    return ids if is_power_of_two else ids.ljust(max_tokens * TOKEN_ID.itemsize, b"\0")


def _piece_metadata(sequence: list[Piece]) -> list[tuple]:
    demands = [piece.demand for piece in sequence]
    offsets = accumulate((demand.tokens for demand in demands), initial=0)
    return [
        (
            piece.doc_id,
            piece.start,
            demand.tokens,
            demand.loss_tokens,
            len(piece.ids),
            offset,
        )
        for piece, demand, offset in zip(sequence, demands, offsets)
    ]
