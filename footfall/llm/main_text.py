"""Main text extraction from web pages using a recurrent block labeller.

As in BoilerNet (Leonhardt, Anand and Khosla, 2020), each leaf block of a page is encoded as a feature
vector of its tag path and hashed words. A bidirectional LSTM runs over the page's block sequence, so
every block is classified with the whole page as context. Extraction requires no shuffle.
"""

from dataclasses import dataclass
from itertools import compress, cycle, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from footfall.llm import lstm
from footfall.llm.arrays import lengths_to_offsets, segment_ids
from footfall.llm.frames import stored
from footfall.llm.html_blocks import PATH_BITS, Block, parse_blocks
from footfall.llm.learning import Adam, collect_within_bytes, sigmoid
from footfall.llm.page_examples import Example, generate_training_examples
from footfall.llm.tasks import Columns, with_computed_columns
from footfall.llm.words import Words
from footfall.operators.ordered import get_top_n_rows

MAX_TRAINING_PAGES = 600
MAX_TRAINING_BYTES = 32 * 2**20
WORD_BUCKETS = 32
EMBEDDING_SIZE = 24
HIDDEN_SIZE = 16

_TRAINING_STEPS = 450
_PAGES_PER_STEP = 32
# Backpropagation through time is truncated to this many blocks. Inference always uses whole pages.
_UNROLLED_BLOCKS = 128
_LEARNING_RATE = 0.02
_CONTENT_SIZE = WORD_BUCKETS + 4


class _Vectors(NamedTuple):
    """Concatenated block features for a batch of pages. Blocks with the same tag path share its vector."""

    paths: np.ndarray
    path_of: np.ndarray
    contents: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]]) -> "_Vectors":
        blocks = [block for page in pages for block in page]
        path_to_id = {}
        path_ids = np.array(
            [
                path_to_id.setdefault(block.place.path, len(path_to_id))
                for block in blocks
            ],
            np.int64,
        )
        packed = np.frombuffer(
            b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in path_to_id),
            np.uint8,
        )

        words = Words.of(pa.array([block.text for block in blocks], pa.string()))
        word_counts = np.diff(words.first_words)
        contents = np.zeros((len(blocks), _CONTENT_SIZE), np.float32)
        flat_indices = segment_ids(word_counts) * _CONTENT_SIZE + (
            words.hashes() % WORD_BUCKETS
        ).view(np.int64)
        np.add.at(
            contents.ravel(),
            flat_indices,
            np.repeat(1 / word_counts.astype(np.float32), word_counts),
        )
        contents[:, -4] = np.log(word_counts) / 4
        contents[:, -3] = [block.link_share for block in blocks]
        contents[:, -2] = [
            block.text.endswith((".", "!", "?", "。")) for block in blocks
        ]
        contents[:, -1] = 1
        return cls(
            np.unpackbits(packed).reshape(-1, PATH_BITS),
            path_ids,
            contents,
            np.array(list(map(len, pages))),
        )

    def embedded(self, weights: lstm.Weights) -> np.ndarray:
        return np.tanh(
            (self.paths @ weights["paths"])[self.path_of]
            + self.contents @ weights["contents"]
        )


@dataclass(frozen=True)
class BlockLabeller:
    weights: lstm.Weights

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        max_bytes: int = MAX_TRAINING_BYTES,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on markup-derived labels from a sample of at most ``max_pages`` distinct pages and ``max_bytes``.

        The sample depends only on the ``html`` and the seed, not on partitioning or duplicate rows.
        """
        hashed_pages = pages.select(
            "html", xxhash64("html", lit(seed)).alias("draw")
        ).dropna()
        sampled_hashes = stored(
            get_top_n_rows(
                hashed_pages.select("draw").distinct(), max_pages, col("draw")
            )
        )
        candidates = hashed_pages.join(
            broadcast(sampled_hashes), "draw"
        ).dropDuplicates(["draw"])
        sample = collect_within_bytes(stored(candidates), "html", max_bytes)
        return cls.train(
            list(generate_training_examples(sample["html"].to_pylist(), seed)), seed
        )

    @classmethod
    def train(cls, examples: list[Example], seed: int = 0) -> "BlockLabeller":
        """Train on pages of labelled blocks. With no examples, the labeller keeps every block."""
        rng = np.random.default_rng(seed)
        weights = lstm.init_weights(EMBEDDING_SIZE, HIDDEN_SIZE, rng) | {
            "paths": np.zeros((PATH_BITS, EMBEDDING_SIZE), np.float32),
            "contents": np.zeros((_CONTENT_SIZE, EMBEDDING_SIZE), np.float32),
        }
        chunks = (
            (
                blocks[start : start + _UNROLLED_BLOCKS],
                labels[start : start + _UNROLLED_BLOCKS],
            )
            for blocks, labels in examples
            for start in range(0, len(blocks), _UNROLLED_BLOCKS)
        )
        sorted_chunks = sorted(chunks, key=lambda example: len(example[0]))
        optimiser = Adam(weights)
        batch_starts = rng.permutation(range(0, len(sorted_chunks), _PAGES_PER_STEP))
        for step, start in zip(range(_TRAINING_STEPS), cycle(batch_starts)):
            pages, labels = zip(*sorted_chunks[start : start + _PAGES_PER_STEP])
            gradients = _loss_gradients(
                weights,
                _Vectors.of(list(pages)),
                np.concatenate(labels).astype(np.float32),
            )
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        return cls(weights)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` of ``html``, its ``n_chars``, and the page's ``n_blocks`` and ``n_main_blocks``.

        Main blocks are joined in page order by single spaces. A page that is null, empty or has
        no main block produces an empty string. Malformed HTML is parsed on a best-effort basis, and
        a block with a probability of exactly 0.5 is kept. Only the ``html`` column is read.
        """
        schema = "text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
        return with_computed_columns(pages, self._main_texts, schema, "html")

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page."""
        vectors = _Vectors.of(pages)
        steps = lstm.forward_steps(
            self.weights, vectors.embedded(self.weights), vectors.lengths
        )
        is_main = lstm.compute_logits(self.weights, steps, len(vectors.path_of)) >= 0
        return [
            is_main[start:end]
            for start, end in pairwise(lengths_to_offsets(vectors.lengths).tolist())
        ]

    def _main_texts(self, html: pa.Array) -> Columns:
        pages = list(map(parse_blocks, html.to_pylist()))
        main_blocks = [
            list(compress(blocks, labels.tolist()))
            for blocks, labels in zip(pages, self.label(pages))
        ]
        texts = [" ".join(block.text for block in blocks) for blocks in main_blocks]
        count_inputs = {
            "n_chars": texts,
            "n_blocks": pages,
            "n_main_blocks": main_blocks,
        }
        return {"text": texts} | {
            name: list(map(len, values)) for name, values in count_inputs.items()
        }


def _loss_gradients(
    weights: lstm.Weights, vectors: _Vectors, labels: np.ndarray
) -> lstm.Weights:
    """Compute the gradients of the mean log loss with respect to all weights."""
    inputs = vectors.embedded(weights)
    steps = list(lstm.forward_steps(weights, inputs, vectors.lengths))
    d_logits = (
        sigmoid(lstm.compute_logits(weights, steps, len(labels))) - labels
    ) / len(labels)
    d_weights, d_inputs = lstm.compute_gradients(weights, steps, d_logits)
    d_preact = d_inputs * (1 - inputs**2)
    paths = vectors.paths[vectors.path_of].astype(d_preact.dtype)
    return d_weights | {
        "paths": paths.T @ d_preact,
        "contents": vectors.contents.T @ d_preact,
    }
