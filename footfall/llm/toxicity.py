"""Toxicity scoring with a fastText-style bag-of-subwords classifier (Joulin et al., 2017).

A text is represented by the mean embedding of its words' character n-grams, and a linear softmax layer
maps that to a probability. The embeddings and the softmax layer are trained jointly. An unseen
misspelling still shares most of its n-grams, and therefore its vectors, with the known word.

Averaging and the softmax projection are both linear, so the projection is applied first. The results
and gradients are the same, but each n-gram then costs a scalar instead of a vector.
"""

import math
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from footfall.llm.arrays import segment_ids
from footfall.llm.frames import stored, text_or_empty
from footfall.llm.learning import Adam, collect_within_bytes, sigmoid
from footfall.llm.subwords import Subwords, WordLists
from footfall.llm.tasks import with_computed_columns
from footfall.operators.joins import union_by_name
from footfall.operators.ordered import get_top_n_rows

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 14 * 2**20
NGRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 17
EMBEDDING_SIZE = 4

# Zero vectors added to every bag, so that one spurious n-gram cannot dominate a short text's score.
_BAG_PADDING = 200
_TOXIC_LOSS_WEIGHT = 0.3
_SPARSITY = 1e-6
_LEARNING_RATE = 1.0
_BATCH_BYTES = 2**20
_EPOCHS, _MIN_STEPS = 14, 80
_CLASS_SIGNS = np.array([-1, 1], np.float32)


class _NgramBags:
    """A batch of texts, represented as a linear map from n-gram bucket values to per-text averages."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = WordLists.of(texts)
        self._subwords = Subwords.of(self._words.distinct, NGRAM_SIZES, BUCKET_BITS)
        self._lengths = np.diff(self._words.offsets)
        self._sizes = self._sums(self._subwords.counts()) + _BAG_PADDING

    def _sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            segment_ids(self._lengths),
            word_values[self._words.occurrences],
            len(self._lengths),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        return self._sums(self._subwords.gather(bucket_values)) / self._sizes

    def attribute(self, text_errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors to the buckets by applying the transpose of :meth:`average`."""
        occurrence_errors = np.repeat(text_errors / self._sizes, self._lengths)
        return self._subwords.scatter(
            np.bincount(
                self._words.occurrences, occurrence_errors, len(self._words.distinct)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: np.ndarray
    softmax: np.ndarray
    """Output weights, with one column for the non-toxic class and one for the toxic class."""
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit the ``toxic`` label on a document sample capped at ``max_rows`` and ``max_bytes``.

        Each class gets up to half of each limit and is sampled by a hash of the id. Labels other
        than 0 and 1, and those with a null id, are skipped. An id is toxic if any of its labels
        is 1, and only one text is used per id.
        """
        sample_hash = xxhash64("doc_id", lit(seed))
        valid_labels = labels.filter(col("toxic").isin(0, 1)).dropna(subset="doc_id")
        doc_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("draw", sample_hash)
        )
        sampled_labels = union_by_name(
            get_top_n_rows(
                doc_labels.filter(col("toxic") == label), max_rows // 2, sample_hash
            )
            for label in (0, 1)
        )
        candidates = stored(
            docs.select("doc_id", "text")
            .join(broadcast(stored(sampled_labels)), "doc_id")
            .groupBy("draw", "toxic")
            .agg(F.max(text_or_empty()).alias("text"))
        )
        class_dfs = (candidates.filter(col("toxic") == label) for label in (0, 1))
        sample = pa.concat_tables(
            collect_within_bytes(class_df, "text", max_bytes // 2)
            for class_df in class_dfs
        )
        return cls.train(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), seed
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, seed: int = 0
    ) -> "ToxicityModel":
        """Minimise the class-weighted log loss, with a sparsity penalty that keeps most embeddings at zero.

        With only one class, the model predicts that class. With no data, it always predicts non-toxic.
        """
        model = cls(
            np.zeros((2**BUCKET_BITS, EMBEDDING_SIZE), np.float32),
            np.random.default_rng(seed)
            .normal(size=(EMBEDDING_SIZE, 2))
            .astype(np.float32),
            -_CLASS_SIGNS,
        )
        num_batches = min(math.ceil(texts.nbytes / _BATCH_BYTES), len(texts))
        label_order = np.argsort(labels, kind="stable")
        batches = [
            (_NgramBags(texts.take(rows)), labels[rows])
            for rows in (label_order[i::num_batches] for i in range(num_batches))
        ]
        class_shares = np.array([1 - _TOXIC_LOSS_WEIGHT, _TOXIC_LOSS_WEIGHT])
        class_weights = (
            num_batches * class_shares / np.maximum(np.bincount(labels, minlength=2), 1)
        )

        optimiser = Adam(vars(model))
        num_steps = max(_EPOCHS * num_batches, _MIN_STEPS)
        for step, (bags, batch_labels) in zip(range(num_steps), cycle(batches)):
            errors = (model._probabilities(bags) - batch_labels) * class_weights[
                batch_labels
            ]
            bucket_gradients = bags.attribute(errors).astype(np.float32)
            projection = model.softmax @ _CLASS_SIGNS
            gradients = {
                "embeddings": np.outer(bucket_gradients, projection),
                "softmax": np.outer(bucket_gradients @ model.embeddings, _CLASS_SIGNS),
                "bias": errors.sum() * _CLASS_SIGNS,
            }
            optimiser.step(
                gradients,
                _LEARNING_RATE * (1 - step / num_steps),
                {"embeddings": _SPARSITY * abs(projection)},
            )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        Only ``text`` is read. A text that is null or has no letters is scored as an empty bag.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        scored = with_computed_columns(
            docs,
            lambda texts: {"score": broadcast_model.value.probabilities(texts)},
            "score double",
            "text",
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._probabilities(_NgramBags(texts))

    def _probabilities(self, bags: _NgramBags) -> np.ndarray:
        """Compute the two-class softmax as the sigmoid of the logit difference."""
        return sigmoid(
            bags.average(self.embeddings @ (self.softmax @ _CLASS_SIGNS))
            + self.bias @ _CLASS_SIGNS
        )
