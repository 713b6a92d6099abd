"""Identify the languages in a document and estimate their proportions.

A word's likelihood in each language is computed from its character n-grams. A document is modelled as a
mixture of languages, with weights estimated by expectation-maximisation. Languages are selected greedily:
each must raise the log-likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.subwords import Subwords, WordLists
from footfall.llm.tasks import (
    Columns,
    slice_batches,
    map_reduce_groups,
    with_computed_columns,
)
from footfall.runtime.session import shuffle_partitions

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 18
# Caps the size of the broadcast model: with many languages, each gets fewer hash buckets.
MAX_MODEL_CELLS = 2**23

# Lower bound on a word's likelihood ratio between languages, since any word may be a name or a loanword.
MIN_WORD_ODDS = 1e-3
# Log-likelihood gain required to add another language to a text of n words: a log(n + 1) + b n.
PENALTY_PER_LOG_WORD = 2.0
PENALTY_PER_WORD = 0.02

_UNSEEN_SHARE = 0.05
_EM_STEPS = 100
_EM_TOLERANCE = 2e-3
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    log_probabilities: np.ndarray
    """Indexed by language and n-gram hash bucket."""

    @classmethod
    def fit(cls, labelled: DataFrame) -> "LanguageIdentifier":
        """Fit the model on the n-gram counts of ``text`` per ``lang``. Rows where either is null are skipped."""
        texts = labelled.select("lang", "text").dropna()
        languages = sorted(
            row.lang for row in labelled.select("lang").dropna().distinct().collect()
        )
        bits = min(
            BUCKET_BITS, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
        )
        count_partition = partial(
            _count_ngrams, languages, bits, shuffle_partitions(labelled.sparkSession)
        )
        totals = map_reduce_groups(
            texts,
            count_partition,
            "cell int, count double",
            _sum_counts,
            "cell int, count double",
        ).toArrow()

        counts = np.zeros((len(languages), 2**bits), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        observed_ids = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed_ids] / counts[observed_ids].sum(
            axis=1, keepdims=True
        )
        log_probabilities = np.log(
            (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / 2**bits
        )
        log_probabilities[:, 0] = 0
        return cls([languages[lang_id] for lang_id in observed_ids], log_probabilities)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``languages`` with their word proportions, and the top entry as ``lang_pred`` and ``score``.

        Only ``text`` is read. If it is null or has no letters, or if the model has no languages, the
        result is ``und`` with a score of 0. Ties are broken alphabetically.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs, lambda texts: model.value.identify(texts), _RESULT_SCHEMA, "text"
        )

    def identify(self, texts: pa.Array) -> Columns:
        words = WordLists.of(texts)
        likelihoods = self._word_likelihoods(words.distinct)
        mixtures = []
        for start, end in pairwise(words.offsets.tolist()):
            mixture = select_languages(
                likelihoods.take(words.occurrences[start:end], axis=0)
            )
            mixtures.append(
                [(self.languages[lang_id], weight) for lang_id, weight in mixture]
            )
        best = [mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures]
        return {
            "lang_pred": [lang for lang, _ in best],
            "score": [weight for _, weight in best],
            "languages": mixtures,
        }

    def _word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return likelihoods by word and language, relative to each word's most likely language."""
        subwords = Subwords.of(
            words, NGRAM_SIZES, self.log_probabilities.shape[1].bit_length() - 1
        )
        log_likelihoods = np.empty((len(self.languages), len(words)), np.float32)
        for lang_id, bucket_log_probs in enumerate(self.log_probabilities):
            # Average over the n-gram sizes, which overlap and would otherwise count each character repeatedly.
            log_likelihoods[lang_id] = subwords.gather(bucket_log_probs) / len(
                NGRAM_SIZES
            )
        ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf))
        return np.ascontiguousarray(np.maximum(ratios, MIN_WORD_ODDS).T)


def estimate_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a word-by-language likelihood matrix and return the mixture weights and log-likelihood."""
    num_words, num_languages = likelihoods.shape
    weights = np.full(num_languages, 1 / num_languages, likelihoods.dtype)
    for _ in range(_EM_STEPS):
        previous_weights = weights
        weights = (
            weights * (np.reciprocal(likelihoods @ weights) @ likelihoods) / num_words
        )
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights, float(np.log(likelihoods @ weights).sum())


def select_languages(likelihoods: np.ndarray) -> list[tuple[int, float]]:
    """Select languages greedily by penalised log-likelihood. Return (index, weight) pairs, largest weight first."""
    if not likelihoods.size:
        return []
    penalty = PENALTY_PER_LOG_WORD * math.log1p(
        len(likelihoods)
    ) + PENALTY_PER_WORD * len(likelihoods)
    all_weights, max_log_likelihood = estimate_mixture(likelihoods)
    top_lang_id, *candidates = np.argsort(-all_weights, kind="stable").tolist()
    selected = [top_lang_id]
    weights = [1.0]
    log_likelihood = np.log(likelihoods[:, top_lang_id]).sum()
    for candidate in candidates:
        if max_log_likelihood - log_likelihood <= penalty:
            break
        new_weights, new_log_likelihood = estimate_mixture(
            likelihoods[:, [*selected, candidate]]
        )
        if new_log_likelihood - log_likelihood > penalty:
            selected = [*selected, candidate]
            weights = new_weights.tolist()
            log_likelihood = new_log_likelihood
    return sorted(zip(selected, weights), key=lambda pair: -pair[1])


def _count_ngrams(
    languages: list[str], bits: int, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Pre-aggregate n-gram counts within a partition, so only the counts are shuffled."""
    counts: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2**bits))
    for batch in slice_batches(batches):
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            words = WordLists.of(batch["text"].filter(lang_ids == lang_id))
            word_counts = np.bincount(words.occurrences, minlength=len(words.distinct))
            counts[lang_id] += Subwords.of(words.distinct, NGRAM_SIZES, bits).scatter(
                word_counts
            )
    for lang_id, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield buckets % groups, {
            "cell": buckets + (lang_id << bits),
            "count": bucket_counts[buckets],
        }


def _sum_counts(counts: pa.Table) -> Columns:
    totals = counts.group_by("cell", use_threads=False).aggregate([("count", "sum")])
    return {"cell": totals["cell"].to_numpy(), "count": totals["count_sum"].to_numpy()}
