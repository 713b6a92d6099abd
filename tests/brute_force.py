"""Single-machine reference implementations used to verify the library's results."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence

import numpy as np


def split_into_sessions(
    events: Iterable[tuple], gap_seconds: int = 1800
) -> list[list[tuple]]:
    """Group ``web_events`` rows into sessions of ordered events, truncating timestamps to seconds."""
    events_by_user = defaultdict(list)
    for event_id, user_id, ts, *rest in events:
        if user_id is not None and ts is not None:
            events_by_user[user_id].append(
                (event_id, user_id, ts.replace(microsecond=0), *rest)
            )
    sessions = []
    for user_events in events_by_user.values():
        previous_ts = None
        for row in sorted(user_events, key=lambda row: (row[2], row[0], row[6])):
            if (
                previous_ts is None
                or (row[2] - previous_ts).total_seconds() > gap_seconds
            ):
                sessions.append([])
            sessions[-1].append(row)
            previous_ts = row[2]
    return sessions


def session_spans(events: Iterable[tuple], gap_seconds: int = 1800) -> list[tuple]:
    """Return the user ID, start time, end time and event count of each session."""
    return [
        (rows[0][1], rows[0][2], rows[-1][2], len(rows))
        for rows in split_into_sessions(events, gap_seconds)
    ]


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def fit_logistic_regression(
    features, labels, inverse_strength: float = 1.0
) -> np.ndarray:
    """Fit with Newton's method and return the weights followed by the unpenalised intercept."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(design_matrix.shape[1] - 1, 1 / inverse_strength), 0.0)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = probabilities(features, weights)
        gradient = design_matrix.T @ (probs - np.asarray(labels)) + penalty * weights
        if np.abs(gradient).max() < 1e-9:
            return weights
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.diag(
            penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


def probabilities(features, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.asarray(features) @ weights[:-1] + weights[-1])))


def standardise(train_features, features) -> np.ndarray:
    train_features = np.asarray(train_features, dtype=float)
    std = np.where(np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), 1.0)
    return (np.asarray(features, dtype=float) - train_features.mean(axis=0)) / std


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w{2,}", (text or "").lower())


class TfIdf:
    """Dense TF-IDF vectorizer limited to the most frequent terms in a corpus."""

    def __init__(
        self, texts: Sequence[str], stop_words: Collection[str], max_terms: int = 20_000
    ):
        documents = [
            [term for term in tokenize(text) if term not in stop_words]
            for text in texts
        ]
        term_counts = Counter(term for terms in documents for term in terms)
        doc_freq = Counter(term for terms in documents for term in set(terms))
        ranked_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))
        self.terms = sorted(ranked_terms[:max_terms])
        self.idf = np.array(
            [np.log((1 + len(texts)) / (1 + doc_freq[term])) + 1 for term in self.terms]
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        counts = (Counter(tokenize(text)) for text in texts)
        weights = (
            np.array([[count[term] for term in self.terms] for count in counts])
            * self.idf
        )
        norms = np.linalg.norm(weights, axis=1, keepdims=True)
        return weights / np.where(norms > 0, norms, 1.0)


def class_report(labels, predictions) -> list[tuple]:
    """Return (item, support, predicted, correct, precision, recall, F1) per class, then macro and weighted averages."""
    pairs, report = list(zip(labels, predictions)), {}
    for label in {*labels, *predictions}:
        support = list(labels).count(label)
        predicted = list(predictions).count(label)
        correct = pairs.count((label, label))
        scores = (
            correct / (predicted or 1),
            correct / (support or 1),
            2 * correct / (support + predicted),
        )
        report[str(label)] = support, predicted, correct, *scores
    counts, scores = np.hsplit(np.array(list(report.values())), 2)
    for item, weights in [("macro", None), ("weighted", counts[:, 0])]:
        report[item] = *counts.sum(axis=0).astype(int), *np.average(
            scores, axis=0, weights=weights
        )
    return [(item, *metrics) for item, metrics in report.items()]
