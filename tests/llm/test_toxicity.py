"""Tests for the toxicity model: held-out accuracy, unseen misspellings and training sample limits."""

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.tables import read_corpus_table
from footfall.llm.toxicity import ToxicityModel
from footfall.sources.tables import create_local_df
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row

# Mild insults inserted into synthetic text to create toxic examples.
INSULTS = ("nincompoop", "blockhead")


def text(seed, insult=""):
    return f"{random_text(seed, 20)} {insult} {random_text(seed + 10_000, 20)} {insult}"


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model():
    texts = [text(seed, INSULTS[seed % 2] if seed < 40 else "") for seed in range(200)]
    return ToxicityModel.train(pa.array(texts), (np.arange(200) < 40).astype(int))


def test_predicts_held_out_labels(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toArrow().to_pandas()
    assert (held_out.predicted == (held_out.score >= 0.5)).all()
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7


def test_generalizes_to_unseen_misspellings(model):
    misspelled_texts = [
        text(500, word)
        for word in ("NINCOMPOOP!", "nincompooop", "n1ncompoop", "blockheads")
    ]
    non_toxic_scores = model.probabilities(
        pa.array([text(seed) for seed in range(500, 600)])
    )
    assert (
        non_toxic_scores.max()
        < 0.5
        < model.probabilities(pa.array(misspelled_texts)).min()
    )
    assert non_toxic_scores.max() < model.probabilities(
        pa.array([text(500, "blockhaed")])
    )


def test_scores_edge_case_rows(spark, model):
    scored_rows = (
        model.score(documents(spark, edge_case_rows()))
        .select("text", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= row.score < 0.5 and not row.predicted for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert model.score(documents(spark, [])).isEmpty()


@pytest.fixture
def sample_of(monkeypatch):
    """Stub out training so that ``fit`` returns its training sample as sorted (text, label) pairs."""
    monkeypatch.setattr(
        ToxicityModel,
        "train",
        lambda texts, toxic, seed: sorted(zip(texts.to_pylist(), toxic)),
    )
    return ToxicityModel.fit


def test_skips_invalid_labels_and_merges_duplicates(spark, sample_of):
    docs_df = documents(
        spark,
        [
            make_document_row(1, "one"),
            make_document_row(1, "one"),
            make_document_row(2, None),
            make_document_row(3, "three"),
            make_document_row(4, "x"),
            make_document_row(None, "y"),
        ],
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (5, 1)]
    )
    assert sample_of(docs_df, labels_df) == [("", 0), ("one", 1)]


@pytest.mark.parametrize("bound", [{"max_rows": 10}, {"max_bytes": 45}])
def test_training_sample_is_bounded_and_class_balanced(spark, sample_of, bound):
    docs_df = documents(
        spark, [make_document_row(doc_id, f"{doc_id:04}") for doc_id in range(100)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(100)]
    )
    assert [toxic for _, toxic in sample_of(docs_df, labels_df, **bound)] == [1] * 5 + [
        0
    ] * 5


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = ToxicityModel.fit(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert untrained_model.probabilities(pa.array(INSULTS)).max() < 0.5
    assert (
        ToxicityModel.train(pa.array([""]), np.array([1])).probabilities(
            pa.array(["anything"])
        )
        > 0.5
    )
