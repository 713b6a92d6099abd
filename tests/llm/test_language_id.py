"""Test language identification on held-out documents and on mixtures with known proportions."""

import numpy as np
import pytest

from footfall.llm import language_id, queries
from footfall.llm.language_id import (
    LanguageIdentifier,
    estimate_mixture,
    select_languages,
)
from footfall.llm.tables import read_corpus_table
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows

# Alphabets of three synthetic languages.
LETTERS = {"aa": "abcdefghil", "bb": "hilmnoprstu", "cc": "αβγδεζηθ"}
TRAINING = [
    make_document_row(seed, random_text(seed, 200, alphabet), lang)
    for lang, alphabet in LETTERS.items()
    for seed in range(8)
]


def make_mixed_language_text(**word_counts):
    return " ".join(
        random_text(99, count, LETTERS[lang]) for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        make_document_row(1, None, "no text"),
        make_document_row(2, "1 2 3", "no letters"),
        make_document_row(3, "no label", None),
    ]
    return LanguageIdentifier.fit(documents(spark, [*TRAINING, *invalid_rows]))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labelled_df = read_corpus_table(spark, medium_dir, "documents")
    predictions_df = queries.document_languages(spark, medium_dir).join(
        labelled_df, "doc_id"
    )
    held_out = (
        predictions_df.where("held_out")
        .select("lang", "lang_pred", "score")
        .toArrow()
        .to_pandas()
    )
    assert len(held_out) > 250 and held_out.score.between(0, 1).all()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98


def test_estimates_mixture_proportions_and_ignores_single_foreign_word(spark, model):
    texts = [
        make_mixed_language_text(aa=140, cc=60),
        make_mixed_language_text(aa=40, bb=100, cc=60),
        make_mixed_language_text(bb=199, cc=1),
    ]
    predictions = (
        model.predict(
            documents(spark, [make_document_row(*entry) for entry in enumerate(texts)])
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [{"aa": 0.7, "cc": 0.3}, {"aa": 0.2, "bb": 0.5, "cc": 0.3}, {"bb": 1.0}]
    for row, proportions in zip(predictions, expected):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert (
            (row.lang_pred, row.score)
            == row.languages[0]
            == max(row.languages, key=lambda pair: pair[1])
        )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == sorted(LETTERS)
    rows = [*edge_case_rows(), make_document_row(1, "12 + 34 = 46 😀")]
    result_df = model.predict(documents(spark, rows)).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text, *_ in rows
        ],
    )


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert untrained.predict(documents(spark, [])).isEmpty()
    assert (
        untrained.predict(documents(spark, [make_document_row(1, "word")]))
        .first()
        .lang_pred
        == "und"
    )


def test_model_size_limit_reduces_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 4_000)
    small_model = LanguageIdentifier.fit(documents(spark, TRAINING))
    assert small_model.log_probabilities.shape == (3, 1024)
    assert (
        small_model.predict(
            documents(spark, [make_document_row(1, make_mixed_language_text(bb=50))])
        )
        .first()
        .lang_pred
        == "bb"
    )


def test_mixture_maximises_likelihood_and_ties_select_first_language():
    likelihoods = np.random.default_rng(0).uniform(0.01, 1, (400, 2)) ** [3, 4]
    best_weight = max(
        np.linspace(0, 1, 201),
        key=lambda weight: np.log(likelihoods @ [weight, 1 - weight]).sum(),
    )
    assert estimate_mixture(likelihoods)[0][0] == pytest.approx(best_weight, abs=0.01)
    assert select_languages(np.ones((5, 3))) == [(0, 1.0)]
