"""Test winnowing-based line deduplication against a brute-force comparison of all runs of lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.line_dedup import delete_repeated_lines, winnow, deduplicate_lines
from footfall.operators import joins
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, collect_rows


def brute_force_line_dedup(texts, min_lines, min_words):
    """Remove duplicate runs by checking every length; the operator only extends a few lines at a time."""
    seen_runs = set()
    for text in texts:
        lines = [
            (line_number, tuple(line.split()))
            for line_number, line in enumerate(text.split("\n"))
            if line.split()
        ]
        deleted_lines = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                line_numbers, run = zip(*lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    deleted_lines.update(line_numbers)
                seen_runs.add(run)
        yield "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in deleted_lines
        )


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 7)])
def test_matches_brute_force_when_frequent_lines_are_salted(
    spark, monkeypatch, min_lines, min_words
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 5)
    rng = random.Random(min_lines)
    lines = [
        "a",
        "a",
        "a",
        " a\r",
        "b b",
        "c c c",
        "d d d d d",
        "e",
        "",
        "  ",
        random_text(1, 49),
        random_text(2, 50),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(60)]
    result_df = delete_repeated_lines(
        documents(spark, [make_document_row(*entry) for entry in enumerate(texts)]),
        min_lines,
        min_words,
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        enumerate(brute_force_line_dedup(texts, min_lines, min_words)),
    )


def test_edge_case_rows_are_deduplicated_only_against_lower_ids(spark):
    result_df = delete_repeated_lines(documents(spark, edge_case_rows())).select(
        "doc_id", "text", "n_lines", "deleted_lines"
    )
    unchanged_rows = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, [])
        for doc_id, text, *_ in edge_case_rows()[:-1]
    ]
    assert_same_rows(result_df, [*unchanged_rows, (2**63 - 1, "", 1, [0])])


def test_drops_emptied_documents_and_keeps_one_run_across_duplicate_ids(spark):
    texts = [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny"), (2, "a\n\nb\nc"), (3, None), (4, "")]
    docs = documents(spark, [make_document_row(*entry) for entry in texts])
    deduplicated_df = deduplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    text_lengths = [
        (doc_id, text and len(text), extra)
        for doc_id, text, *_, extra in collect_rows(deduplicated_df)
    ]
    assert_same_rows(
        text_lengths,
        [(1, 7, "extra"), (1, 1, "extra"), (3, None, "extra"), (4, "", "extra")],
    )


def test_handles_empty_table(spark):
    assert delete_repeated_lines(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 6))
def test_winnow_selects_minimum_hash_in_each_window(hashes, window_size):
    selected_indices = winnow(hashes, [1] * len(hashes), window_size, 99)
    windows = (
        hashes[start : start + window_size]
        for start in range(len(hashes) - window_size + 1)
    )
    assert set(selected_indices) == {
        start + window.index(min(window)) for start, window in enumerate(windows)
    }
