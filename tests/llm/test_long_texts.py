"""Test operators on texts with hundreds of thousands of words, where any quadratic-time step would hang."""

import pytest
from pyspark.sql.functions import size

from footfall.llm.decontamination import find_contamination
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import delete_repeated_lines
from footfall.llm.quality import compute_text_stats
from footfall.llm.substring_dedup import remove_repeated_substrings
from footfall.sources.tables import create_local_df
from tests.llm.support import documents, make_document_row
from tests.support import assert_same_rows, collect_rows

NUM_LINES = 100_000


@pytest.fixture
def docs(spark):
    """Return two copies of a text whose lines are distinct but share a three-word prefix."""
    text = "\n".join(
        f"the MIT license {line_number}" for line_number in range(NUM_LINES)
    )
    return documents(spark, [make_document_row(1, text), make_document_row(2, text)])


def test_quality_counts(docs):
    assert (
        collect_rows(
            compute_text_stats(docs).select("n_words", "n_dup_lines", "n_repeat_words")
        )
        == [(4 * NUM_LINES, 0, 3 * NUM_LINES)] * 2
    )


def test_license_phrases(docs):
    assert (
        collect_rows(scan_licenses(docs).select("n_base", "last_word"))
        == [(NUM_LINES, 4 * NUM_LINES - 3)] * 2
    )


def test_benchmark_hits(spark, docs):
    benchmark_df = create_local_df(
        spark, [(1, "mit license")], "item_id bigint, text string"
    )
    assert (
        collect_rows(
            find_contamination(docs, benchmark_df).select("n_hit", size("hits"))
        )
        == [(2 * NUM_LINES, NUM_LINES)] * 2
    )


def test_line_deduplication(docs):
    assert_same_rows(
        delete_repeated_lines(docs).select("doc_id", size("deleted_lines")),
        [(1, 0), (2, NUM_LINES)],
    )


def test_substring_deduplication(docs):
    assert_same_rows(
        remove_repeated_substrings(docs).select("doc_id", "n_removed"),
        [(1, 0), (2, 4 * NUM_LINES)],
    )
