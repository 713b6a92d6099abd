"""Test text statistics against a pure-Python reference, and quality thresholds fitted per group."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import quality
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, physical_plan, collect_rows


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def with_symbols(text):
    return text.replace(" ", "| ")


def test_text_stats_and_base_rule_on_edge_case_rows(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \nx",
        "<a> $5 & 10%",
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
    ]
    rows = [
        *(make_document_row(*entry) for entry in enumerate(texts)),
        *edge_case_rows(),
    ]
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_rows = collect_rows(
        quality.assess_quality(documents(spark, rows)).select(
            "doc_id", *stat_columns, "kept"
        )
    )
    assert_same_rows(
        [row[:-1] for row in result_rows], [(row[0], *counts(row[1])) for row in rows]
    )
    kept_id_counts = Counter(row[0] for row in result_rows if row[-1])
    assert kept_id_counts == {
        5: 1,
        905: 1,
        906: 2,
        907: 2,
        None: 1,
        -(2**63): 1,
        2**63 - 1: 1,
    }


def test_filters_outliers_using_per_group_thresholds(spark):
    news_rows = [
        make_document_row(-index, random_text(index, 60), "en", "news")
        for index in range(160)
    ]
    table_rows = [
        make_document_row(
            100 + index, with_symbols(random_text(index, 60)), "en", "tables"
        )
        for index in range(20)
    ]
    german_rows = [
        make_document_row(
            200 + index, with_symbols(random_text(index, 60)), "de", f"site{index}"
        )
        for index in range(20)
    ]
    outlier_rows = [
        make_document_row(300, with_symbols(random_text(0, 60)), "en", "news"),
        make_document_row(301, with_symbols(random_text(0, 60)), "en", "rare source"),
        make_document_row(
            302, with_symbols(random_text(0, 60)), "rare language", "tables"
        ),
        make_document_row(303, random_text(0, 60).upper(), "en", "news"),
        make_document_row(304, random_text(0, 60, "0123456789"), None, None),
    ]
    docs = documents(spark, [*news_rows, *table_rows, *german_rows, *outlier_rows])
    filtered_df = quality.drop_low_quality(docs, min_group_documents=20)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, collect_rows(docs)[: -len(outlier_rows)])


def test_thresholds_approximate_iqr_fences_regardless_of_partitioning(spark):
    rng = random.Random(4)
    texts = ["x" * rng.randint(1, 400) for _ in range(300)]
    stats_df = quality.compute_text_stats(
        documents(
            spark,
            [make_document_row(*entry) for entry in enumerate([*texts, None, ""])],
        )
    )
    thresholds, multi_partition_thresholds = (
        quality.fit_thresholds(stats_df.repartition(n), quality.RULES, 1.0, 1).first()
        for n in (1, 5)
    )
    q1, q3 = np.quantile(list(map(len, texts)), [0.25, 0.75])
    assert thresholds == multi_partition_thresholds and thresholds.documents == 302
    assert thresholds.limits.word_length.high == pytest.approx(2 * q3 - q1, rel=0.015)


def test_handles_empty_table_and_stats_plan_has_no_python_udf_or_shuffle(
    spark, small_dir
):
    assert quality.assess_quality(documents(spark, [])).isEmpty()
    plan = physical_plan(
        quality.compute_text_stats(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
