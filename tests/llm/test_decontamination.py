"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.sources.tables import create_local_df
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, physical_plan, collect_rows

LONG_ITEM = random_text(1, 25)
ITEMS = [
    (10, LONG_ITEM),
    (9, f"{random_text(2, 3)} {LONG_ITEM}"),
    (9, "la la"),
    (9, "la la"),
    (3, "K naïve café"),
    (4, "k"),
    (None, "nameless item"),
    (5, " ... "),
    (6, None),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ITEMS:
        item = tokenize(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.fixture
def benchmark_items(spark):
    return create_local_df(spark, ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize(
    "automaton_text_bytes", [10**6, 150], ids=["one automaton", "several passes"]
)
def test_hits_match_brute_force(spark, benchmark_items, automaton_text_bytes):
    item_words = LONG_ITEM.split()
    texts = [
        f"Before: {'_'.join(item_words).upper()}!",
        " ".join(item_words[3:12]),
        ",\n".join(item_words[3:13]),
        f"x{' '.join(item_words[:10])}",
        "la la la, lala la. Nameless item",
    ]
    rows = [
        *(make_document_row(doc_id, text) for doc_id, text in enumerate(texts)),
        *edge_case_rows(),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark_items,
        automaton_text_bytes=automaton_text_bytes,
    )
    expected = [(doc_id, *brute_force_contamination(text)) for doc_id, text, *_ in rows]
    assert [n_hit for _, _, n_hit, _ in expected[:5]] == [25, 0, 10, 0, 5]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_question_and_answer_hit_offsets_index_original_text(spark):
    benchmark_df = create_local_df(
        spark,
        [(1, "who wrote it", "Émile did")],
        "item_id int, question string, answer string",
    )
    text = "😀 So...  WHO\twrote -- it?! Ça: Émile did."
    result_df = find_contamination(
        documents(spark, [make_document_row(1, text)]),
        benchmark_df,
        fields=["question", "answer"],
    )
    assert [text[hit.start : hit.end] for hit in result_df.first().hits] == [
        "WHO\twrote -- it",
        "Émile did",
    ]


def test_drop_contaminated_scans_once_and_preserves_clean_rows(spark, benchmark_items):
    docs = documents(
        spark,
        [
            make_document_row(1, LONG_ITEM),
            make_document_row(2, "clean"),
            make_document_row(2, "clean"),
            make_document_row(None, None),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark_items)
    plan = physical_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, collect_rows(docs)[1:])


def test_handles_empty_tables(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [make_document_row(1, LONG_ITEM)]),
            benchmark_items.limit(0),
        ).count()
        == 1
    )


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark_items):
    item_words = LONG_ITEM.split()
    texts = [
        " ".join(item_words[:5]),
        "",
        " ".join(item_words[5:12]),
        "é la la",
        "La, la é 漢 la-la",
        None,
        "la",
    ]
    docs = documents(
        spark, [make_document_row(doc_id, text) for doc_id, text in enumerate(texts)]
    ).coalesce(1)
    result_rows = find_contamination(docs, benchmark_items).orderBy("doc_id").collect()
    matched_texts = [
        [doc.text[hit.start : hit.end] for hit in doc.hits] for doc in result_rows
    ]
    assert matched_texts == [[], [], [], ["la la"], ["La, la", "la-la"], [], []]


def test_multi_megabyte_benchmark_uses_single_pass(spark):
    items = [(item_id, random_text(item_id, 100)) for item_id in range(4_000)]
    docs = documents(
        spark,
        [
            make_document_row(1, f"{items[7][1]} and {items[3_999][1]}"),
            make_document_row(2, random_text(-5_000, 200)),
        ],
    )
    result_df = find_contamination(
        docs, create_local_df(spark, items, "item_id bigint, text string")
    )
    assert not result_df.inputFiles()
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(1, 200, ["3999", "7"]), (2, 0, [])],
    )
