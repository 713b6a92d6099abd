"""Tests for substring deduplication with a partitioned suffix tree, against a brute-force n-gram index."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import shared_passages, substring_dedup, suffix_trees
from footfall.llm.substring_dedup import remove_repeated_substrings
from footfall.llm.words import Words
from footfall.sources.tables import create_local_df
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, collect_rows, collect_stage_metrics


def split_words(text):
    return (text or "").encode().split()


def brute_force_substring_dedup(rows, size):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text, *_ in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, size, **options):
    result_df = remove_repeated_substrings(documents(spark, rows), size, **options)
    result_rows = collect_rows(
        result_df.select("doc_id", "n_words", "n_removed", "text")
    )
    assert_same_rows(
        [(*row[:3], split_words(row[3])) for row in result_rows],
        brute_force_substring_dedup(rows, size),
    )


def test_removes_duplicate_passages_with_edge_case_rows(spark):
    passage = random_text(1, 60).split()
    rows = [
        make_document_row(1, " ".join(passage)),
        make_document_row(
            2, f"{random_text(2, 20)} {' '.join(passage[:12])} {random_text(3, 20)}"
        ),
        make_document_row(3, "\n\t".join([random_text(4, 20), *passage[7:20]])),
        make_document_row(
            4, " ".join([*passage[:30], passage[30].upper(), *passage[31:]])
        ),
        make_document_row(5, f"{random_text(5, 20)} {random_text(5, 20)}"),
        make_document_row(6, " ".join(f"aaaaaaaa{i}zzzzzzzz" for i in range(13))),
        make_document_row(7, " ".join(f"aaaaaaaa{i % 12}zzzzzzzz" for i in range(13))),
        make_document_row(907, " ".join(passage)),
    ]
    assert [
        n_removed for _, _, n_removed, _ in brute_force_substring_dedup(rows, 13)
    ] == [0, 0, 13, 59, 0, 0, 0, 60]
    assert_matches_brute_force(spark, [*rows, *edge_case_rows()], 13)


@pytest.mark.parametrize("size", [1, 6])
def test_hot_prefixes_and_multi_pass_shuffle_match_brute_force(
    spark, monkeypatch, size
):
    monkeypatch.setattr(substring_dedup, "MIN_SHUFFLE_BYTES", 150_000)
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("abcde", [30, 3, 2, 1, 1], k=rng.randrange(120)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        spark,
        [make_document_row(rng.randrange(500), text) for text in texts],
        size,
        group_suffixes=100,
    )


def test_preserves_remaining_whitespace_and_reports_maximal_repeats(spark):
    rows = [
        make_document_row(1, "a b c d é"),
        make_document_row(2, " x\ty a b\nc d é\n\nz  b c d"),
        make_document_row(3, None),
    ]
    actual = (
        remove_repeated_substrings(documents(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["a b c d é", " x\ty z  ", None]
    assert actual[1].repeats == [(2, 7), (8, 11)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_frequent_passage_and_word_do_not_skew_groups(spark):
    texts = [
        f"{random_text(0, 4)} the {random_text(i, 1)} the {random_text(-i - 5_000, 3)}"
        for i in range(2_000)
    ]
    passages_df = create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    partitioning = suffix_trees._extend_hot_prefixes(
        passages_df, suffix_trees._Partitioning(4, 100, 140, {})
    )
    words = Words.of(pa.array(texts))
    row_indices, window_starts = words.windows(4)
    suffixes, groups = partitioning.deal(
        words,
        window_starts,
        row_indices,
        window_starts - words.first_words[row_indices],
    )
    assert set(suffixes) == set(range(14_000))
    assert np.bincount(groups).max() < 5 * 140


def suffix_records(texts, depth, num_groups):
    ids = list(range(len(texts)))
    batch = pa.record_batch(
        {"doc_id": ids, "text_hash": ids, "start": [0] * len(texts), "text": texts}
    )
    empty_hot_prefixes = dict.fromkeys(
        range(depth + 1), pa.table({"prefix": pa.array([], pa.int64())})
    )
    partitioning = suffix_trees._Partitioning(
        depth, num_groups, 10**6, empty_hot_prefixes
    )
    [(_, records)] = suffix_trees._emit_suffixes(partitioning, 0, 1, [batch])
    return collect_rows(pa.table(records))


def test_adjacent_suffixes_share_shuffle_records():
    text = random_text(1, 5_000)
    records = [
        (start, split_words(record_text))
        for _, _, start, record_text in suffix_records([text], 13, 100_000)
    ]
    words = split_words(text)
    suffixes = [
        start + offset
        for start, record_words in records
        for offset in range(len(record_words) - 12)
    ]
    assert suffixes == list(range(5_000 - 12))
    assert all(
        record_words == words[start : start + len(record_words)]
        for start, record_words in records
    )
    assert sum(len(record_words) for _, record_words in records) < 5 * 5_000


def test_suffix_records_do_not_cross_passage_boundaries():
    records = suffix_records(["a b c d", "e f", "g h i"], 3, 1)
    assert records == [(0, 0, 0, "a b c d "), (2, 2, 0, "g h i ")]


def test_handles_hot_prefixes_with_edge_case_rows(spark):
    rows = [
        make_document_row(
            n,
            f"{random_text(n, n % 9)} {random_text(400, 15)} {random_text(500 + n, 5)}",
        )
        for n in range(200)
    ]
    rows += [
        *rows[:20],
        make_document_row(300, "la " * 500),
        make_document_row(301, "la " * 13),
    ]
    assert_matches_brute_force(spark, [*rows, *edge_case_rows()], 13, group_suffixes=50)


def test_single_repeated_word_does_not_skew_anchor_groups():
    batch = pa.record_batch({"doc_id": [1], "text": ["la " * 50_000]})
    [(groups, _)] = shared_passages._emit_anchors(13, 100, [batch])
    assert np.bincount(groups.astype(int)).max() < 1_000


def test_duplicate_texts_and_rows_are_indexed_once(spark):
    rows = [(doc_id, 0, random_text(1, 20)) for doc_id in range(5)] * 100
    texts_df = create_local_df(
        spark, rows, "doc_id bigint, text_hash bigint, text string"
    )
    originals_df, _ = shared_passages.find_shared_passages(
        texts_df.coalesce(1), 13, 10**5
    )
    assert sum(passage.n_words - 12 for passage in originals_df.collect()) == 8


def test_unique_passages_are_not_reshuffled(spark):
    rows = [(n, 0, f"start{n} {random_text(1, 11)} end{n}") for n in range(50)] + [
        (50, 0, random_text(2, 13))
    ] * 2
    rows.append((51, 0, random_text(2, 13)))
    texts_df = create_local_df(
        spark, rows, "doc_id bigint, text_hash bigint, text string"
    )
    with patch.object(
        shared_passages, "stored", wraps=shared_passages.stored
    ) as stored_spy:
        originals_df, duplicates_df = shared_passages.find_shared_passages(
            texts_df.coalesce(1), 13, 10**5
        )
    assert collect_rows(originals_df.filter("doc_id >= 50")) == [
        (50, 0, 0, 13, random_text(2, 13))
    ]
    assert collect_rows(duplicates_df) == [(51, 0, 0, 13)]
    [last_stored_df] = stored_spy.call_args.args
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, last_stored_df.collect)
        )
        <= 2
        < originals_df.count()
    )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 3), min_size=1, max_size=30))
def test_max_depth_nodes_group_identical_suffixes(suffixes):
    leaves, nodes = suffix_trees.find_max_depth_nodes(np.array(suffixes))
    assert list(leaves) == [
        leaf for leaf, suffix in enumerate(suffixes) if suffixes.count(suffix) > 1
    ]
    paths = [suffixes[leaf] for leaf in leaves]
    assert len(set(zip(nodes, paths))) == len(set(nodes)) == len(set(paths))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é\n\x0b\x00", max_size=40), min_size=1, max_size=5)
)
def test_words_are_tokenized_and_hashed_without_collisions(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.content[start:end].tobytes()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert list(np.diff(words.first_words)) == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )
