"""Test the automaton against brute-force matching of every pattern at every position."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.automaton import NO_WORD, Automaton


def assert_finds_all_occurrences(patterns, word_ids):
    lengths = np.array(list(map(len, patterns)), np.int64)
    automaton, terminal_nodes = Automaton.build(
        np.array(sum(patterns, []), np.int32), lengths_to_offsets(lengths)[:-1], lengths
    )
    expected = {
        (start, start + len(pattern), node)
        for pattern, node in zip(patterns, terminal_nodes)
        for start in range(len(word_ids))
        if word_ids[start : start + len(pattern)] == pattern
    }
    assert len(set(terminal_nodes)) == len(set(map(tuple, patterns)))
    assert sorted(zip(*automaton.find(np.array(word_ids, np.int32)))) == sorted(
        expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8),
    st.lists(st.integers(NO_WORD, 3), max_size=80),
)
def test_finds_nested_overlapping_and_duplicate_patterns(patterns, word_ids):
    assert_finds_all_occurrences(patterns, word_ids)


def test_finds_matches_across_lane_boundaries_in_long_input():
    rng = np.random.default_rng(0)
    patterns = [
        rng.integers(0, 2, length).tolist() for length in (3, 7, 10, 10, 10, 12)
    ]
    assert_finds_all_occurrences(patterns, rng.integers(0, 2, 50_000).tolist())
