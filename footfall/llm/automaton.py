"""An Aho-Corasick automaton over word ids, stored in flat arrays at 16 bytes per node.

Transitions are on words, not characters, so a ten-word pattern adds at most ten nodes. Construction
is vectorised per trie level, and matching is vectorised across chunks of the input.
"""

import math
from typing import NamedTuple

import numpy as np

NO_WORD = -1
"""Sentinel for an out-of-vocabulary word or the end of a text. Matches never span it."""

_ROOT = 0
_WORD_BITS = 32


class Automaton(NamedTuple):
    """A pattern trie with nodes numbered in breadth-first order."""

    edges: np.ndarray
    """Each node's incoming edge, as its parent and word id packed into one integer. Sorted ascending."""
    fallbacks: np.ndarray
    """Failure links: each node's longest proper suffix in the trie."""
    outputs: np.ndarray
    """Output links: each node's longest suffix that is a complete pattern, or the root if there is none."""
    level_ends: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton for the patterns ``words[start : start + length]`` and each one's terminal node."""
        edges = np.full(1 + lengths.sum(), -1, np.int64)
        failure_links, outputs = np.zeros((2, len(edges)), np.int32)
        pattern_nodes = np.zeros(len(starts), np.int64)
        level_ends = [1]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            level_edges, child_indices = np.unique(
                _edge_key(pattern_nodes[active], words[starts[active] + depth]),
                return_inverse=True,
            )
            level = slice(level_ends[-1], level_ends[-1] + len(level_edges))
            parents, last_words = np.divmod(level_edges, 2**_WORD_BITS)
            edges[level], pattern_nodes[active] = (
                level_edges,
                level.start + child_indices,
            )
            failure_links[level] = _advance_states(
                edges[: level.start], failure_links, failure_links[parents], last_words
            )
            outputs[level] = outputs[failure_links[level]]
            terminal_nodes = pattern_nodes[lengths == depth + 1]
            outputs[terminal_nodes] = terminal_nodes
            level_ends.append(level.stop)
        size = level_ends[-1]
        return (
            cls(
                edges[:size], failure_links[:size], outputs[:size], np.array(level_ends)
            ),
            pattern_nodes,
        )

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and terminal node of every pattern match in ``words``."""
        positions = np.arange(len(words))
        nodes = self.outputs[self._states(words)]
        match_positions = [positions[:0]]
        match_nodes = [nodes[:0]]
        while (matched := nodes != _ROOT).any():
            positions = positions[matched]
            nodes = nodes[matched]
            match_positions.append(positions)
            match_nodes.append(nodes)
            nodes = self.outputs[self.fallbacks[nodes]]
        ends = np.concatenate(match_positions) + 1
        nodes = np.concatenate(match_nodes)
        return ends - np.searchsorted(self.level_ends, nodes, "right"), ends, nodes

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the automaton state after each word.

        The trie depth bounds how many words a state depends on. The input can therefore be split into
        chunks that advance in lockstep, each overlapping the preceding input by that many words.
        """
        overlap = len(self.level_ends) - 1
        chunk_size = math.isqrt(len(words)) // 4 + 1
        num_chunks = math.ceil(len(words) / chunk_size)
        padded = np.pad(
            words,
            (overlap, num_chunks * chunk_size - len(words)),
            constant_values=NO_WORD,
        )
        states = np.full((1 + overlap + chunk_size, num_chunks), _ROOT, np.int32)
        for step in range(overlap + chunk_size):
            states[step + 1] = _advance_states(
                self.edges,
                self.fallbacks,
                states[step],
                padded[step::chunk_size][:num_chunks],
            )
        return states[-chunk_size:].T.ravel()[: len(words)]


def _edge_key(parents: np.ndarray, words: np.ndarray) -> np.ndarray:
    return parents.astype(np.int64) << _WORD_BITS | words


def _advance_states(
    edges: np.ndarray, failure_links: np.ndarray, states: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Advance each state by its word, following failure links until an edge matches or the root has no match."""
    next_states = np.full(len(states), _ROOT, np.int32)
    pending = np.flatnonzero(words != NO_WORD)
    states = states[pending]
    while len(pending):
        edge_keys = _edge_key(states, words[pending])
        nodes = np.searchsorted(edges, edge_keys, "right") - 1
        found = edges[nodes] == edge_keys
        next_states[pending[found]] = nodes[found]
        needs_retry = ~found & (states != _ROOT)
        pending = pending[needs_retry]
        states = failure_links[states[needs_retry]]
    return next_states
