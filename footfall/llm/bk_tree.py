"""A Burkhard-Keller tree over 64-bit fingerprints, with construction and search vectorised per level."""

from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import concat_ranges

BITS = 64


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (BITS + 1) + distances


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order. Each child is keyed by its Hamming distance to its parent."""

    nodes: np.ndarray
    edges: np.ndarray
    """Sorted edge keys: ``edges[i]`` encodes the parent of ``nodes[i + 1]`` and the distance to it."""

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct fingerprints, as if they were inserted in order."""
        nodes = [fingerprints[:1]]
        edges = [np.empty(0, np.int64)]
        size = 1
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        parent_values = fingerprints[:1]
        while len(pending):
            edge_keys = _edge_key(parents, _hamming_distances(pending, parent_values))
            level_edges, first_indices, child_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_indices])
            edges.append(level_edges)
            pending = np.delete(pending, first_indices)
            child_indices = np.delete(child_indices, first_indices)
            parents = size + child_indices
            parent_values = nodes[-1][child_indices]
            size += len(level_edges)
        return cls(np.concatenate(nodes), np.concatenate(edges))

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, node) pairs within Hamming distance ``radius``, as two fingerprint arrays.

        By the triangle inequality, a subtree can only contain a match if its edge distance is within
        ``radius`` of the probe's distance to the parent.
        """
        matched_probes = [probes[:0]]
        matched_nodes = [probes[:0]]
        node_ids = np.zeros(len(probes), np.int64)
        while len(probes):
            distances = _hamming_distances(probes, self.nodes[node_ids])
            within_radius = distances <= radius
            matched_probes.append(probes[within_radius])
            matched_nodes.append(self.nodes[node_ids[within_radius]])
            starts = np.searchsorted(
                self.edges, _edge_key(node_ids, np.maximum(distances - radius, 0))
            )
            ends = np.searchsorted(
                self.edges,
                _edge_key(node_ids, np.minimum(distances + radius, BITS)),
                "right",
            )
            probes = np.repeat(probes, ends - starts)
            node_ids = concat_ranges(starts + 1, ends - starts)
        return np.concatenate(matched_probes), np.concatenate(matched_nodes)
