"""A BK-tree for Hamming distance search over 64-bit values, stored as two arrays so that it fits in a row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from classmill.llm.tasks import lengths_to_offsets, ranges

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """A BK-tree with ``nodes`` in level order. ``edges[i]`` encodes the edge to node i + 1 as 65 * parent + distance."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct values, inserting them in bulk one level at a time."""
        nodes = values[:1]
        edges = np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs with Hamming distance at most ``radius``, as two parallel arrays.

        By the triangle inequality, a query at distance d from a node can only match in subtrees with edge distances
        in [d - radius, d + radius], so all other subtrees are pruned.
        """
        edge_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=len(self.nodes) * _NUM_DISTANCES)
        )
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        node_ids = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming_distance(queries, self.nodes[node_ids])
            is_match = distances <= radius
            matched_queries.append(queries[is_match])
            matched_values.append(self.nodes[node_ids[is_match]])
            starts = edge_offsets[
                node_ids * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            ]
            counts = (
                edge_offsets[
                    node_ids * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                ]
                - starts
            )
            queries = np.repeat(queries, counts)
            node_ids = ranges(starts + 1, counts)
        return np.concatenate(matched_queries), np.concatenate(matched_values)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
