"""Cover trees over blocks of vectors, and a dual-tree traversal that finds all similar pairs between two trees.

Distances are Euclidean between unit vectors, so a cosine of c is a distance of sqrt(2 - 2c). The
children of a node form a net of its points at half its level's radius: every point lies within that
radius of its child's centre, the centres lie further apart, and the node's own centre is one of them
(Beygelzimer, Kakade and Langford, 2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meadowgrid.llm.ragged import concat_ranges, run_offsets
from meadowgrid.llm.vectors import inner_products, rescale_vectors, normalize_vectors

# Tolerance that exceeds the rounding error of a distance derived from a double-precision cosine.
DISTANCE_SLACK = 1e-6
# In a node with at most this many points, every point becomes a leaf child.
_MAX_TERMINAL_POINTS = 8
_BATCH_ROWS = 256


@dataclass(frozen=True)
class CoverTree:
    """Node ``n`` covers ``vectors[starts[n]:stops[n]]`` within ``radii[n]`` of its centre, the first of those vectors.

    Node 0 is the root. The children of ``n`` are the nodes from ``child_bounds[n]`` to ``child_bounds[n + 1]``.
    """

    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation applied to the vectors."""
        unit_vectors = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(vectors), 2.0)]
        radii = []
        child_bounds = [1]
        while len(radii) < len(nodes):
            start, stop, level_radius = nodes[len(radii)]
            radii.append(0.0)
            if stop - start > 1:
                points = unit_vectors[order[start:stop]]
                radii[-1] = np.linalg.norm(points - points[0], axis=1).max()
                level_radius /= 2
                while level_radius >= max(radii[-1], DISTANCE_SLACK):
                    level_radius /= 2
                is_terminal = (
                    len(points) <= _MAX_TERMINAL_POINTS or level_radius < DISTANCE_SLACK
                )
                centres = (
                    np.arange(len(points))
                    if is_terminal
                    else _greedy_net(points, level_radius)
                )
                by_centre = np.argsort(centres, kind="stable")
                order[start:stop] = order[start:stop][by_centre]
                bounds = (start + run_offsets(centres[by_centre])).tolist()
                nodes += [
                    (child_start, child_stop, level_radius)
                    for child_start, child_stop in zip(bounds, bounds[1:])
                ]
            child_bounds.append(len(nodes))
        starts, stops, _ = map(np.array, zip(*nodes))
        return (
            cls(vectors[order], starts, stops, np.array(radii), np.array(child_bounds)),
            order,
        )

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of the given nodes and each node's child count."""
        counts = self.child_bounds[nodes + 1] - self.child_bounds[nodes]
        return concat_ranges(self.child_bounds[nodes], counts), counts

    def cosines(
        self, nodes: np.ndarray, other: CoverTree, other_nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity between the centres of each node pair, in double precision."""
        rows = self.starts[nodes]
        other_rows = other.starts[other_nodes]
        products = inner_products(self._scaled, rows, other._scaled, other_rows)
        return products / np.sqrt(self._squares[rows] * other._squares[other_rows])

    @cached_property
    def centres(self) -> np.ndarray:
        return self._scaled[self.starts] / np.sqrt(self._squares[self.starts, None])

    @cached_property
    def widths(self) -> np.ndarray:
        """Split priority of each node: its radius, or -1 for a leaf."""
        return np.where(self.stops - self.starts > 1, self.radii, -1).astype(np.float32)

    @cached_property
    def _scaled(self) -> np.ndarray:
        return rescale_vectors(self.vectors)

    @cached_property
    def _squares(self) -> np.ndarray:
        return (self._scaled * self._scaled).sum(axis=1)


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover every point pair with cosine >= ``threshold`` exactly once, and no other pairs.

    A node pair is pruned if its centres are further apart than the distance threshold plus both radii,
    and accepted whole if they are closer than that threshold minus both radii. Otherwise the node with the
    larger radius is split. Pairs are processed in batches, as a mask over left and right tree nodes.
    """
    max_distance = float(cosine_to_distance(threshold))
    left_terms, right_terms = _pruning_terms(left, right, max_distance)
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, 1), bool))]
    while stack:
        rows, columns, is_candidate = stack.pop()
        is_candidate &= left_terms[rows] @ right_terms[columns].T >= 0
        row_widths = left.widths[rows, None]
        column_widths = right.widths[columns]

        has_small_radii = np.maximum(row_widths, 0) <= max_distance - np.maximum(
            column_widths, 0
        )
        i, j = np.divmod(np.flatnonzero(is_candidate & has_small_radii), len(columns))
        cosines = left.cosines(rows[i], right, columns[j])
        is_leaf_pair = (row_widths[i, 0] < 0) & (column_widths[j] < 0)
        upper_bound = (
            cosine_to_distance(cosines)
            + left.radii[rows[i]]
            + right.radii[columns[j]]
            + DISTANCE_SLACK
        )
        is_match = np.where(
            is_leaf_pair, cosines >= threshold, upper_bound <= max_distance
        )
        is_candidate[i, j] = ~(is_match | is_leaf_pair)
        if is_match.any():
            yield rows[i[is_match]], columns[j[is_match]]

        split_left = row_widths >= column_widths
        parents, other_nodes, mask = _drop_empty_rows_and_columns(
            rows, columns, is_candidate & split_left
        )
        children, counts = left.children(parents)
        mask_rows = np.repeat(np.arange(len(parents)), counts)
        for start in range(0, len(children), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            stack.append(
                _drop_empty_rows_and_columns(
                    children[batch], other_nodes, mask[mask_rows[batch]]
                )
            )
        other_nodes, parents, mask = _drop_empty_rows_and_columns(
            rows, columns, is_candidate & ~split_left
        )
        if len(parents):
            children, counts = right.children(parents)
            stack.append(
                (
                    other_nodes,
                    children,
                    mask.take(np.repeat(np.arange(len(parents)), counts), axis=1),
                )
            )


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within the radius. An uncovered point becomes a new centre."""
    centres = np.full(len(points), -1)
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_radius = (
            points[uncovered[:_BATCH_ROWS]] @ points[uncovered].T >= 1 - radius**2 / 2
        )
        np.fill_diagonal(within_radius, True)
        is_unassigned = np.ones(len(uncovered), bool)
        for candidate, neighbour_mask in enumerate(within_radius):
            if is_unassigned[candidate]:
                covered = np.flatnonzero(neighbour_mask & is_unassigned)
                centres[uncovered[covered]], is_unassigned[covered] = (
                    uncovered[candidate],
                    False,
                )
        uncovered = uncovered[is_unassigned]
    return centres


def _pruning_terms(
    left: CoverTree, right: CoverTree, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Augment the centres so that a single matrix product is negative only for node pairs that can be pruned.

    For unit vectors, |x - y| <= a + b is equivalent to x.y + ab + (a^2/2 - 1) + b^2/2 >= 0. The tolerance
    exceeds any single-precision rounding error, so rounding can cause extra checks but never a missed pair.
    """
    tolerance = math.ldexp(left.centres.shape[1] + 8, -19)
    a, b = left.radii + max_distance, right.radii
    left_terms = np.column_stack(
        [left.centres, a, a**2 / 2 - 1 + tolerance, np.ones_like(a)]
    )
    right_terms = np.column_stack([right.centres, b, np.ones_like(b), b**2 / 2])
    return left_terms.astype(np.float32), right_terms.astype(np.float32)


def _drop_empty_rows_and_columns(
    rows: np.ndarray, columns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns where the mask is all false."""
    keep_rows = mask.any(axis=1)
    keep_columns = mask.any(axis=0)
    return (
        rows[keep_rows],
        columns[keep_columns],
        mask[keep_rows].compress(keep_columns, axis=1),
    )
