"""Cover tree index for a block of vectors, and dual-tree maximum inner product search between two blocks.

The bounds follow Curtin and Ram, "Dual-tree Fast Exact Max-kernel Search" (2014).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

LEAF_SIZE = 128
MAX_CHILDREN = 16
SCAN_POINTS = 512

# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
# Reject a split if a child retains this fraction of both the parent's points and radius, as it would not help pruning.
_STALL_RATIO = 0.9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class CoverTree:
    """Tree of nested balls, each centred on one of its points. Node 0 is the root; each node's points are contiguous.

    A node's children form an epsilon-net of its points: the first shares its centre, together they cover all its
    points, and their centres are at least the covering radius apart. The net is refined until that radius is half
    the parent's or `MAX_CHILDREN` is reached, which keeps construction near-linear in high dimensions.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        points = vectors.astype(np.float64)
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        self.children = []
        for start, stop in spans:
            node_points = points[order[start:stop]]
            distances = _distances(node_points, 0)
            radii.append(distances.max())
            first_child = len(spans)
            if len(node_points) > leaf_size and (
                net := _build_greedy_net(node_points, distances)
            ):
                child_order, child_sizes = net
                order[start:stop] = order[start:stop][child_order]
                spans += pairwise([start, *(start + np.cumsum(child_sizes))])
            self.children.append(np.arange(first_child, len(spans)))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.start, self.stop = np.array(spans).T
        self.radius = np.array(radii)
        self.centre = points[order[self.start]]
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])


def search(
    queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool
) -> Iterator[Matches]:
    """Yield batches of (query IDs, data IDs, inner products) that include each query's top k matches and all ties.

    Both trees are traversed together. A data node is pruned for a group of queries once the upper bound on their
    pairwise scores falls below the group's lowest kth-best score. Data IDs must be unique.
    """
    effective_k = k + skip_own_id
    stack = [(0, np.array([0]), -np.inf)]
    while stack:
        group, nodes, threshold = stack.pop()
        lower_bounds, upper_bounds = _score_bounds(queries, group, data, nodes)
        if len(nodes) >= effective_k:
            threshold = max(
                threshold, np.partition(lower_bounds, -effective_k)[-effective_k]
            )
        is_candidate = upper_bounds >= threshold
        nodes, upper_bounds = nodes[is_candidate], upper_bounds[is_candidate]
        expand_mask = ~data.is_leaf[nodes] & (
            queries.is_leaf[group] | (data.radius[nodes] > queries.radius[group])
        )
        if expand_mask.any():
            next_nodes = np.concatenate(
                [
                    nodes[~expand_mask],
                    *(data.children[node] for node in nodes[expand_mask]),
                ]
            )
            stack.append((group, next_nodes, threshold))
        elif queries.is_leaf[group]:
            yield from _scan_leaves(
                queries, group, data, nodes, upper_bounds, effective_k, skip_own_id
            )
        else:
            stack += [(child, nodes, threshold) for child in queries.children[group]]


def _score_bounds(
    queries: CoverTree, group: int, data: CoverTree, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound the query group's scores per data node: a lower bound for its centre, an upper bound for all its points."""
    radius = queries.radius[group]
    norm = queries.norm[group]
    centre_scores = data.centre[nodes] @ queries.centre[group]
    margin = radius * data.norm[nodes] + _BOUND_TOLERANCE * (norm + radius) * (
        data.norm[nodes] + data.radius[nodes]
    )
    return centre_scores - margin, centre_scores + margin + data.radius[nodes] * (
        norm + radius
    )


def _scan_leaves(
    queries: CoverTree,
    group: int,
    data: CoverTree,
    leaves: np.ndarray,
    bounds: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> Iterator[Matches]:
    """Score leaves by descending upper bound, stopping once the rest cannot reach the group's lowest kth-best score."""
    query_slice = slice(queries.start[group], queries.stop[group])
    ids = queries.ids[query_slice]
    vectors = queries.vectors[query_slice]
    order = np.argsort(-bounds)
    point_indices = np.concatenate(
        [np.arange(data.start[leaf], data.stop[leaf]) for leaf in leaves[order]]
    )
    bounds = np.repeat(bounds[order], (data.stop - data.start)[leaves[order]])
    top_scores = np.full((len(ids), k), -np.inf)
    for start in range(0, len(point_indices), SCAN_POINTS):
        if bounds[start] < top_scores.min():
            return
        batch_indices = point_indices[start : start + SCAN_POINTS]
        scores = vectors @ data.vectors[batch_indices].T
        top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[:, -k:]
        is_candidate = scores >= top_scores[:, :1]
        if skip_own_id:
            is_candidate &= ids[:, None] != data.ids[batch_indices]
        rows, columns = np.nonzero(is_candidate)
        yield ids[rows], data.ids[batch_indices[columns]], scores[rows, columns]


def _build_greedy_net(
    points: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Select child centres by farthest-first traversal.

    Returns the point indices grouped by child (centre first) and the child sizes, or None if the split stalls.
    """
    radius = distances.max()
    assignments = np.zeros(len(points), np.intp)
    for child in range(1, MAX_CHILDREN):
        if distances.max() <= radius / 2:
            break
        child_distances = _distances(points, distances.argmax())
        assignments[child_distances < distances] = child
        distances = np.minimum(distances, child_distances)
    child_sizes = np.bincount(assignments)
    if (
        child_sizes.max() >= _STALL_RATIO * len(points)
        and distances.max() >= _STALL_RATIO * radius
    ):
        return None
    return np.lexsort((distances, assignments)), child_sizes


def _distances(points: np.ndarray, centre_index: int) -> np.ndarray:
    offsets = points - points[centre_index]
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
