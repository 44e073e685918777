"""A flat proximity graph over unit vectors with robust pruning (Subramanya et al., 2019).

Adjacency lists are stored as a matrix of node ids, padded with -1. All steps are vectorized.
"""

import numpy as np

from shelfrank.llm.support.arrays import offsets, concat_ranges

_BATCH_SIZE = 256


def build_graph(
    points: np.ndarray, medoids: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Insert points in growing batches, linking each to nodes visited while searching for it."""
    graph = np.full((len(points), degree), -1)
    non_medoids = np.setdiff1d(np.arange(len(points)), medoids)
    batch, offset = medoids, 0
    while len(batch):
        visited = greedy_search(points, graph, medoids, points[batch], beam)
        graph[batch] = robust_prune(points, batch, visited, degree, alpha)

        # Add reverse edges, then re-prune any node that exceeds the maximum degree.
        rows, columns = np.nonzero(graph[batch] >= 0)
        targets, inverse = np.unique_inverse(graph[batch[rows], columns])
        candidates = np.hstack(
            [graph[targets], to_padded_matrix(inverse, batch[rows], len(targets))]
        )
        candidates = -np.sort(-candidates, axis=1)
        overflow = candidates[:, degree:].max(axis=1, initial=-1) >= 0
        graph[targets[~overflow]] = candidates[~overflow, :degree]
        graph[targets[overflow]] = robust_prune(
            points, targets[overflow], candidates[overflow], degree, alpha
        )

        batch = non_medoids[offset : offset + min(max(offset // 2, 8), _BATCH_SIZE)]
        offset += len(batch)
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's nearest candidates, skipping any much closer to a selected neighbour.

    Selecting c prunes every x with alpha * distance(c, x) <= distance(node, x). The first pass uses
    an alpha of 1, so near-duplicates can't displace long-range edges.
    """
    edges = np.full((len(nodes), degree), -1)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = nodes[start : start + _BATCH_SIZE]
        pool = candidates[start : start + _BATCH_SIZE]
        valid = (pool >= 0) & (pool != batch[:, None])
        dists = 1 - _cosine_similarities(
            points, np.where(valid, pool, -1), points[batch]
        )
        nearest = np.argsort(dists, axis=1)[:, : 2 * degree]
        rows = np.arange(len(batch))
        pool = pool[rows[:, None], nearest]
        dists = dists[rows[:, None], nearest]
        vectors = points[pool]
        pairwise_dists = 1 - vectors @ vectors.transpose(0, 2, 1)

        selected = np.zeros(dists.shape, bool)
        min_dists = np.full(dists.shape, np.inf, dists.dtype)
        for prune_factor in (1, alpha**2):
            while True:
                eligible = ~selected & (prune_factor * min_dists > dists)
                active = np.flatnonzero(
                    eligible.any(axis=1) & (selected.sum(axis=1) < degree)
                )
                if not len(active):
                    break
                closest = eligible[active].argmax(axis=1)
                selected[active, closest] = True
                min_dists[active] = np.minimum(
                    min_dists[active], pairwise_dists[active, closest]
                )
        neighbours = -np.sort(-np.where(selected, pool, -1), axis=1)[:, :degree]
        edges[start : start + _BATCH_SIZE, : neighbours.shape[1]] = neighbours
    return edges


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    medoids: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the nodes expanded by each query's best-first search from the medoids, -1 padded."""
    rows = np.arange(len(queries))[:, None]
    # Padding (-1) indexes the extra last column, so it always counts as seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [*medoids, -1]] = True
    nodes = np.tile(medoids, (len(queries), 1))
    scores = queries @ points[medoids].T
    expanded = np.zeros(nodes.shape, bool)
    visited = []
    while len(rows):
        top_k = (
            np.arange(len(rows))[:, None],
            np.argsort(-scores, axis=1, kind="stable")[:, :beam],
        )
        nodes = nodes[top_k]
        scores = scores[top_k]
        expanded = expanded[top_k]
        active = ~expanded.all(axis=1)
        rows = rows[active]
        nodes = nodes[active]
        scores = scores[active]
        expanded = expanded[active]

        to_expand = np.arange(len(rows)), expanded.argmin(axis=1)
        expanded[to_expand] = True
        visited.append(np.full(len(queries), -1))
        visited[-1][rows[:, 0]] = nodes[to_expand]
        neighbours = graph[nodes[to_expand]]
        neighbours[seen[rows, neighbours]] = -1
        seen[rows, neighbours] = True
        nodes = np.hstack([nodes, neighbours])
        expanded = np.hstack([expanded, neighbours < 0])
        scores = np.hstack(
            [scores, _cosine_similarities(points, neighbours, queries[rows[:, 0]])]
        )
    return np.stack(visited, axis=1)


def expand_range(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Run a range search from each query's seeds and return a query-by-node mask of matches.

    A node matches if its cosine similarity is at least `min_cosine`. The result size is unbounded:
    every match is expanded along incoming and outgoing edges until no new match is found.
    """
    sources, columns = np.nonzero(graph >= 0)
    endpoints = np.concatenate([sources, graph[sources, columns]])
    neighbours = np.roll(endpoints, len(sources))[np.argsort(endpoints)]
    degrees = np.bincount(endpoints, minlength=len(points))
    starts = offsets(degrees)

    matches = np.zeros((len(queries), len(points)), bool)
    discovered = matches.copy()
    visited = matches.copy()
    discovered[np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]] = True
    while len(frontier := np.flatnonzero(discovered & ~visited)):
        visited |= discovered
        for chunk in np.split(frontier, range(1 << 14, len(frontier), 1 << 14)):
            rows, nodes = np.divmod(chunk, len(points))
            in_range = np.einsum("ij,ij->i", queries[rows], points[nodes]) >= min_cosine
            rows, nodes = rows[in_range], nodes[in_range]
            matches[rows, nodes] = True
            adjacent = neighbours[concat_ranges(starts[nodes], degrees[nodes])]
            discovered[np.repeat(rows, degrees[nodes]), adjacent] = True
    return matches


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Group values by row index into a matrix padded with -1."""
    counts = np.bincount(rows, minlength=num_rows)
    mask = np.arange(max(counts.max(initial=0), 1)) < counts[:, None]
    matrix = np.full(mask.shape, -1)
    matrix[mask] = values[np.argsort(rows, kind="stable")]
    return matrix


def _cosine_similarities(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of nodes, with -inf for padding."""
    rows, columns = np.nonzero(nodes >= 0)
    similarities = np.full(nodes.shape, -np.inf, points.dtype)
    pairs = points.take(nodes[rows, columns], axis=0), queries.take(rows, axis=0)
    similarities[rows, columns] = np.einsum("ij,ij->i", *pairs)
    return similarities
