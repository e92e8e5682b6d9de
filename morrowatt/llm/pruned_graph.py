"""Nearest neighbour search graph for one shard. Search and pruning are vectorized, with one matrix row per query or node."""

from __future__ import annotations

import numpy as np

from morrowatt.llm import arrays

N_ENTRIES = 16
INSERT_BATCH_SIZE = 256
# Query coordinates are clipped to this multiple of the shard's radius during search.
SENTINEL_COORDINATE = 1e15


class PrunedGraph:
    """Directed graph over distinct points, with adjacency lists in ``edges`` and search entry points in ``entries``.

    The node id ``len(points)`` is a sentinel for "no node" and pads the adjacency lists.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray, entry_points: np.ndarray):
        self.edges = edges
        self.entries = entry_points
        self.none = len(points)
        self._centre = np.median(points, axis=0)
        self._radius = np.median(np.abs(points - self._centre).max(axis=1)) or 1.0
        self._points = self._single_precision(np.vstack([points, self._centre]))

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> PrunedGraph:
        """Build the graph by inserting points in a seeded random order, starting with the most central one.

        A greedy search of width ``beam_width`` finds each point's candidate neighbours, pruning keeps up to ``degree``
        of them, and reverse edges are added. A node is pruned again once it has more than 1.5 times ``degree`` edges.
        Nodes that are unreachable at the end become entry points, so that every point can be found.
        """
        num_points = len(points)
        graph = cls(
            points,
            np.full((num_points, degree + degree // 2), num_points, np.int32),
            np.zeros(0, int),
        )
        order = np.random.default_rng(0).permutation(num_points)
        order = np.roll(order, -np.square(graph._points[order]).sum(axis=1).argmin())
        num_inserted = 1
        while num_inserted < num_points:
            graph.entries, nodes = (
                order[: min(num_inserted, N_ENTRIES)],
                order[
                    num_inserted : num_inserted + min(num_inserted, INSERT_BATCH_SIZE)
                ],
            )
            _, visited = graph._search(graph._points[nodes], beam_width)
            graph._prune(nodes, visited, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            num_inserted += len(nodes)
        graph.entries = np.concatenate([graph.entries, graph._unreachable()])
        return graph

    def nearest(self, queries: np.ndarray, beam_width: int) -> list[np.ndarray]:
        """Return the nearest nodes that a beam search of width ``beam_width`` finds for each query."""
        beams, _ = self._search(self._single_precision(queries), beam_width)
        return [nodes[nodes != self.none] for nodes in beams]

    def _single_precision(self, points: np.ndarray) -> np.ndarray:
        return np.clip(
            (points - self._centre) / self._radius,
            -SENTINEL_COORDINATE,
            SENTINEL_COORDINATE,
        ).astype(np.float32)

    def _search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's nearest unvisited node until its beam is exhausted. Return the beams and visited nodes.

        Each beam slot is packed into one sortable integer: the squared distance bits, the node id and a visited flag.
        """
        empty_slot = (
            np.int64(np.float32(np.inf).view(np.int32)) << 32 | self.none << 1 | 1
        )
        beams = np.full((len(queries), beam_width), empty_slot)
        seen = np.zeros((len(queries), self.none + 1), bool)
        seen[:, self.none] = True
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        visited = []
        while len(active):
            row, column = np.nonzero(~seen[active[:, None], candidates])
            query_idx = active[row]
            node_ids = candidates[row, column]
            seen[query_idx, node_ids] = True
            diffs = self._points[node_ids] - queries[query_idx]
            new_slots = np.full(candidates.shape, empty_slot)
            new_slots[row, column] = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64)
                << 32
                | node_ids << 1
            )
            beams[active] = merged = np.sort(np.hstack([beams[active], new_slots]))[
                :, :beam_width
            ]
            nearest_idx = (merged & 1).argmin(axis=1)
            has_unvisited = beams[active, nearest_idx] & 1 == 0
            active = active[has_unvisited]
            nearest_idx = nearest_idx[has_unvisited]
            beams[active, nearest_idx] |= 1
            visited.append(np.full(len(queries), self.none))
            visited[-1][active] = _unpack_node_ids(beams[active, nearest_idx])
            candidates = self.edges[visited[-1][active]]
        return _unpack_node_ids(beams), np.column_stack(visited)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select up to ``degree`` neighbours for each node from its distinct candidates, nearest first.

        A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node is. A first pass with
        a factor of 1 selects edges in diverse directions, so that a dense cluster cannot use up all of them.
        """
        diffs = self._points[candidates] - self._points[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        sq_dists = np.einsum("ijj->ij", dot_products).copy()
        remaining_sq_dists = np.where(candidates == self.none, np.inf, sq_dists)
        sq_dists_to_selected = np.full_like(remaining_sq_dists, np.inf)
        num_selected = np.zeros(len(nodes), int)
        self.edges[nodes] = self.none
        for factor in (1.0, alpha**2):
            rows = np.flatnonzero(num_selected < degree)
            while len(rows):
                eligible_sq_dists = np.where(
                    factor * sq_dists_to_selected[rows] > remaining_sq_dists[rows],
                    remaining_sq_dists[rows],
                    np.inf,
                )
                best_idx = eligible_sq_dists.argmin(axis=1)
                has_candidate = (
                    eligible_sq_dists[np.arange(len(rows)), best_idx] < np.inf
                )
                rows = rows[has_candidate]
                best_idx = best_idx[has_candidate]
                self.edges[nodes[rows], num_selected[rows]] = candidates[rows, best_idx]
                remaining_sq_dists[rows, best_idx] = np.inf
                sq_dists_to_best = (
                    sq_dists[rows]
                    + sq_dists[rows, best_idx, None]
                    - 2 * dot_products[rows, best_idx]
                )
                sq_dists_to_selected[rows] = np.minimum(
                    sq_dists_to_selected[rows], sq_dists_to_best
                )
                num_selected[rows] += 1
                rows = rows[num_selected[rows] < degree]

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for the newly inserted nodes, and prune any nodes whose adjacency lists overflow."""
        row, column = np.nonzero(self.edges[nodes] != self.none)
        order = np.argsort(self.edges[nodes[row], column], kind="stable")
        sources = nodes[row[order]]
        targets = self.edges[nodes[row], column][order]
        bounds = arrays.group_bounds(targets)
        unique_targets = targets[bounds[:-1]]
        reverse_edges = np.full((len(unique_targets), np.diff(bounds).max()), self.none)
        reverse_edges[arrays.segment_ids(bounds), arrays.segment_positions(bounds)] = (
            sources
        )
        merged = np.sort(np.hstack([self.edges[unique_targets], reverse_edges]))
        out_degrees = (merged != self.none).sum(axis=1)
        max_degree = self.edges.shape[1]
        self.edges[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.argsort(out_degrees, kind="stable")[
            (out_degrees <= max_degree).sum() :
        ]
        for start in range(0, len(overflow_rows), INSERT_BATCH_SIZE):
            rows = overflow_rows[start : start + INSERT_BATCH_SIZE]
            self._prune(
                unique_targets[rows],
                merged[rows, : out_degrees[rows].max()],
                degree,
                alpha,
            )

    def _unreachable(self) -> np.ndarray:
        reached = np.arange(self.none + 1) == self.none
        frontier = self.entries
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~reached[frontier]]
        return np.flatnonzero(~reached)


def _unpack_node_ids(slots: np.ndarray) -> np.ndarray:
    return (slots & 0xFFFFFFFF) >> 1
