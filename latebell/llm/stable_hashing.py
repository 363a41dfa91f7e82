"""p-stable locality-sensitive hashing (LSH) with query-directed probing, for maximum inner product search.

Hashes are floors of Gaussian projections (Datar, Immorlica, Indyk and Mirrokni, 2004), and probing follows Lv,
Josephson, Wang, Charikar and Li, "Multi-Probe LSH" (2007). Both work on distances, so an extra coordinate maps rows
onto a sphere, where a smaller distance to a query means a larger inner product (Bachrach et al., 2014).
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from latebell.llm.batches import mix64

# Tried during fitting, most selective first: hashes per table, and bucket width relative to the true-neighbour distance.
_CANDIDATE_SETTINGS = [
    (hashes, 2.0) for hashes in (24, 20, 16, 14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2)
] + [(1, 4.0), (1, 16.0)]


def augment_rows(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with a norm of at most `radius` onto the unit sphere by scaling them and appending a coordinate."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def augment_queries(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def generate_perturbations(n_hashes: int, n_probes: int) -> np.ndarray:
    """Generate the most likely perturbations, best first: one row per probe, with a 1 for each boundary crossed.

    A bucket has two boundaries per hash, indexed here by increasing distance from the query. The probability that a
    neighbour lies beyond a set of boundaries falls with the sum of their squared distances, whose means are known.
    """
    ranks = np.arange(1, n_hashes + 1)
    mean_squares = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        [mean_squares, (1 - ranks / (n_hashes + 1) + mean_squares)[::-1]]
    )
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < n_probes:
        _, boundaries = heapq.heappop(heap)
        if all(
            2 * n_hashes - 1 - boundary not in boundaries for boundary in boundaries
        ):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * n_hashes:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * n_hashes)]
            for boundaries in selected
        ],
        np.uint64,
    )


@dataclass(frozen=True)
class Hashing:
    """The hash functions of all LSH tables. A bucket's key is a hashed random linear combination of its coordinates."""

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    crossings: np.ndarray
    sample_recall: float = 1.0

    @classmethod
    def draw(
        cls,
        radius: float,
        shape: tuple[int, int, int],
        width: float,
        n_probes: int,
        seed: int,
    ) -> "Hashing":
        """Sample random hash functions for `shape`: (tables, hashes per table, dimensions)."""
        rng, (n_tables, n_hashes, n_dimensions) = np.random.default_rng(seed), shape
        directions = rng.standard_normal((n_tables, n_hashes, n_dimensions + 1)) / width
        # Integer shifts leave the bucket boundaries unchanged; they keep the keys of different tables distinct.
        shifts = rng.random((n_tables, n_hashes)) + rng.integers(
            1 << 16, size=(n_tables, n_hashes)
        )
        multipliers = rng.integers(1 << 64, size=(n_tables, n_hashes), dtype=np.uint64)
        return cls(
            radius,
            directions,
            shifts,
            multipliers,
            generate_perturbations(n_hashes, n_probes),
        )

    def _located(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coordinates, fraction = np.divmod(
            np.tensordot(points, self.directions, (1, 2)) + self.shifts, 1
        )
        return (coordinates.astype(np.int64).view(np.uint64) * self.multipliers).sum(
            axis=2
        ), fraction

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row in each table."""
        return mix64(self._located(augment_rows(rows, self.radius))[0]).view(np.int64)

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets that each query probes in each table, ordered by estimated success probability."""
        base_keys, fraction = self._located(augment_queries(queries))
        nearest_first = np.argsort(
            np.concatenate([fraction, 1 - fraction], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)
        sorted_deltas = np.take_along_axis(key_deltas[None], nearest_first, axis=2)
        return mix64(base_keys[:, :, None] + sorted_deltas @ self.crossings.T).view(
            np.int64
        )


def fit_hashing(
    queries: np.ndarray,
    neighbours: np.ndarray,
    radius: float,
    n_tables: int,
    max_probes: int,
    target_recall: float,
    seed: int,
) -> Hashing:
    """Choose the most selective hashing, with the fewest probes, that reaches `target_recall` on true neighbour pairs."""
    distances = np.linalg.norm(
        augment_queries(queries) - augment_rows(neighbours, radius), axis=1
    )
    distance_scale = max(np.quantile(distances, 0.9), 1e-3)
    unique_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes, width in _CANDIDATE_SETTINGS:
        hashing = Hashing.draw(
            radius,
            (n_tables, n_hashes, queries.shape[1]),
            width * distance_scale,
            max_probes,
            seed,
        )
        probes, buckets = hashing.probes(unique_queries), hashing.buckets(neighbours)
        hits = sum(
            probes[query_idx, table] == buckets[:, table, None]
            for table in range(n_tables)
        )
        recall_curve = (hits.cumsum(axis=1) > 0).mean(axis=0)
        if recall_curve[-1] >= target_recall:
            break
    n_probes = min(np.searchsorted(recall_curve, target_recall) + 1, len(recall_curve))
    return replace(
        hashing,
        crossings=hashing.crossings[:n_probes],
        sample_recall=float(recall_curve[n_probes - 1]),
    )
