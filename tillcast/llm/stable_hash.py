"""Multi-probe locality-sensitive hashing (LSH) with 2-stable random projections.

Based on Datar et al. (2004) and Lv et al., "Multi-Probe LSH" (2007). An extra coordinate gives all indexed vectors
unit norm, which reduces maximum inner product search to Euclidean nearest neighbour search (Bachrach et al., 2014).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 32
WIDTH_IN_DISTANCES = 2.5


def project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Project indexed vectors onto the unit sphere. No vector's norm may exceed ``max_norm``."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(0))]
    )


def project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    """Project queries onto the same unit sphere. Normalizing a query does not change the ranking of its results."""
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def generate_perturbations(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the ``n_probes`` lowest-cost perturbation vectors, starting with the query's own bucket.

    Column ``j`` is the hash in which the query is ``j``-th closest to a bucket boundary; 1 crosses that boundary and
    -1 the opposite one. The cost is the expected sum of squared distances to the boundaries crossed.
    """
    perturbations = np.zeros((1, 0), np.int64)
    costs = np.zeros(1)
    for rank in range(1, n_hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
        costs = np.add.outer(
            costs, [0, near_cost, 1 - rank / (n_hashes + 1) + near_cost]
        ).ravel()
        best = np.argsort(costs, kind="stable")[:n_probes]
        perturbations = np.column_stack(
            [perturbations[best // 3], np.array([0, 1, -1])[best % 3]]
        )
        costs = costs[best]
    return perturbations


@dataclass(frozen=True)
class StableHash:
    """LSH tables built from hash functions of the form ``floor(direction . point + shift)``.

    A bucket key is a random linear combination of a table's hashes. Using only the first ``cell_hashes`` gives the key
    of its cell, a group of buckets that are stored together. With zero hashes, all vectors share one bucket.
    """

    longest: float
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    cell_hashes: int
    steps: np.ndarray

    @classmethod
    def draw(
        cls,
        max_norm: float,
        dimensions: int,
        tables: int,
        hashes: int,
        width: float,
        seed: int,
    ) -> "StableHash":
        """Create random tables that have one cell each and probe only the query's own bucket."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimensions + 1, tables, hashes)) / width
        factors = rng.integers(1 << 62, size=(tables, hashes))
        return cls(
            max_norm,
            directions,
            rng.random((tables, hashes)),
            factors,
            0,
            generate_perturbations(hashes, 1),
        )

    def __len__(self) -> int:
        return len(self.factors)

    def table(self, index: int) -> "StableHash":
        """Return a copy containing only the table at ``index``, with its keys unchanged."""
        idx = [index]
        return replace(
            self,
            directions=self.directions[:, idx],
            shifts=self.shifts[idx],
            factors=self.factors[idx],
        )

    def _project(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the projections, the cell and bucket factors, and each point's cell and bucket keys per table."""
        projected = np.tensordot(points, self.directions, 1) + self.shifts
        cell_mask = np.arange(self.factors.shape[1]) < self.cell_hashes
        factors = np.stack([self.factors * cell_mask, self.factors])[:, None]
        return (
            projected,
            factors,
            (np.floor(projected).astype(np.int64) * factors).sum(axis=-1),
        )

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell and bucket keys of indexed vectors, each with shape (vectors, tables)."""
        return self._project(project_to_sphere(vectors, self.longest))[2]

    def probe(self, queries: np.ndarray) -> np.ndarray:
        """Return the cell and bucket keys to probe, each with shape (queries, tables, probes)."""
        projected, factors, keys = self._project(project_queries_to_sphere(queries))
        centre_offsets = projected % 1 - 0.5
        boundary_order = np.argsort(-np.abs(centre_offsets), axis=-1)[None]
        key_deltas = np.take_along_axis(
            np.where(centre_offsets < 0, -factors, factors), boundary_order, axis=-1
        )
        return keys[..., None] + key_deltas @ self.steps.T


@dataclass(frozen=True)
class SearchSettings:
    """LSH search settings. Hashes and probes per table are tuned to reach the target ``recall`` on sampled queries.

    ``tuning_queries`` and ``tuning_rows`` cap the sample sizes. ``bucket_rows`` is the target bucket size, but buckets
    are made coarser if ``max_probes`` per table cannot reach the target recall. ``block_rows`` and ``block_queries``
    cap how much data one call holds in memory.
    """

    tables: int = 6
    max_probes: int = 256
    recall: float = 0.96
    bucket_rows: int = 32
    block_rows: int = 8192
    block_queries: int = 2048
    tuning_queries: int = 200
    tuning_rows: int = 1000
    seed: int = 0


def tune_lsh(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    n_rows: int,
    max_norm: float,
    settings: SearchSettings,
) -> tuple[StableHash, float]:
    """Find the most selective tables and fewest probes that reach the target recall.

    Returns the tables and their measured recall. ``queries`` and ``neighbours`` are paired row by row. ``sample`` is
    used to estimate the probability that two indexed vectors collide under a single hash.
    """
    distances = np.linalg.norm(
        project_queries_to_sphere(queries) - project_to_sphere(neighbours, max_norm),
        axis=1,
    )
    width = WIDTH_IN_DISTANCES * max(np.quantile(distances, 0.9), 1e-3)
    dimensions = queries.shape[1]
    sample_keys = StableHash.draw(
        max_norm, dimensions, 64, 1, width, settings.seed
    ).place(sample)[1]
    neg_log_collision_prob = -math.log(
        np.mean(sample_keys == np.roll(sample_keys, 1, axis=0)).clip(0.01, 0.99)
    )

    def estimate_n_hashes(target_rows: int) -> int:
        return min(
            int(math.log(max(n_rows / target_rows, 1)) / neg_log_collision_prob),
            MAX_HASHES,
        )

    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    for n_hashes in range(estimate_n_hashes(settings.bucket_rows), -1, -1):
        lsh = StableHash.draw(
            max_norm,
            dimensions,
            settings.tables if n_hashes else 1,
            n_hashes,
            width,
            settings.seed,
        )
        lsh = replace(lsh, steps=generate_perturbations(n_hashes, settings.max_probes))
        hits = (
            lsh.probe(unique_queries)[1][inverse.ravel()]
            == lsh.place(neighbours)[1][..., None]
        ).any(axis=1)
        recalls = np.maximum.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= settings.recall:
            break
    n_probes = int(np.argmax(recalls >= settings.recall)) + 1
    lsh = replace(
        lsh,
        steps=lsh.steps[:n_probes],
        cell_hashes=estimate_n_hashes(settings.block_rows),
    )
    return lsh, float(recalls[n_probes - 1])
