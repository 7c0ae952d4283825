"""Tests for approximate nearest neighbour search, using brute-force search as the reference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import get_physical_plan
from tillcast.llm import neighbours
from tillcast.llm.neighbours import NeighbourIndex
from tillcast.llm.stable_hash import SearchSettings, StableHash, generate_perturbations
from tillcast.sources.storage import local_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors, query_id, k):
    scores = {
        vec_id: float(np.cumsum(np.multiply(vectors[query_id], vector))[-1])
        for vec_id, vector in vectors.items()
    }
    top_ids = sorted(
        set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


def test_probes_are_distinct_and_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2, 3000, 16)) * [[[1]], [[0.3]]]
    queries, nearby_points = (
        batch / np.linalg.norm(batch, axis=1, keepdims=True)
        for batch in points.cumsum(axis=0)
    )
    tables = replace(
        StableHash.draw(1.0, 16, 2, 5, 1.0, seed=0),
        steps=generate_perturbations(5, 1000),
    )
    assert len({tuple(step) for step in tables.steps}) == 3**5
    assert (tables.probe(queries)[1][..., 0] == tables.place(queries)[1]).all()
    hits_per_probe = (
        tables.probe(queries)[1] == tables.place(nearby_points)[1][..., None]
    ).sum(axis=(0, 1))
    mean_hits = [
        batch.mean() for batch in np.split(hits_per_probe, [1, 4, 12, 40, 120])
    ]
    assert mean_hits == sorted(mean_hits, reverse=True)


def test_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    points = centres[rng.integers(30, size=2400)] + rng.normal(0, 0.3, (2400, 12))
    points *= rng.uniform(0.7, 1.3, (2400, 1))
    points[::3] = 1.2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = local_table(spark, vectors.items(), VECTORS_SCHEMA)
    index = NeighbourIndex.build(
        df, 10, SearchSettings(block_rows=300, block_queries=40)
    )
    actual = set(map(tuple, index.search(df.where("vec_id % 20 = 0")).collect()))
    expected = [
        row
        for query_id in range(0, 2400, 20)
        for row in brute_force_top_k(vectors, query_id, 10)
    ]
    assert len(actual) == len(expected)
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.9 * len(expected)
    assert index.recall >= 0.9
    is_candidate = np.isin(
        index.tables.place(points)[1], index.tables.probe(points[1:2])[1]
    ).any(axis=1)
    assert is_candidate.mean() < 0.9


def test_multi_table_search_returns_top_k_of_all_candidates_with_ties(spark):
    points = np.random.default_rng(2).choice([-2.0, -1.0, 1.0, 2.0], (900, 6))
    df = local_table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = NeighbourIndex.build(
        df, 5, SearchSettings(tables=3, max_probes=8, recall=0.7)
    )
    assert len(index.tables) == 3
    buckets = index.tables.place(points)[1]
    expected = []
    for query_id in range(0, 900, 30):
        is_candidate = (
            buckets[..., None] == index.tables.probe(points[[query_id]])[1]
        ).any(axis=(1, 2))
        assert 5 < is_candidate.sum() < len(points)
        expected += brute_force_top_k(
            {
                vec_id: points[vec_id]
                for vec_id in [query_id, *np.flatnonzero(is_candidate)]
            },
            query_id,
            5,
        )
    assert (
        sorted(map(tuple, index.search(df.where("vec_id % 30 = 0")).collect()))
        == expected
    )


def test_invalid_rows_are_ignored_and_incomplete_results_fall_back_to_exact_search(
    spark, monkeypatch
):
    monkeypatch.setattr("tillcast.llm.neighbours.MERGE_FAN_IN", 2)
    plans, original_ranked = [], neighbours._ranked
    monkeypatch.setattr(
        neighbours,
        "_ranked",
        lambda top_k_df: plans.append(get_physical_plan(top_k_df))
        or original_ranked(top_k_df),
    )
    vectors = {1: [1, 0], 2: [1, 0], 3: [1, 0], 4: [-2, 0.5], 5: [0, 1e-3], 6: [7, 7]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        *vectors.items(),
        (1, [1, 0]),
        (6, [3, 3]),
        (None, [5, 5]),
        *enumerate(invalid_vectors, 10),
    ]
    df = local_table(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["id", "vector", "score"], lit("mine"))
    )
    actual = (
        NeighbourIndex.build(df, 20, SearchSettings(block_rows=2)).search(df).collect()
    )
    assert sorted(map(tuple, actual)) == [
        row for query_id in vectors for row in brute_force_top_k(vectors, query_id, 20)
    ]
    assert len(plans) == 2 and not any(
        join in plan for plan in plans for join in ("NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_search_returns_no_rows_without_candidates(spark, rows):
    df = local_table(spark, rows, VECTORS_SCHEMA)
    assert NeighbourIndex.build(df, 3).search(df).collect() == []
