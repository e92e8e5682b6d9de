"""Tests for graph-based approximate nearest-neighbour search against exact results."""

import math

import numpy as np
import pytest

from morrowatt.llm.neighbours import build_index, search_index
from morrowatt.llm.pruned_graph import PrunedGraph
from tests.builders import create_df, rows
from tests.llm.samples import with_conflicting_columns


def create_embeddings_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, records, "vec_id long, embedding array<double>")
    )


def scattered(chance):
    return chance.normal(size=(3000, 48))


def crowded(chance):
    """Generate well-separated clusters, one of which is very dense and holds a third of the points."""
    centres = 10 * chance.normal(size=(20, 48))
    cluster_points = centres[chance.integers(20, size=2000)] + chance.normal(
        size=(2000, 48)
    )
    return chance.permutation(
        np.vstack([cluster_points, centres[0] + 1e-3 * chance.normal(size=(1000, 48))])
    )


@pytest.mark.parametrize("make_points", [scattered, crowded])
def test_recall_is_high_and_distances_are_exact(spark, make_points):
    points = make_points(np.random.default_rng(0))
    embeddings_df = create_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(embeddings_df, shard_size=1500)
    assert sorted(
        vec_id for (ids,) in rows(index, "vec_ids") for vec_id in ids
    ) == list(range(3000))
    neighbours = rows(
        search_index(index, embeddings_df.filter("vec_id % 20 = 0"), block_size=60)
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        exact_distances = np.linalg.norm(points - points[query_id], axis=1)
        _, ranks, ids, distances = zip(
            *(row for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(exact_distances[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(exact_distances)[1:11]))
    assert hits / 1500 >= 0.98


def test_breaks_ties_by_smallest_id_with_many_duplicates(spark):
    embeddings_df = create_embeddings_df(
        spark,
        [*((n, [1.0, 1.0]) for n in range(500)), (600, [5.0, 4.0]), (-1, [9.0, 7.0])],
    )
    neighbours = rows(
        search_index(
            build_index(embeddings_df, shard_size=200),
            embeddings_df.filter("vec_id IN (1, 600)"),
            k=3,
        )
    )
    assert neighbours[:3] == [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (1, 3, 3, 0.0)]
    assert neighbours[3:] == [(600, 1, -1, 5.0), (600, 2, 0, 5.0), (600, 3, 1, 5.0)]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    records = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*records, *enumerate(invalid_vectors, 10)]
    )
    assert rows(search_index(build_index(embeddings_df), embeddings_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_tables(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        rows(search_index(build_index(empty_df), single_row_df))
        == rows(search_index(build_index(single_row_df), empty_df))
        == []
    )


def test_relaxed_pruning_keeps_more_edges_without_self_loops_or_duplicates():
    points = np.random.default_rng(0).normal(size=(400, 2))
    strict, relaxed = (PrunedGraph.build(points, 16, 32, alpha) for alpha in (1.0, 1.5))
    assert (strict.edges != strict.none).sum() < (relaxed.edges != relaxed.none).sum()
    for node, row in enumerate(relaxed.edges):
        edges = row[row != relaxed.none].tolist()
        assert node not in edges and len(edges) == len(set(edges)) > 0
