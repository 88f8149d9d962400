"""Tests for the learned index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_rows
from velocensus.llm import queries
from velocensus.llm.neighbours import build_index, measure_recall, search
from velocensus.llm.router import build_knn_graph, partition_graph


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[np.arange(count) % 30] + rng.normal(
        0, 0.2, (count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_knn(matrix, query_ids, k=5):
    scores = {}
    norms = np.linalg.norm(matrix, axis=1)
    for query_id in query_ids:
        cosines = (matrix * matrix[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            row
            for row in np.argsort(-cosines, kind="stable").tolist()
            if row != query_id
        ]
        scores |= {(query_id, row): cosines[row] for row in nearest[:k]}
    return scores


def test_recall_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = sorted(read_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_knn(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 50)
    )
    actual = queries.nearest_neighbours(spark, folder).collect()
    hits = {
        (row[0], row.vec_id): row.score
        for row in actual
        if (row[0], row.vec_id) in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-14)


def test_clustered_vectors_yield_balanced_partitions_and_few_probes(spark):
    vectors = table(spark, enumerate(make_clustered_vectors(3000).tolist()))
    index = build_index(vectors, sample_size=1500)
    assert index.sizes.sum() == 3000 and index.sizes.max() < 2.5 * index.sizes.mean()
    assert index.router.probes <= index.router.partitions / 4
    assert measure_recall(index, vectors.filter("vec_id % 7 = 0")) >= 0.9


def test_graph_partitioning_reduces_edge_cut_and_stays_balanced():
    graph = build_knn_graph(make_clustered_vectors(900), 900)
    initial = np.random.default_rng(0).permutation(900) % 10
    refined = partition_graph(graph, initial)
    assert (refined[graph] != refined[:, None]).mean() < (
        initial[graph] != initial[:, None]
    ).mean() / 3
    assert np.bincount(refined).max() <= 95


def test_probing_all_partitions_is_exact_with_skew_and_small_blocks(spark):
    matrix = make_clustered_vectors(600)
    matrix[::3] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    result_df = search(
        build_index(vectors),
        vectors.filter("vec_id % 5 = 0"),
        probes=600,
        block_rows=40,
    )
    expected = brute_force_knn(matrix, range(0, 600, 5))
    assert [(row.query_id, row.vec_id) for row in sorted(result_df.collect())] == list(
        expected
    )


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [(1, [1e200, 0.0]), (2, [1e-200]), (3, [3.0, 0.0, 4.0])]
    vectors = table(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [1.0]), *valid_rows, *valid_rows],
    )
    vectors = vectors.withColumns(
        {name: F.lit("mine") for name in ("id", "vector", "part", "score")}
    )
    expected_score = pytest.approx(0.6)
    assert sorted(search(build_index(vectors), vectors).collect()) == [
        (1, 1, 2, 1),
        (1, 2, 3, expected_score),
        (2, 1, 1, 1),
        (2, 2, 3, expected_score),
        (3, 1, 1, expected_score),
        (3, 2, 2, expected_score),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_when_there_are_no_neighbours(spark, rows):
    vectors = table(spark, rows)
    assert search(build_index(vectors), table(spark, [(0, [1.0])])).collect() == []
