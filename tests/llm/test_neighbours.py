"""Tests for nearest-neighbour search, using brute-force inner products as the reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import neighbours
from emberline.llm.neighbours import nearest_neighbours
from emberline.llm.stable_hashing import VectorSpace, generate_hash_tables
from tests.support import make_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_with_varying_norms_many_duplicates_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 700)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 100)
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((4000, 24)) * rng.uniform(0.5, 2, (4000, 1))
    matrix[::3] = matrix[0]
    vectors = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA).withColumn(
        "score", F.lit("extra")
    )
    result = collect_sorted_tuples(
        nearest_neighbours(
            vectors, vectors.filter("vec_id % 20 = 0"), k=20, tuning_queries=50
        )
    )

    hits = 0
    for query_id in range(0, 4000, 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        query_rows = [row[1:] for row in result if row[0] == query_id]
        ids = [vec_id for _, vec_id, _ in query_rows]
        assert query_rows == [
            (rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(ids, start=1)
        ]
        assert len(set(ids) - {query_id}) == 20 and ids == sorted(
            ids, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits / len(result) >= 0.9


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (2, [3.0]),
        (1, [1.0, 1.0]),
        (3, [-1.0, 0.0, 9.0]),
        (3, [-2.0, 0.0]),
    ]
    vectors = make_df(
        spark,
        [
            *rows,
            (None, [9.0, 9.0]),
            *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
        VECTORS_SCHEMA,
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    assert collect_sorted_tuples(result) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(vectors, vectors)
    assert (result.collect(), result.columns) == (
        [],
        ["query_id", "rank", "vec_id", "score"],
    )


def test_probes_are_ordered_by_distance_to_query():
    tables = generate_hash_tables(VectorSpace(3, 1.0), n_tables=1, n_functions=5)
    query = np.array([0.6, 0.0, -0.8])
    slots, offsets = np.divmod(
        tables.directions[0, :, :3] @ query + tables.shifts[0], 1
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.where(perturbations < 0, offsets, 1 - offsets) ** 2 * np.abs(perturbations)
    ).sum(axis=1)
    expected = (
        slots.astype(np.int64) + perturbations[np.argsort(costs)]
    ) @ tables.factors[0]
    assert tables.probes(query[None], 0, 40)[0].tolist() == expected[:40].tolist()
