"""Test that pruned nearest-neighbour search matches a double-precision brute-force search."""

import math

import numpy as np
import pytest

from loanmart.llm.neighbours import find_nearest_neighbours, select_valid_vectors
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_full_recall_for_clusters_below_quantization_resolution(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 24))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-3 * vectors[2::6]
    df = corpus.with_clashing_columns(
        spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )
    actual = sorted(
        find_nearest_neighbours(
            df.filter("vec_id % 49 = 0"), df, 5, block_rows
        ).collect()
    )

    norms, expected = np.linalg.norm(vectors, axis=1), []
    for query_id in range(0, 2400, 49):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:5]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(nearest, start=1)
        ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [0.0, 1e-300]),
        (11, [0.0, 1e-300]),
        (12, [-2.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows],
        EMBEDDINGS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(df.filter("vec_id <= 11"), df, k=5)
    expected = [(10, 1, 11, 0.0), (10, 2, 12, -1.0), (11, 1, 10, 0.0), (11, 2, 12, 0.0)]
    assert sorted(neighbours_df.collect()) == expected
    assert find_nearest_neighbours(df, df.filter("vec_id < 6"), k=5).collect() == []


def test_deduplicates_hot_id_to_one_vector(spark):
    hot_id_rows = [(7, [float(i), 1.0]) for i in range(3000)]
    smaller_invalid_rows = [(7, [-math.inf, 1.0]), (7, [None, 1.0]), (7, [0.0, 0.0])]
    df = spark.createDataFrame(
        [(1, [0.0, 2.0]), *hot_id_rows, *smaller_invalid_rows], EMBEDDINGS_SCHEMA
    )
    assert sorted(select_valid_vectors(df).collect()) == [
        (1, 2, [0.0, 2.0]),
        (7, 2, [0.0, 1.0]),
    ]
    neighbours_df = find_nearest_neighbours(df, df, k=5, block_rows=1000)
    assert sorted(neighbours_df.collect()) == [(1, 1, 7, 1.0), (7, 1, 1, 1.0)]


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, k=5).collect() == []
