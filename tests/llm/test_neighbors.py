import numpy as np
import pytest

from plantledger.llm.neighbors import Quantizer, build_bit_index
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_estimates_are_unbiased_with_calibrated_errors():
    vectors = l2_normalize(np.random.default_rng(1).normal(0.3, size=(2000, 48)))
    quantizer = Quantizer(vectors.mean(axis=0), bits=256, seed=0)
    codes, *scalars = quantizer.encode(vectors[100:])
    estimates, errors = quantizer.estimate(vectors[:100], codes, *scalars)
    z_scores = (estimates - vectors[:100] @ vectors[100:].T) / errors
    assert codes.shape == (1900, 32)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05


def test_recall_against_brute_force_over_several_blocks(scattered):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.1, 10, (3000, 1))
    vectors[:600] = rng.normal(size=32) + rng.normal(scale=0.02, size=(600, 32))
    embeddings = table(scattered, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = build_bit_index(embeddings).search(
        embeddings.filter("vec_id % 10 = 0"), block_values=20_000
    )

    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    expected = {
        (n, neighbor_id)
        for n in range(0, 3000, 10)
        for neighbor_id in np.argsort(-cosines[n])[:5]
    }
    result = sorted(result.collect())
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.98 * len(
        expected
    )
    assert [row.rank for row in result] == [1, 2, 3, 4, 5] * 300
    scores = np.array([row.score for row in result])
    assert scores == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in result], abs=1e-14
    )
    assert (np.diff(scores.reshape(-1, 5)) <= 0).all()


def test_floats_are_stored_as_floats_and_scored_in_double_precision(spark):
    vectors = (
        np.random.default_rng(3)
        .normal(size=(2500, 16))
        .astype(np.float32)
        .astype(float)
    )
    embeddings = table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    index = build_bit_index(embeddings)
    assert dict(index.rows.dtypes)["embedding"] == "array<float>"

    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    query_ids, _, neighbor_ids, scores = map(
        np.array, zip(*sorted(index.search(embeddings, k=1).collect()))
    )
    assert query_ids.tolist() == list(range(2500))
    assert (neighbor_ids == cosines.argmax(axis=1)).mean() >= 0.98
    assert scores == pytest.approx(cosines[query_ids, neighbor_ids], abs=1e-14)


def test_breaks_ties_by_smallest_id(spark):
    embeddings = table(
        spark, [(n, [0.3, -0.7, 0.1]) for n in range(500, 0, -1)], VECTOR_SCHEMA
    )
    result = build_bit_index(embeddings).search(
        embeddings.filter("vec_id = 3"), block_values=400
    )
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [1, 2, 4, 5, 6]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        *[(2, [-1e-300, 0.0])] * 2,
    ]
    embeddings = table(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    result = build_bit_index(embeddings).search(
        embeddings.filter("vec_id NOT IN (1, 2)")
    )
    expected = [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1.0), (0, 3, 2, -1.0)]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_no_candidates(spark, rows):
    rows = table(spark, rows, VECTOR_SCHEMA)
    assert build_bit_index(rows).search(rows).collect() == []
