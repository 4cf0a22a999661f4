import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from wearline.functions.numeric import from_tensor
from wearline.llm import collisions
from wearline.llm.collisions import (
    ProjectionIndex,
    collision_threshold,
    embedding_neighbours,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(n_rows, size=32):
    """Generate vectors with varying norms: half Gaussian noise and half in tight clusters."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, size))[rng.integers(20, size=n_rows // 2)]
    vectors = rng.permutation(
        np.vstack([rng.normal(size=centroids.shape), rng.normal(centroids, 0.1)])
    )
    return (vectors * rng.uniform(0.1, 10, (n_rows, 1))).astype(np.float32)


def pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def compute_recall(neighbours, cosines):
    expected = {
        (query, vec_id)
        for query in range(0, len(cosines), 50)
        for vec_id in np.argsort(-cosines[query])[:5]
    }
    return len(expected & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        expected
    )


@pytest.mark.parametrize("max_tasks", [collisions.MAX_TASKS, 2])
def test_recall_and_scores_against_brute_force(spark, tmp_path, monkeypatch, max_tasks):
    monkeypatch.setattr(collisions, "MAX_TASKS", max_tasks)
    monkeypatch.setattr(collisions, "VECTORS_PER_BLOCK", 1200)
    monkeypatch.setattr(collisions, "QUERIES_PER_BLOCK", 40)
    vectors = generate_vectors(3000)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(embedding_neighbours(spark, str(tmp_path)).collect())
    cosines = pairwise_cosines(vectors)

    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 50) for rank in range(1, 6)
    ]
    assert (
        max(abs(row.score - cosines[row.query_id, row.vec_id]) for row in actual)
        < 1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert actual[0].audited_recall == compute_recall(actual, cosines) >= 0.95


@pytest.mark.parametrize("n_bitmaps", [1, 2, 7, 128])
def test_threshold_bitmaps_matches_integer_counts(n_bitmaps):
    bits = np.random.default_rng(n_bitmaps).random((n_bitmaps, 256)) < np.linspace(
        0, 1, 256
    )
    for threshold in range(n_bitmaps + 1):
        mask = collisions.threshold_bitmaps(list(np.packbits(bits, axis=1)), threshold)
        assert np.array_equal(np.unpackbits(mask), bits.sum(axis=0) >= threshold)


def test_search_verifies_few_candidates_with_high_recall():
    vectors = generate_vectors(6000, size=64)
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": from_tensor(vectors)}
    )
    actual, n_verified = ProjectionIndex(table, seed=1).search(
        table[:100], 5, collision_threshold(0.1)
    )
    expected = np.argsort(-pairwise_cosines(vectors)[:100], axis=1)[:, :5]
    assert (
        np.mean(
            [
                np.isin(true_ids, vec_ids).mean()
                for true_ids, (vec_ids, _) in zip(expected, actual)
            ]
        )
        >= 0.97
    )
    assert n_verified <= 0.1 * 100 * len(vectors)


def test_failed_recall_audit_retries_with_lower_miss_rate(spark, monkeypatch, caplog):
    monkeypatch.setattr(collisions, "MISS_RATES", (0.9999, 0.0))
    vectors = generate_vectors(1000)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = nearest_neighbours(df.filter(col("vec_id") % 50 == 0), df).collect()
    assert (
        caplog.text.count("true neighbours") == 2
        and compute_recall(actual, pairwise_cosines(vectors)) == 1
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(collisions, "VECTORS_PER_BLOCK", 100)
    vectors = generate_vectors(600)
    vectors[::2] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = sorted(
        nearest_neighbours(df.filter(col("vec_id").isin(4, 500)), df).collect()
    )
    assert [row.vec_id for row in actual] == [0, 2, 6, 8, 10] + [0, 2, 4, 6, 8]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(50 * index, vector) for index, vector in enumerate(invalid_vectors, 1)] + [
        (None, [1.0, 0.0])
    ]
    rows += [
        (-50, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 3e38]),
        (2, [0.0, 3e38]),
        (3, [1e-40, 0.0]),
    ]
    rows += [(1000, [1.0] * 3000), (1001, [2.0] * 3000), (1050, [1.0])]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"size": lit("clash"), "rank": lit(0)}
    )
    actual = sorted(
        nearest_neighbours(df.filter(col("vec_id") % 50 == 0), df).collect()
    )
    assert [row[:3] for row in actual] == [
        (-50, 1, 3),
        (-50, 2, 2),
        (-50, 3, 1),
        (1000, 1, 1001),
    ]
    assert [row.score for row in actual] == pytest.approx([1, 0, -1, 1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_neighbours(spark, str(tmp_path), str(tmp_path)).collect() == []
