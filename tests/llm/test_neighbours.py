import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.corpora import reference_connected_components
from wearline.llm import neighbours
from wearline.llm.neighbours import deduplicate_vectors, embedding_near_dedup

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def test_pairs_and_clusters_exceeding_neighbour_list_size_match_brute_force(
    spark, monkeypatch
):
    # With a single tree and small leaves, NN-descent has to find most of the edges.
    monkeypatch.setattr(neighbours, "TREES", 1)
    rng = np.random.default_rng(11)
    clusters = np.repeat(np.arange(303), [150, 40, 3] + [2] * 100 + [1] * 200)
    vectors = (
        rng.normal(size=(303, 12))[clusters]
        + 0.2 * rng.normal(size=(len(clusters), 12))
    ).astype(np.float32)
    vectors = np.vstack([vectors, vectors[::9]])
    labels = np.append(clusters, clusters[::9]) % 2

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    ).tolist()
    degree = Counter(node for edge in edges for node in edge)
    components = reference_connected_components(range(len(vectors)), edges)

    df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    actual = deduplicate_vectors(df, min_recall=1, leaf_size=16, part_size=48).collect()
    assert sorted(map(tuple, actual)) == [
        (i, degree[i], components[i], components[i] == i, 1.0) for i in components
    ]


def test_finds_rare_pairs_missing_from_initial_audit_sample(spark, monkeypatch):
    # Simulate a much larger table with deep trees, a small sample fraction and multiple tiles.
    monkeypatch.setattr(neighbours, "AUDIT_VECTORS", 2)
    monkeypatch.setattr(neighbours, "AUDIT_SHARE", 0.002, raising=False)
    monkeypatch.setattr(neighbours, "AUDIT_TILE", 400, raising=False)
    rng, n_pairs = np.random.default_rng(12), 40
    vectors = rng.normal(size=(1000, 64))
    # An orthogonal offset gives each near-duplicate a cosine similarity of 0.935, just above the threshold.
    orthogonal = np.hstack([-vectors[:n_pairs, 32:], vectors[:n_pairs, :32]])
    vectors = np.vstack([vectors, vectors[:n_pairs] + 0.38 * orthogonal]).astype(
        np.float32
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected_pairs = np.argwhere(
        np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)
    ).tolist()

    df = spark.createDataFrame(
        [(index, vector, 0) for index, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    duplicates = deduplicate_vectors(df, leaf_size=1).filter(~col("kept")).collect()
    assert (
        expected_pairs
        and sorted([row.component_id, row.vec_id] for row in duplicates)
        == expected_pairs
    )


def test_audit_uses_synthetic_neighbours_instead_of_full_scan_when_no_edges_exist(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "AUDIT_VECTORS", 20)
    vectors = np.random.default_rng(13).normal(size=(1000, 64)).astype(np.float32)
    rows = [(0, index - 500, vector) for index, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(
        rows, "space long, node long, vector array<float>"
    )
    audit = neighbours.RecallAudit(points_df, threshold=0.93, min_recall=0.98, seed=1)

    synthetic_rows = audit.planted.collect()
    assert (
        audit.share == 0.02
        and len({row.node for row in synthetic_rows} - set(range(-500, 500))) == 1000
    )
    for row in synthetic_rows:
        source = vectors[row.origin + 500].astype(float)
        assert (
            0.93
            <= source @ row.vector / np.linalg.norm(source) / np.linalg.norm(row.vector)
            < 0.9301
        )
    empty_neighbours_df = spark.createDataFrame(
        [], f"{neighbours.NEIGHBOUR_LISTS_SCHEMA}, n_links int"
    )
    assert audit.measure(empty_neighbours_df) == (0.0, False)


def test_invalid_and_incomparable_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + index, vector, 0) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 1),
        (33, [1.0] + [0.0] * 5000, 0),
    ]
    similar = [
        (-1, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (3, [3e38, 1e37], 0),
        (None, [1.0, 0.0], 0),
    ]
    df = spark.createDataFrame(rows + similar, VECTORS_SCHEMA).withColumns(
        {"node": lit(0), "kept": lit(0)}
    )
    assert sorted(row[:4] for row in deduplicate_vectors(df).collect()) == [
        (-1, 2, -1, True),
        (2, 2, -1, False),
        (3, 2, -1, False),
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in rows],
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_near_dedup(spark, str(tmp_path)).collect() == []
