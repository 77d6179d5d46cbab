"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
from pyspark.sql.functions import col

from siloweave.llm import embedding_dedup, projections
from siloweave.llm.embedding_dedup import group_similar_embeddings
from siloweave.llm.queries import embedding_components
from tests.comparison import assert_same_rows, create_df, sort_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors: np.ndarray):
    return create_df(spark, SCHEMA, enumerate(vectors.tolist()))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = normalize_vectors(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    neighbor_counts = [
        row[1] for row in sort_rows(group_similar_embeddings(table(spark, vectors)))
    ]
    assert (
        sum(neighbor_counts[:1000]) >= 990
        and not any(neighbor_counts[1000:1500])
        and neighbor_counts[:1500] == neighbor_counts[1500:]
    )


def test_dense_cluster_counts_are_exact_without_enumerating_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(projections, "TILE_ROWS", 64)
    monkeypatch.setattr(projections, "LAYOUT_SAMPLE", 4)
    candidates = []

    def spy_colliding_pairs(*args):
        candidates.append(projections.colliding_pairs(*args))
        return candidates[0]

    monkeypatch.setattr(embedding_dedup, "colliding_pairs", spy_colliding_pairs)
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 32))
    # A dense cluster, a few points on its boundary, exact duplicates, and a sparse cluster.
    cluster_specs = [(0, 700, 0.04), (0, 8, 0.42), (1, 50, 0.0), (2, 80, 0.33)]
    clusters = [
        base_vectors[n] + noise * rng.normal(size=(size, 32))
        for n, size, noise in cluster_specs
    ]
    vectors = rng.permutation(np.vstack([base_vectors, *clusters]))

    assert_same_rows(
        group_similar_embeddings(table(spark, vectors), recall=1 - 1e-7),
        brute_force_dedup(vectors),
    )
    assert candidates[0].count() < math.comb(700, 2) / 10


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 0, 0, 0])] * 2 + [
        (1, None),
        (None, [1.0, 0, 0, 0]),
        (4, [1.0, 0, 0]),
    ]
    rows += [(2, [9.0, 3, 3, 1]), (-3, [0, 0, 3e38, 0]), (3, [0, 0, 1e-44, 0])]
    expected = [(10 + n, 0, 10 + n, True) for n in range(12)]
    expected += [
        (None, 0, None, True),
        (4, 0, 4, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    expected += [(-3, 1, -3, True), (3, 1, -3, False)]
    assert_same_rows(
        group_similar_embeddings(
            with_conflicting_columns(create_df(spark, SCHEMA, rows))
        ),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    embedding_rows = sort_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    expected = brute_force_dedup(np.array([row[1] for row in embedding_rows]))
    assert_same_rows(embedding_components(spark, sample_dir), expected)


def test_candidates_are_pairs_meeting_min_collisions(spark):
    vectors_df = table(spark, np.random.default_rng(3).normal(size=(150, 4)))
    vectors_df = vectors_df.toDF("id", "vector").withColumn("clique", col("id"))
    params = projections.ProjectionParams(lines=12, cell_bits=2, half_width=0.3)
    cells = {}
    for entry in projections.project_vectors(vectors_df, params).collect():
        cells.setdefault(entry.cell, []).append((entry.id, entry.position))
    collisions = np.zeros((150, 150), int)
    for entries in cells.values():
        ids, positions = map(np.array, zip(*entries))
        collisions[np.ix_(ids, ids)] += abs(positions[:, None] - positions) <= 0.3
    expected = np.argwhere(
        np.triu(collisions, 1) >= projections.MIN_COLLISIONS
    ).tolist()
    assert_same_rows(projections.colliding_pairs(vectors_df, params), expected)


def test_projection_count_grows_sublinearly_with_table_size():
    small_params, large_params = (
        projections.calibrate_projections(num_vectors, 0.9, 0.999)
        for num_vectors in (10**4, 10**8)
    )
    assert large_params.lines < 10 * small_params.lines
