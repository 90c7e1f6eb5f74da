from collections import Counter
from math import inf, nan

import numpy as np

from tests.llm.corpus import min_id_per_component, with_conflicting_columns
from wordprint.llm.embedding_dedup import (
    HashTables,
    find_near_duplicate_vectors,
    choose_projection_count,
)
from wordprint.llm.queries import similar_embeddings
from wordprint.sources.tables import create_small_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    centres = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    angles = np.arange(12)[:, None] * 0.25
    vectors = np.vstack(
        [
            rng.normal(size=(300, 64)),
            centres[0] + rng.normal(size=(700, 64)) * 0.012,
            np.cos(angles) * centres[1] + np.sin(angles) * centres[2],
            np.tile(centres[0] * 3, (150, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.random(len(vectors)) < 0.1
    rows = zip(ids, vectors.tolist(), labels.astype(int).tolist())
    create_small_df(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    component_ids = min_id_per_component(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )
    assert sorted(similar_embeddings(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_meets_target_recall_without_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    rows = []
    for pair_index in range(1200):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair_index < 1000 else -1e-9)
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_index, first.tolist(), 0),
            (2 * pair_index + 1, (5 * second).tolist(), 0),
        ]
    embeddings_df = create_small_df(spark, EMBEDDINGS_SCHEMA, rows)
    result_df = find_near_duplicate_vectors(embeddings_df)
    dropped_ids = [row.vec_id for row in result_df.filter("NOT kept").collect()]
    assert len(dropped_ids) >= 990 and max(dropped_ids) < 2000


def test_candidate_pairs_grow_subquadratically():
    def count_candidate_pairs(n_vectors: int) -> int:
        vectors = np.random.default_rng(2).normal(size=(n_vectors, 64))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        n_projections = choose_projection_count(
            n_vectors - 1, unit_vectors[1:] @ unit_vectors[0], 0.93, 0.999
        )
        hash_tables = HashTables.of(0.93, n_projections, 0.999, seed=0)
        buckets_per_table = (
            hash_tables.cells(vectors, projections[None])
            for projections in hash_tables.projections(64)
        )
        bucket_sizes = np.concatenate(
            [np.unique(buckets, return_counts=True)[1] for buckets in buckets_per_table]
        )
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    assert count_candidate_pairs(25_000) < 7.5**2 * count_candidate_pairs(1_000)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    cases = [
        (10 + index, vector, 0, 0, 10 + index)
        for index, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        (1, [1.0, 0.0], None, 0, 1),
        (2, [1.0, 0.0], None, 0, 2),
        (3, [1.0, 0.0], 0, 4, 3),
        (3, [1.0, 0.0], 0, 4, 3),
        (4, [1e300, 1.0], 0, 4, 3),
        (5, [1e-300, -0.0], 0, 4, 3),
        (None, [1.0, 0.01], 0, 4, 3),
        (None, [0.0, 1.0], 0, 0, None),
        (6, [1.0, 0.0], 1, 0, 6),
        (7, [1.0, 0.0, 0.0], 0, 0, 7),
        # The cosine similarity of these two vectors is exactly 93 / 100.
        (8, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0, 1, 8),
        (9, [93.0, 36.0, 7.0, 2.0, 1.0, 1.0], 0, 1, 8),
    ]
    embeddings_df = create_small_df(
        spark, EMBEDDINGS_SCHEMA, [case[:3] for case in cases]
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df, "node digest kept"), n_projections=4
    )
    expected = [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, _, _, degree, component_id in cases
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, EMBEDDINGS_SCHEMA)).collect()
        == []
    )
