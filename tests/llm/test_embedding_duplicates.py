"""Test near-duplicate embedding detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from skyledger.llm import sql
from skyledger.llm.embedding_duplicates import link_embeddings
from skyledger.llm.quantizer import fit_quantizer, l2_normalize
from skyledger.llm.queries import embedding_components
from skyledger.operators.frames import create_local_frame
from tests.llm.support import EMBEDDINGS_SCHEMA, assert_matches_corpus_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def make_vectors_at_cosine(unit_vectors, cosines, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * np.sum(unit_vectors * orthogonal, axis=1, keepdims=True)
    )
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


def linked(spark, vectors, **options):
    """Return the ``link_embeddings`` rows sorted by ID and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    embeddings_df = create_local_frame(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    expected_links = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    np.fill_diagonal(expected_links, False)
    return sorted(link_embeddings(embeddings_df, **options).collect()), expected_links


def test_components_match_sql(spark, corpus):
    assert_matches_corpus_sql(
        embedding_components(spark, corpus), corpus, sql.EMBEDDING_COMPONENTS
    )


def test_recall_near_threshold_with_index_fitted_on_sample(spark):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.normal(size=(2500, 64)))
    neighbours = make_vectors_at_cosine(
        unit_vectors, rng.uniform(0.945, 0.96, (2500, 1)), rng
    )

    rows, expected_links = linked(
        spark, np.vstack([unit_vectors, 7 * neighbours]), sample_size=1500
    )

    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= expected_links.sum(axis=1)).all()
    assert link_counts.sum() / expected_links.sum() >= 0.98


def test_small_blocks_give_exact_links_for_dense_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(2)
    unrelated = l2_normalize(rng.normal(size=(800, 30)))
    cluster = make_vectors_at_cosine(
        np.repeat(unrelated[:1], 400, 0), rng.uniform(0.985, 1, (400, 1)), rng
    )
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(30)[0] + np.sin(angles) * np.eye(30)[1]

    rows, expected_links = linked(
        spark, np.vstack([unrelated, cluster, cluster[:50], chain]), block_rows=100
    )

    assert [row.n_links for row in rows] == expected_links.sum(axis=1).tolist()
    for members in brute_force.components(
        range(len(rows)), np.argwhere(np.triu(expected_links)).tolist()
    ):
        assert {rows[member].component_id for member in members} == {min(members)}
        assert [member for member in members if rows[member].kept] == [min(members)]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (None, [2.0, 0.0]),
        (None, [0.0, 1.0]),
        (None, None),
    ]
    assert_same_rows(
        link_embeddings(create_local_frame(spark, rows, EMBEDDINGS_SCHEMA)).collect(),
        [(4, 2, 4, True)] * 2 + [(None, 2, 4, False)] + [(None, 0, None, True)] * 2,
    )


def test_distance_estimates_are_within_quantization_error():
    sample = l2_normalize(np.random.default_rng(3).normal(size=(3000, 16)))
    index = fit_quantizer(sample, lists=20, cosine=0.95, recall=0.99)
    residuals = index.project(sample[:200]) - index.centres[0]
    codes, errors = index.encode(residuals)

    estimates = np.sqrt(np.maximum(index.squared_distances(codes, residuals), 0))

    distances = np.linalg.norm(residuals[:, None] - residuals, axis=2)
    assert codes.shape == (200, 4)
    assert np.diag(estimates) == pytest.approx(errors, abs=1e-3)
    assert (np.abs(estimates - distances) <= errors[:, None] + 1e-3).all()
    assert len(index.probe(index.project(sample))[1]) < 3000 * 20 / 3
