"""Tests for near-duplicate detection against a brute-force probability Jaccard reference."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import probminhash
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from skyledger.llm.queries import near_duplicate_classes
from skyledger.llm.tiles import Comparison, link_within_groups
from skyledger.operators import frames
from skyledger.operators.frames import create_local_frame
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
    words,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, bag

REPETITIVE_TEXTS = [
    " ".join(random.Random(seed).choices("ab", k=count))
    for seed, count in enumerate((0, 3, 8, 20, 40, 80, 300, 2000))
]


def compute_shingle_weights(text):
    tokens = text.lower().encode().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(x, y):
    """Compute probability Jaccard from its definition, grouping shingles with equal weights."""
    if x.keys().isdisjoint(y):
        return 0
    weight_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    ).items()
    return sum(
        count
        / sum(other_count * max(p / a, q / b) for (p, q), other_count in weight_counts)
        for (a, b), count in weight_counts
        if a and b
    )


def cluster_by_brute_force(rows):
    weights = [compute_shingle_weights(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    assignments = []
    for members in brute_force.components(range(len(rows)), edges):
        ids = [rows[member][0] for member in members]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        assignments += [(doc_id, min_id) for doc_id in ids]
    return assignments


def apply_random_edits(original, num_edits, rng):
    tokens = list(original)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.random()}"
    return tokens


def test_exact_similarity_and_upper_bound_agree_with_reference():
    shingles = probminhash.weighted_shingles(pa.array(REPETITIVE_TEXTS), 5)
    upper_bounds = probminhash.similarity_upper_bounds(shingles)
    for a, b in itertools.permutations(range(len(REPETITIVE_TEXTS)), 2):
        expected = reference_similarity(
            compute_shingle_weights(REPETITIVE_TEXTS[a]),
            compute_shingle_weights(REPETITIVE_TEXTS[b]),
        )
        assert probminhash.probability_jaccard(shingles, a, b) == pytest.approx(
            expected
        )
        assert expected <= upper_bounds[a, b] + 1e-12


def test_signatures_estimate_weighted_similarity():
    shingles = probminhash.weighted_shingles(pa.array(REPETITIVE_TEXTS), 5)
    signatures = probminhash.compute_signatures(shingles, 8192)
    for a, b in itertools.combinations(range(len(REPETITIVE_TEXTS)), 2):
        exact = probminhash.probability_jaccard(shingles, a, b)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact, abs=0.025
        )


def test_early_stopping_does_not_change_signatures():
    shingles = probminhash.weighted_shingles(
        pa.array([*REPETITIVE_TEXTS, generate_text(500, 1)]), 5
    )
    for text_index, signature in enumerate(
        probminhash.compute_signatures(shingles, 16)
    ):
        seeds, weights = shingles.of(text_index)
        gaps, registers = probminhash.draw_arrivals(seeds, 0, 600, 16)
        times = np.cumsum(gaps / weights, axis=0)
        min_indices = [
            np.where(registers == i, times, np.inf).min(axis=0).argmin()
            for i in range(16)
        ]
        assert signature.tolist() == (seeds[min_indices] & 0xFF).tolist()


def test_duplicate_classes_match_brute_force(spark, corpus):
    actual = near_duplicate_classes(spark, corpus).collect()
    assert_same_rows(
        [row[:2] for row in actual], cluster_by_brute_force(read_texts(corpus))
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_clustering_edge_cases_with_small_blocks_and_no_broadcast(spark, monkeypatch):
    rng = random.Random(1)
    dense_cluster = [
        apply_random_edits(words(150, 1), rng.randrange(5), rng) for _ in range(90)
    ]
    chain = [words(150, 2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    shared_prefix = [
        words(100, 3) + words(rng.randrange(8, 30), 100 + i) for i in range(60)
    ]
    threshold_cases = [words(84, 4), words(104, 4), words(83, 5), words(104, 5)]
    texts = [
        " ".join(tokens)
        for tokens in (*dense_cluster, *chain, *shared_prefix, *threshold_cases)
    ]
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)

    actual = duplicate_classes(
        documents(spark, texts), SimilarityConfig(block_rows=12)
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual], cluster_by_brute_force(list(enumerate(texts)))
    )


def test_finds_all_edges_with_bounded_tiles_when_pivot_is_ineffective(spark):
    def make_equality_comparison(payloads):
        if len(payloads) > 80:
            raise MemoryError("a tile holds too much of the group")
        return Comparison(
            lambda _, candidates: candidates, lambda a, b: payloads[a] == payloads[b]
        )

    members = spark.range(201).select(
        F.lit(0).cast("long").alias("group"),
        F.col("id").alias("node"),
        F.col("id").alias("typicality"),
        F.floor(F.col("id") / 2).cast("string").cast("binary").alias("payload"),
    )
    edges = link_within_groups(members, make_equality_comparison, block_rows=20).filter(
        "a <> b"
    )
    assert set(bag(edges)) == {(node + 1, node) for node in range(0, 200, 2)}


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    same_id_near_duplicate = (0, generate_text(61, 1).upper(), "a")
    docs = with_conflicting_columns(
        create_local_frame(
            spark, [*EDGE_CASE_ROWS, same_id_near_duplicate], DOCUMENTS_SCHEMA
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated) <= bag(docs)
    assert bag(deduplicated, "doc_id") == Counter([0, 1, 4, 5, 6, 6, None, -7, 2**62])
