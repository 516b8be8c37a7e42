"""Test digest features against brute force, and similarity scores against known edits."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints
from skyledger.llm.fingerprints import (
    NEIGHBOURHOOD,
    WINDOW,
    fingerprint,
    digest_similarity,
)
from tests.llm.support import EDGE_CASE_ROWS, applied, generate_text

DATA = np.frombuffer(
    f"{generate_text(80, 1)} {'-' * 200} é0123456789 {generate_text(80, 2)}".encode(),
    np.uint8,
)


def compute_similarities(spark, text, candidates):
    return applied(
        spark,
        digest_similarity(fingerprint(F.lit(text)), fingerprint("text")),
        candidates,
    )


def test_sliding_window_entropy_matches_brute_force():
    histograms = (Counter(DATA[i : i + WINDOW]) for i in range(len(DATA) - WINDOW + 1))
    entropies = [
        -sum(n / WINDOW * math.log2(n / WINDOW) for n in counts.values())
        for counts in histograms
    ]
    expected = [1000 * entropy / math.log2(WINDOW) for entropy in entropies]
    assert fingerprints.window_entropy_scores(DATA).tolist() == pytest.approx(
        expected, abs=1.01
    )


def test_selects_locally_rarest_windows_meeting_min_popularity():
    scores = fingerprints.window_entropy_scores(DATA).tolist()
    rarity = [abs(score - 740) if score >= 200 else -1 for score in scores]
    popularity = Counter(
        max(range(i, i + NEIGHBOURHOOD), key=rarity.__getitem__)
        for i in range(len(scores) - NEIGHBOURHOOD + 1)
    )
    candidates = [
        i for i, count in popularity.items() if count >= fingerprints.MIN_POPULARITY
    ]
    features = fingerprints.select_features(DATA, np.array([0, len(DATA)]))
    assert features.tolist() == [i for i in candidates if rarity[i] >= 0]


def test_digest_depends_only_on_input_text(spark):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        generate_text(count, count) for count in range(40)
    ]
    digests = applied(spark, fingerprint("text"), texts)
    assert applied(spark, fingerprint("text"), texts[::-1]) == digests[::-1]
    assert len(set(digests)) == len({text or "" for text in texts})
    assert all(digest and len(digest) % 256 == 0 for digest in digests)


@pytest.mark.parametrize("count", [1000, 50_000])
def test_similarity_tracks_text_overlap_regardless_of_position(spark, count):
    text = generate_text(count, 1)
    other = generate_text(count, 2)
    half, quarter = len(text) // 2, len(text) // 4
    expected_by_text = {
        text: 1,
        text[:-quarter] + other[:quarter]: 0.75,
        other[:quarter] + text[half:] + other[-quarter:]: 0.5,
        other: 0,
    }
    assert compute_similarities(spark, text, expected_by_text) == pytest.approx(
        list(expected_by_text.values()), abs=0.07
    )


@pytest.mark.parametrize("length", [4, 9, 16, 30, 50, 69, 90, 140, 199])
def test_short_text_is_similar_to_edits_but_not_unrelated_text(spark, length):
    text = generate_text(40, 1)[:length]
    other = generate_text(40, 2)[:length]
    edit_length = length // 4
    candidates = [
        text,
        text[:-edit_length] + other[:edit_length].upper(),
        other[:edit_length].upper() + text[edit_length:],
        other,
    ]
    self_score, *edit_scores, unrelated_score = compute_similarities(
        spark, text, candidates
    )
    assert self_score == 1
    assert all(0.45 < score < 0.9 for score in edit_scores)
    assert unrelated_score < 0.2


def test_similarity_is_stable_across_scale_boundaries(spark):
    texts = [generate_text(100, 1)[:length] for length in range(8, 600)]
    truncated = F.left("text", (F.length("text") * 0.9).cast("int"))
    assert (
        min(
            applied(
                spark,
                digest_similarity(fingerprint("text"), fingerprint(truncated)),
                texts,
            )
        )
        > 0.7
    )


def test_repetitive_text_is_similar_to_edit_and_has_small_digest(spark):
    text = "buy it now " * 2000
    assert compute_similarities(spark, text, [text + "or not"])[0] > 0.5
    assert len(applied(spark, fingerprint("text"), [text])[0]) < len(text) / 10


@pytest.mark.parametrize("text", ["", "short", "a" * 5000])
def test_text_without_features_matches_only_itself(spark, text):
    assert compute_similarities(
        spark, text, [text, "other", generate_text(900, 1)]
    ) == [1, 0, 0]


def test_null_digest_has_zero_similarity(spark):
    null_digest = F.lit(None).cast("binary")
    similarities = F.array(
        digest_similarity(null_digest, fingerprint("text")),
        digest_similarity(null_digest, null_digest),
    )
    assert applied(spark, similarities, ["text"]) == [[0, 0]]
    assert applied(spark, similarities, []) == []
