"""Tests for secret scanning. All credentials are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import secret_report
from skyledger.llm.secrets import ENTROPY_WINDOW, find_secrets, peak_entropy
from tests.llm.support import applied, read_texts, write_corpus
from tests.support.compare import assert_same_rows, get_executed_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RANDOM_TOKEN = "q7Zp2LmX9vKt4RwB8nYc3HdF"


def build_reference_report(doc_id, text):
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def assert_matches_reference(spark, folder):
    actual = [row[:5] for row in secret_report(spark, folder).collect()]
    assert_same_rows(
        actual, [build_reference_report(*row) for row in read_texts(folder)]
    )


def test_known_patterns_match_reference(spark, corpus):
    assert_matches_reference(spark, corpus)


def test_known_patterns_match_reference_on_fuzzed_and_secret_dense_text(
    spark, tmp_path
):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7" * 8,
        "0a1b2c" * 2,
    ]
    parts += [" ", "😀"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts.append("é secret=abcdefg " * 10_000)
    folder = write_corpus(spark, tmp_path, [(*row, "web") for row in enumerate(texts)])

    assert_matches_reference(spark, folder)
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(secret_report(spark, folder))
    )


def test_incremental_entropy_matches_per_window_computation(spark):
    def compute_entropy(window):
        return -sum(
            n / ENTROPY_WINDOW * math.log2(n / ENTROPY_WINDOW)
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    letters = string.ascii_letters
    tokens = [
        "".join(rng.choices(letters[:size], k=ENTROPY_WINDOW + size - 1))
        for size in range(1, 52)
    ]
    expected = [
        max(
            compute_entropy(token[i : i + ENTROPY_WINDOW])
            for i in range(len(token) - ENTROPY_WINDOW + 1)
        )
        for token in tokens
    ]
    actual = applied(spark, peak_entropy(F.col("text"), F.lit(letters)), tokens)
    assert actual == pytest.approx(expected, abs=1e-9)


def test_entropy_spans_respect_character_class_and_allow_list(spark):
    cases = {
        f"😀 {RANDOM_TOKEN}.": [(2, 26)],
        "z" * 200 + RANDOM_TOKEN: [(0, 224)],
        "3F9A1C7E5B3F9A1C7E5B": [(0, 20)],
        "3z9Y1x7W5v3z9Y1x7W5v": [],
        "a1" * 20: [],
        "z1" * 20: [],
        "TheQuickBrownFoxJumpsOverLazyDogs": [],
        "3f9a1c7e-5b2d-4086-a1c7-e5b2d4086f39": [],
        f"sha256-{RANDOM_TOKEN}": [],
        f"{RANDOM_TOKEN}EXAMPLE": [],
    }
    results = applied(spark, find_secrets("text"), cases)
    entropy_spans = [
        [span[:2] for span in spans if span.kind == "entropy"] for spans in results
    ]
    assert entropy_spans == list(cases.values())
    # The low-entropy hex string is detected only by pattern matching.
    pattern_spans = [
        span[:3] for spans in results for span in spans if span.kind != "entropy"
    ]
    assert pattern_spans == [(0, 40, "hex")]


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_letters])
def test_detects_short_random_keys(spark, letters):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(letters + string.digits, k=size)) for size in [20, 24] * 300
    ]
    assert sum(applied(spark, F.size(find_secrets("text")) > 0, keys)) >= 0.98 * len(
        keys
    )


def test_flags_alphabetic_tokens_unless_they_resemble_words(spark):
    keys = ["qZpLmXvKtRwBnYcHdFgJ", "qzplmxvktrwbnychdfgj"]
    identifiers = [
        "XMLHttpRequestFactoryBuilder",
        "MAX_UPLOAD_WINDOW_BYTES",
        "QuickBrownFox" * 5000,
    ]
    assert applied(spark, F.size(find_secrets("text")), keys + identifiers) == [
        1,
        1,
        0,
        0,
        0,
    ]


def test_detects_entropy_spans_in_stored_documents(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, [(0, f"é {RANDOM_TOKEN} {RANDOM_TOKEN}", "web")]
    )
    assert secret_report(spark, folder).first().spans == "entropy:2:26,entropy:27:51"


def test_allow_list_does_not_suppress_known_patterns(spark):
    (spans,) = applied(
        spark, find_secrets("text", allow_list=["q7Zp"]), [f"token={RANDOM_TOKEN}"]
    )
    assert [span.kind for span in spans] == ["assign"]
