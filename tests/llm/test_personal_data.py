"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

from skyledger.llm.personal_data import find_personal_data, redact
from skyledger.llm.queries import personal_data_report
from tests.llm.support import applied, read_texts, write_corpus
from tests.support.compare import assert_same_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    doubled = "".join(str(2 * digit) for digit in reversed_digits[1::2])
    return (
        16 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + extract_digits(doubled)) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def assert_matches_reference(spark, folder):
    expected = []
    for doc_id, text in read_texts(folder):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind), digest))
    assert_same_rows(
        [row[:6] for row in personal_data_report(spark, folder).collect()], expected
    )


def test_base_spans_match_reference(spark, corpus):
    assert_matches_reference(spark, corpus)


def test_base_spans_match_reference_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "1.2",
        "0255",
        "256",
        " ",
        "-",
        "+1",
        "(55)",
        "😀",
        "٣",
    ]
    parts.append("4111111111111111")
    rows = [(i, "".join(rng.choices(parts, k=30)), "web") for i in range(2000)]
    assert_matches_reference(spark, write_corpus(spark, tmp_path, rows))


def test_validates_matches_by_checksum_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB83 WEST 1234 5698 7654 32": [],
        "DE89370400440532013000": ["iban"],
        "3782 822463 10005": ["card"],
        "3782 822463 10006": [],
        "tracking 3782 822463 10005": [],
        "078-05-1120": ["ssn"],
        "666-05-1120": [],
        "030 1234567": [],
        "Telefon: 030 1234567": ["phone"],
        "123456780": [],
        "routing 123456780": ["routing"],
        "2001:db8::1 at 12:30:45": ["ipv6"],
        "192.0.2.17 4111111111111111": ["ip", "card"],
        "+1 (202) 555-0143": ["phone"],
    }
    kinds = applied(spark, find_personal_data("text").kind, cases)
    assert dict(zip(cases, kinds, strict=True)) == cases


def test_context_adjusts_scores_without_dropping_base_spans(spark):
    texts = ["client 192.0.2.1", "192.0.2.1", "version 192.0.2.1"]
    assert applied(spark, find_personal_data("text").score, texts) == [
        [0.95],
        [0.6],
        [0.25],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "é a@example.org, +44 20 7946 0000!",
        "root@192.0.2.1 x",
        "clean",
        "",
        None,
    ]
    expected = ["é [EMAIL], [PHONE]!", "[EMAIL] x", "clean", "", None]
    assert applied(spark, redact("text"), texts) == expected


def test_detects_email_after_very_long_character_runs(spark):
    texts = [f"{filler * 500_000} a@example.org" for filler in ("a", "1", "1.", "1 ")]
    spans = applied(spark, find_personal_data("text")[0], texts)
    assert [(span.kind, span.end) for span in spans] == [
        ("email", len(text)) for text in texts
    ]
