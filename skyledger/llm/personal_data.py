"""Detects and redacts personal data (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower their score. Each text is processed independently, so a scan needs no shuffle.
"""

import ipaddress
from collections.abc import Callable, Iterator
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import decode_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build serial isbn sku order invoice tracking checksum".split()
)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment card and IMEI numbers."""
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod-97 checksum of an international bank account number (IBAN)."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _make_luhn_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        _extract_digits(value)
    ) <= max_digits and passes_luhn(_extract_digits(value))


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(value: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(value, cycle((3, 7, 1)))) % 10
        == 0
    )


class Recognizer(NamedTuple):
    """A detection rule for one kind of personal data.

    ``pattern`` runs only on texts that match the cheap prefilter ``needs``. A match validated by
    ``confirms`` starts at ``score``, and ``hints`` lists the context words that raise it. Spans
    from a ``base`` recognizer are reported regardless of score.
    """

    kind: str
    needs: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    hints: str
    base: bool = False


_CARD_WORDS = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_WORDS = "phone tel telephone call mobile cell fax telefon téléphone teléfono"
_DIGIT, _FOUR_DIGITS = "[0-9]", "[0-9]{4}"

# Lookbehinds skip start positions that cannot match, which keeps matching linear on long runs of
# one character class.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
        0.85,
        "email mail mailto contact courriel correo",
        base=True,
    ),
    Recognizer(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        "ip address host client login",
        base=True,
    ),
    Recognizer(
        "card",
        _DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        _make_luhn_validator(16, 19),
        0.8,
        _CARD_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_WORDS,
        base=True,
    ),
    # Shorter card numbers, and card or phone numbers adjacent to another number.
    Recognizer(
        "card",
        _FOUR_DIGITS,
        r"\b[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})\b",
        _make_luhn_validator(13, 19),
        0.55,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        _FOUR_DIGITS,
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|\b[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        _is_phone,
        0.55,
        _PHONE_WORDS,
    ),
    Recognizer(
        "phone",
        _DIGIT,
        r"\b0[0-9]{1,4}(?:[ ./-]?[0-9]{2,4}){2,4}\b",
        _is_phone,
        0.2,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        _FOUR_DIGITS,
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        passes_mod_97,
        0.9,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        _FOUR_DIGITS,
        r"\b(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-)",
        _is_social_security_number,
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing", _FOUR_DIGITS, r"\b[0-9]{9}\b", _is_routing_number, 0.2, "routing aba"
    ),
    Recognizer(
        "imei", _FOUR_DIGITS, r"\b[0-9]{15}\b", passes_luhn, 0.2, "imei handset"
    ),
    Recognizer(
        "ipv6",
        ":",
        r"\b(?<!:)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}\b(?!:)",
        _is_ipv6,
        0.6,
        "ip ipv6 address host client login",
    ),
    Recognizer(
        "mac",
        ":",
        r"\b(?<!:)[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}\b(?!:)",
        bool,
        0.5,
        "mac ether device",
    ),
)

KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)

_PATTERNS = {
    pattern: regex.compile(pattern)
    for recognizer in RECOGNIZERS
    for pattern in (recognizer.needs, recognizer.pattern)
}
_PREFILTER_PATTERNS = frozenset(recognizer.needs for recognizer in RECOGNIZERS)
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}0-9]*")


class Span(NamedTuple):
    """A personal data match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


_FIELD_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
_SPAN_LIST_TYPE = pa.list_(pa.struct(zip(Span._fields, _FIELD_TYPES, strict=True)))


def find_personal_data(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return the ``Span`` values found in a text, sorted by kind (in ``KINDS`` order) and start.

    Base spans are always included. Other spans must reach ``min_score`` and must not be fully
    covered by earlier spans of the same kind. Texts are never truncated; a null or empty text
    yields no spans.
    """

    @F.arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(doc, min_score) for doc in decode_texts(texts)],
            _SPAN_LIST_TYPE,
        )

    return personal_data(text)


def redact(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged into one placeholder, named after the span that starts first.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(doc, _find_spans(doc, min_score))
            for doc in decode_texts(texts)
        ]
        return pa.array(
            redacted_texts,
            pa.string(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        )

    return redacted(text)


def _find_spans(text: str, min_score: float) -> list[Span]:
    matched_prefilters = {
        pattern for pattern in _PREFILTER_PATTERNS if _PATTERNS[pattern].search(text)
    }
    spans: list[Span] = []
    coverage_by_kind: dict[str, bytearray] = {}
    for recognizer in (
        rule for rule in RECOGNIZERS if rule.needs in matched_prefilters
    ):
        for span in _find_candidate_spans(text, recognizer):
            if span.kind not in coverage_by_kind:
                coverage_by_kind[span.kind] = bytearray(len(text))
            coverage = coverage_by_kind[span.kind]
            if span.base or (
                span.score >= min_score and not all(coverage[span.start : span.end])
            ):
                coverage[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _find_candidate_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in _PATTERNS[recognizer.pattern].finditer(text):
        if recognizer.confirms(match[0]):
            start, end = match.span()
            left_context = text[max(start - CONTEXT_CHARS, 0) : start]
            words = set(
                _WORD_PATTERN.findall(
                    f"{left_context} {text[end : end + CONTEXT_CHARS]}".lower()
                )
            )
            context_score = bool(words.intersection(recognizer.hints.split())) - bool(
                words & NEGATIVE_CONTEXT_WORDS
            )
            score = min(
                max(recognizer.score + CONTEXT_WEIGHT * context_score, 0.0), 1.0
            )
            yield Span(recognizer.kind, start, end, round(score, 6), recognizer.base)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
