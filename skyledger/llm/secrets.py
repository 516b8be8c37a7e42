"""Detects credentials in text using known patterns and Shannon entropy.

All logic uses built-in per-row expressions, so a scan needs neither a Python UDF nor a shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.expressions import find_all, let, or_empty


class SecretPattern(NamedTuple):
    """A rule that flags ``pattern`` matches whose capture ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Entropy thresholds for tokens over ``alphabet``.

    A token is high-entropy if any window reaches ``min_bits`` per character. Short tokens have
    fewer windows in which to reach it, so ``short_bits`` holds separate thresholds for tokens with
    1 to 4 windows, 5 to 8 windows, and so on.
    """

    name: str
    alphabet: str
    min_bits: float
    short_bits: tuple[float, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

ENTROPY_WINDOW = 20

_WINDOWS_PER_THRESHOLD = 4
_SINGLE_CASE_MIN_BITS = (3.14, 3.28, 3.38, 3.44, 3.5, 3.54, 3.58, 3.58, 3.64)

# Smallest alphabet first. For each class and length, about 99.5% or more of random tokens reach
# the threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 3.0, (2.82, 2.96)),
    CharacterClass(
        "upper_letters", string.ascii_uppercase, 3.68, _SINGLE_CASE_MIN_BITS
    ),
    CharacterClass(
        "lower_letters", string.ascii_lowercase, 3.68, _SINGLE_CASE_MIN_BITS
    ),
    CharacterClass("upper", string.ascii_uppercase + string.digits, 3.5, (3.37, 3.48)),
    CharacterClass(
        "lower",
        string.ascii_lowercase + string.digits,
        3.7,
        (3.37, 3.48, 3.54, 3.62, 3.68),
    ),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", 3.8, (3.58, 3.68, 3.78)
    ),
)

# A word has vowels and at most four consecutive consonant sounds. Possessive quantifiers keep
# matching linear and avoid stack overflows for tokens of any length.
_CONSONANTS = r"(?:sch|[cgpst]h|ck|ng|st|[b-df-hj-np-tv-xz]){0,4}+"
_SYLLABLE = f"(?:{_CONSONANTS}[aeiouy])"
_WORDS = (
    f"(?:(?=[A-Za-z][a-z]{{2}})(?:[AEIOUY]|[A-Z]?{_SYLLABLE}){_SYLLABLE}*+{_CONSONANTS}(?![a-z])"
    f"|(?=[A-Z]{{3}}){_SYLLABLE.upper()}++{_CONSONANTS.upper()}(?![A-Za-z])"
    "|(?:[Aa][nst]|[Bb]y|[Ii][dfnst]|[Oo][fnr]|[DdNnTt]o|[Uu]p)(?![a-z])"
    "|(?<![A-Za-z])[A-Za-z]{1,5}(?![A-Za-z])|[+/_-])*+"
)
_ABBREVIATION = "(?>(?:[A-Z]?[a-z]{1,5}|[A-Z]{1,6})(?![a-z]))"

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    f"^{_WORDS}(?:{_ABBREVIATION}{_WORDS}){{0,2}}$",  # words, identifiers and paths
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"^(iVBORw0KGgo|/9j/|R0lGOD)",  # inlined PNG, JPEG and GIF images
    r"[a-z]{3}[/_-][a-z]{2,20}[/_-][a-z]{3}",  # slugs and URL paths
    r"(?i:example|sample|placeholder|changeme|dummy|redacted|xxxxxx)",
    r"(?i:abcdefgh|01234567|12345678|qwertyui)",
)


def find_secrets(
    text: Column | str,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW,
) -> Column:
    """Return a text's secrets as an array of (``start``, ``end``, ``kind``, ``bits``) structs.

    Matches of ``SECRET_PATTERNS`` are always included, with null ``bits``. Any other token of at
    least ``window`` characters is reported as ``entropy`` if its peak window entropy reaches the
    threshold for its class and length and it matches no ``allow_list`` pattern.

    Spans are sorted by start, and different kinds may overlap. Ties follow ``SECRET_PATTERNS``
    order, with entropy last. Positions are code point offsets, and the end is exclusive. Texts are
    never truncated; a null or empty text yields no spans.
    """

    def find_spans(full_text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(full_text, rule) for rule in SECRET_PATTERNS
        ]
        spans = F.concat(
            *pattern_spans, _find_entropy_spans(full_text, allow_list, classes, window)
        )
        # The sort is stable, so spans with the same start stay ordered by kind.
        return F.array_sort(spans, lambda left, right: left.start - right.start)

    return let(or_empty(text), find_spans)


def peak_entropy(
    token: Column, alphabet: Column, window: int = ENTROPY_WINDOW
) -> Column:
    """Return a token's maximum sliding-window entropy, in bits per character.

    Entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. As the
    window slides, only the terms of the entering and leaving characters change.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    term_deltas = F.lit([terms[count + 1] - terms[count] for count in range(window)])

    def scan_windows(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = F.get(codes, index - window)
            # Spark treats constant array elements as non-nullable and would optimize away a coalesce.
            leaving_delta = F.when(
                index >= window, term_deltas[state.counts[leaving] - 1]
            ).otherwise(0.0)
            entering_count = state.counts[entering] - entering.eqNullSafe(leaving).cast(
                "int"
            )
            term_sum = state.mass - leaving_delta + term_deltas[entering_count]
            counts = F.transform(
                state.counts,
                lambda count, code: count
                + (code == entering).cast("int")
                - code.eqNullSafe(leaving).cast("int"),
            )
            return _window_state(
                counts,
                term_sum,
                F.least(state.least, F.when(index >= window - 1, term_sum)),
            )

        zero_counts = F.array_repeat(F.lit(0), F.length(alphabet) + 1)
        initial_state = _window_state(zero_counts, F.lit(0.0), F.lit(terms[window]))
        final_state = F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        )
        return math.log2(window) - final_state.least / window

    return let(
        F.transform(F.split(token, ""), lambda char: F.position(char, alphabet)),
        scan_windows,
    )


def _window_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
    return F.struct(
        counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("least")
    )


def _make_span(match: Column, kind: str, bits: Column) -> Column:
    return F.struct(
        match.start.alias("start"),
        match.end.alias("end"),
        F.lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = F.regexp_extract(match.value, rule.pattern, rule.group)
        return F.length(secret) >= rule.min_length

    matches = F.filter(find_all(text, F.lit(rule.pattern)), meets_min_length)
    return F.transform(matches, lambda match: _make_span(match, rule.kind, F.lit(None)))


def _find_entropy_spans(
    text: Column,
    allow_list: Sequence[str],
    classes: Sequence[CharacterClass],
    window: int,
) -> Column:
    def evaluate_token(token: Column, char_class: Column) -> Column:
        return let(
            F.when(
                char_class.isNotNull(),
                peak_entropy(token.value, char_class.alphabet, window),
            ),
            lambda bits: F.when(
                bits >= char_class.min_bits, _make_span(token, "entropy", bits)
            ),
        )

    char_pattern = _alphabet_pattern(
        "".join(char_class.alphabet for char_class in classes)
    )
    tokens = find_all(text, F.lit(f"{char_pattern}{{{window},}}"))
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        tokens = F.filter(tokens, lambda token: ~token.value.rlike(allow_pattern))
    spans = F.transform(
        tokens,
        lambda token: let(
            _classify_token(token.value, classes, window),
            lambda char_class: evaluate_token(token, char_class),
        ),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _classify_token(
    token: Column, classes: Sequence[CharacterClass], window: int
) -> Column:
    """Return ``alphabet`` and ``min_bits`` of the first class containing all the token's characters."""
    length_bucket = ((F.length(token) - window) / _WINDOWS_PER_THRESHOLD).cast("int")

    def get_threshold(char_class: CharacterClass) -> Column:
        thresholds = F.array(*map(F.lit, (*char_class.short_bits, char_class.min_bits)))
        return F.get(
            thresholds, F.least(length_bucket, F.lit(len(char_class.short_bits)))
        )

    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^{_alphabet_pattern(char_class.alphabet)}+$"),
                F.struct(
                    F.lit(char_class.alphabet).alias("alphabet"),
                    get_threshold(char_class).alias("min_bits"),
                ),
            )
            for char_class in classes
        )
    )


def _alphabet_pattern(alphabet: str) -> str:
    return (
        "[" + "".join(f"\\x{{{ord(char):x}}}" for char in sorted(set(alphabet))) + "]"
    )
