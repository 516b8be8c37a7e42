"""Detect license notices using prioritized signature rules.

Text is normalized to lower-case words, so punctuation, comment markers and line breaks are ignored.
A single set intersection finds the rule keywords in the text, and only rules with a keyword present
evaluate their regular expression. The scan uses only built-in, row-level expressions, so it needs
no Python UDF or shuffle.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.expressions import find_all, let, or_empty
from skyledger.llm.license_rules import RULES, Rule

# Runs of characters other than ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = "array<struct<rule int, label string, keywords array<string>, pattern string, priority int>>"


def scan_licenses(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return a struct of the text's ``n_words`` and all rule ``matches``, sorted by start.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``rule`` (index
    into ``rules``), ``label``, ``priority`` and ``suppressed``. A match is suppressed by an
    overlapping match of higher priority, or by one of equal priority that contains it; ties on
    identical spans go to the earlier rule. Text is never truncated; null or empty text has no words.
    """

    def scan_words(words: Column) -> Column:
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        found_keywords = F.array_intersect(
            words, _json_literal(keywords, "array<string>")
        )
        matches = let(
            let(found_keywords, lambda found: _candidate_rules(found, rules)),
            lambda candidates: F.when(
                F.size(candidates) > 0, _match_rules(words, candidates)
            ).otherwise(F.array()),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    lowercased = F.translate(
        or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return let(F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), scan_words)


def filter_detections(matches: Column) -> Column:
    """Return the unsuppressed matches that have a license label."""
    return F.filter(matches, lambda match: ~match.suppressed & match.label.isNotNull())


def confidence(matches: Column) -> Column:
    """Return the highest match priority scaled to [0, 1], or 0 if there are no matches."""
    return F.coalesce(F.array_max(matches.priority), F.lit(0)) / 100.0


def _json_literal(values: list, schema: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(values)), schema)


def _candidate_rules(keywords: Column, rules: Sequence[Rule]) -> Column:
    # A match includes the space before each word, so its space count equals its word count.
    rule_records = [
        {**rule._asdict(), "rule": index, "pattern": f" (?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    candidates = F.filter(
        _json_literal(rule_records, _RULES_SCHEMA),
        lambda rule: F.arrays_overlap(rule.keywords, keywords),
    )
    return F.when(F.size(keywords) > 0, candidates).otherwise(F.array())


def _match_rules(words: Column, rules: Column) -> Column:
    def find_matches(rule: Column, text: Column) -> Column:
        return F.transform(
            find_all(text, rule.pattern, measure=_count_spaces),
            lambda match: F.struct(
                *(match[name].alias(name) for name in ("start", "end")),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    matches_by_rule = let(
        padded_text,
        lambda text: F.transform(rules, lambda rule: find_matches(rule, text)),
    )
    return let(F.sort_array(F.flatten(matches_by_rule)), _with_suppression)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _with_suppression(matches: Column) -> Column:
    """Add a ``suppressed`` flag to matches sorted by start, comparing only those that could overlap.

    Each rule starts at most one match per word, so overlapping matches are within (longest match) x
    (matching rules) indices of each other. This keeps the cost linear, even for a million notices.
    """

    def flag_suppressed(window_radius: Column) -> Column:
        def is_suppressed(match: Column, index: Column) -> Column:
            window_indices = F.sequence(
                F.greatest(index - window_radius, F.lit(0)),
                F.least(index + window_radius, last_index),
            )
            return F.exists(window_indices, lambda i: _suppresses(matches[i], match))

        return F.transform(
            matches,
            lambda match, index: match.withField(
                "suppressed", is_suppressed(match, index)
            ),
        )

    last_index = F.size(matches) - 1
    max_match_length = F.array_max(
        F.transform(matches, lambda match: match.end - match.start)
    )
    return let(
        max_match_length * F.size(F.array_distinct(matches.rule)), flag_suppressed
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other.start < match.end) & (match.start < other.end)
    contains = (other.start <= match.start) & (match.end <= other.end)
    same_span = (other.start == match.start) & (other.end == match.end)
    return (overlaps & (other.priority > match.priority)) | (
        contains
        & (other.priority == match.priority)
        & (~same_span | (other.rule < match.rule))
    )
