"""Test license scanning: phrase matching, rules and overlap resolution."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from skyledger.llm import sql
from skyledger.llm.license_rules import RULES, Rule
from skyledger.llm.licenses import filter_detections, scan_licenses
from skyledger.llm.queries import license_report
from tests.llm.support import applied, assert_matches_corpus_sql, write_corpus
from tests.support.compare import get_executed_plan

# Synthetic license notices and their expected labels after filtering.
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License,\n * Version 2.0": {"apache-2.0"},
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
    "the GNU General Public License, version 3": {"gpl-3.0"},
    "the GNU Lesser General Public License": {"lgpl"},
    "// SPDX-License-Identifier: GPL-2.0-or-later": {"gpl-2.0-or-later"},
    "LGPL v2.1": {"lgpl-2.1"},
    "see https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
    "Copyright (c) 2020 Someone. ALL RIGHTS RESERVED.": {"copyright", "reserved"},
    "MIT license, or BSD-3-Clause": {"mit", "bsd-3-clause"},
    "This is not licensed under the GPL.": set(),
    "Ich gehe mit dem Hund; bitte cc by email": set(),
    "small rights reserved; acc by": set(),
}


def test_phrases_match_sql(spark, corpus):
    assert_matches_corpus_sql(
        license_report(spark, corpus), corpus, sql.LICENSE_PHRASES
    )


def test_notices_get_their_most_specific_label(spark):
    labels = applied(
        spark, filter_detections(scan_licenses("text").matches).label, NOTICES
    )
    assert dict(zip(NOTICES, map(set, labels), strict=True)) == NOTICES


def test_report_keeps_suppressed_phrases_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    texts = ["É 😀 CC_BY-NC, cc\nby", "nothing", None, "cc by " * 20_000, *NOTICES]
    folder = write_corpus(spark, tmp_path, [(*row, "web") for row in enumerate(texts)])
    report_df = license_report(spark, folder)

    assert_matches_corpus_sql(report_df, folder, sql.LICENSE_PHRASES)
    assert [tuple(row) for row in sorted(report_df.collect())[:3]] == [
        (0, 7, 2, 2, 5, "cc-by", "cc-by,cc-by-nc", 0.85),
        (1, 1, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))


@pytest.mark.parametrize(
    ("patterns", "priorities", "survivors"),
    [
        (("a b c", "b"), (50, 50), [0]),
        (("b", "a b c"), (50, 50), [1]),
        (("a b c", "b"), (50, 60), [1]),
        (("a b", "b c"), (50, 50), [0, 1]),
        (("a b", "b c"), (50, 60), [1]),
        (("a b", "a [b]"), (50, 50), [0]),
        (("a", "c"), (90, 10), [0, 1]),
    ],
)
def test_priority_and_containment_resolve_overlaps(
    spark, patterns, priorities, survivors
):
    rules = [
        Rule("x", ("b",), *rule) for rule in zip(patterns, priorities, strict=True)
    ]
    matched_rules = applied(
        spark,
        filter_detections(scan_licenses("text", rules).matches).rule,
        ["a b c", "a c"],
    )
    assert matched_rules == [survivors, []]


def test_keyword_prefilter_preserves_matches_for_every_rule(spark):
    fast_settings = settings(database=None, phases=[Phase.generate], derandomize=True)
    strategies = (
        st.from_regex(rule.pattern.replace("[^ ]+", "x"), fullmatch=True)
        for rule in RULES
    )
    examples = [find(strategy, bool, settings=fast_settings) for strategy in strategies]
    line = f" {' '.join(examples)} "
    expected = sorted(
        (line.count(" ", 0, match.start()), line.count(" ", 0, match.end()), rule_index)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", line)
    )

    *example_matches, combined_matches = applied(
        spark, scan_licenses("text").matches, [*examples, line]
    )

    assert len(RULES) >= 200
    assert [match[:3] for match in combined_matches] == expected
    unmatched_rules = [
        RULES[i]
        for i, matches in enumerate(example_matches)
        if i not in [m.rule for m in matches]
    ]
    assert not unmatched_rules
