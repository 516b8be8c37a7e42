"""Tests for source mixing: target sizes, weighted fair queuing and the mixed output."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing, sql
from skyledger.llm.frames import running_total
from skyledger.llm.mixing import apply_mix_plan, plan_mix
from skyledger.llm.queries import source_mix
from skyledger.operators.frames import create_local_frame
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    with_conflicting_columns,
)
from tests.support.compare import bag, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_corpus(spark, documents_per_source):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = Counter(documents_per_source).elements()
    return create_local_frame(
        spark, [(i, "w " * 10, s) for i, s in enumerate(sources)], DOCUMENTS_SCHEMA
    )


def test_source_sizes_match_sql_and_mix_respects_budget(spark, corpus):
    mix = source_mix(spark, corpus)
    assert_matches_corpus_sql(mix, corpus, sql.SOURCE_SIZES)
    rows = mix.collect()
    budget = 1.5 * sum(r.size for r in rows)
    max_size = max((r.size for r in rows), default=0)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert budget - max_size <= sum(row.taken for row in rows) <= budget


def test_redistributes_excess_budget_and_keeps_every_prefix_proportional(spark):
    # In code-point order the weights are 3, 1, 2, 3, 1. "B" is exhausted first, then "é".
    docs = make_corpus(spark, {"B": 10, "a": 500, "z": 200, "é": 260, None: 130})
    targets = {100: 200, 2600: 5200, 2000: 4000, 1300: 2600, 5000: 4500}
    with settings(spark, NO_COALESCE_SETTINGS):
        queue = plan_mix(docs).orderBy("position").collect()

    assert {row.source_size: row.target for row in queue} == pytest.approx(targets)
    assert [row.position for row in queue] == list(range(0, 22_000, 10))
    allocated = Counter()
    for row in itertools.takewhile(lambda row: row.taken, queue):
        assert row.epoch == allocated[row.source_size] // row.source_size
        allocated[row.source_size] += row.size
        assert (
            abs(allocated[row.source_size] - allocated.total() * row.target / 16_500)
            <= 20
        )
    assert allocated == pytest.approx(targets, abs=10)


def test_applies_named_weights_and_excludes_unlisted_sources(spark):
    docs = make_corpus(spark, {"a": 100, None: 101, "unlisted": 199})
    plan = plan_mix(docs, {"a": 3, None: 1}, budget_share=0.25, max_epochs=1)
    assert bag(plan.filter("taken"), "source_size") == {1000: 75, 1010: 25}


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 60, "b": 200})
    with settings(spark, NO_COALESCE_SETTINGS):
        plans = plan_mix(docs), plan_mix(docs.repartition(5)), plan_mix(docs, seed=1)
        baseline, repartitioned, reseeded = (
            bag(plan, "doc_id", "position") for plan in plans
        )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("copies_per_task", [2, 1000])
def test_apply_mix_plan_replicates_input_rows_as_planned(
    spark, monkeypatch, copies_per_task
):
    monkeypatch.setattr(mixing, "_COPIES_PER_TASK", copies_per_task)
    docs = with_conflicting_columns(
        create_local_frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )
    plan = plan_mix(docs, budget_share=2)
    non_blank_rows = bag(docs.filter(F.col("text").rlike(r"\S")))
    assert bag(apply_mix_plan(docs, plan)) == non_blank_rows + non_blank_rows
    assert (
        len(bag(apply_mix_plan(docs, plan, "position"), "position"))
        == 2 * non_blank_rows.total()
    )


def test_running_total_handles_range_partitions_and_ties(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), rng.randrange(5), 3) for _ in range(500)]
    df = create_local_frame(spark, rows, "part string, place int, amount long")
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = running_total(df, "amount", "total", ["place"], ["part"]).collect()
    for partition_key in "ab":
        totals = [row.total for row in sorted(actual) if row.part == partition_key]
        assert totals == list(range(3, 3 * len(totals) + 1, 3))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(make_corpus(spark, {"a": 1}), [-1])
