"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count divided by the source's target. Sorting by that time interleaves the
sources, so any prefix of the mix approximates the target shares, and the mix is truncated at the
budget. Only sizes and keys are sorted, using range partitions that split a skewed source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import or_empty
from skyledger.llm.frames import content_key, running_total, checkpoint_to_parquet
from skyledger.operators.frames import broadcast_if_small, checkpoint
from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import number_rows

Weights = Mapping[str | None, float] | Sequence[float]

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Maximum number of copies of one row written by a single task.
_COPIES_PER_TASK = 1000


def plan_mix(
    docs: DataFrame,
    weights: Weights = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Queue each (``doc_id``, ``source``, ``text``) row once per epoch and select up to the budget.

    ``weights`` maps sources to weights (0 if missing), or is a sequence assigned round-robin to the
    sources in code-point order, nulls last. The budget is ``budget_share`` times the total word
    count. Each target is capped at ``max_epochs`` times its source's word count, and the excess is
    redistributed to the other sources by weight.

    Returns ``row_id`` (one per input row), ``doc_id``, ``key``, ``size``, ``source_size``,
    ``target``, ``epoch``, ``position`` (word offset in the mix) and ``taken``. Documents are never
    split, and are not selected if their size or target is zero. Null counts as its own source,
    duplicate rows are queued separately, and hashes break ties deterministically. Other columns are
    ignored, and empty input returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, and at least one epoch"
        )

    word_count = F.regexp_count(or_empty("text"), F.lit(WORD)).cast("long")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id", "source", _document_key().alias("key"), word_count.alias("size")
        )
        .withColumn("queue", content_key("source"))
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    sources = doc_sizes.groupBy("queue", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets, budget = _with_targets(
        _with_weights(sources, weights), budget_share, max_epochs
    )
    targets = broadcast_if_small(targets)

    queued = doc_sizes.drop("source").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    queued = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
    queued = running_total(queued, "size", "served", ["epoch", "lot"], within=["queue"])
    finish_time = F.coalesce(F.try_divide("served", "target"), F.lit(float("inf")))
    scheduled = queued.join(targets, "queue").withColumn("finish", finish_time)
    interleaved = running_total(
        scheduled.drop("queue", "served"), "size", "end", ["finish", "lot"]
    )
    return interleaved.select(
        *("row_id", "doc_id", "key", "size", "source_size", "target", "epoch"),
        (F.col("end") - F.col("size")).alias("position"),
        ((F.col("end") <= budget) & (F.col("size") > 0) & (F.col("target") > 0)).alias(
            "taken"
        ),
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan from ``plan_mix`` selects it.

    If ``position_col`` is set, the read order is written to that column. Rows with the same id,
    source and text are duplicates: an arbitrary one supplies the remaining columns for all copies.
    """
    keyed_docs = docs.select(
        _document_key().alias("key"), F.struct("*").alias("document")
    )
    unique_docs = keyed_docs.dropDuplicates(["key"])
    selected = plan.filter("taken").select("key", "position")
    # Texts are shuffled once. Only hot keys go through the additional skew-aware join.
    hot_keys = checkpoint_to_parquet(
        selected.groupBy("key").count().filter(F.col("count") > _COPIES_PER_TASK)
    )
    hot_keys = broadcast_if_small(hot_keys)
    regular_rows = unique_docs.join(selected.join(hot_keys, "key", "left_anti"), "key")
    hot_key_rows = lookup_join(
        selected, unique_docs.join(hot_keys, "key", "left_semi"), ["key"], "inner"
    )
    mixed = regular_rows.unionByName(hot_key_rows)
    if position_col:
        doc_with_position = F.col("document").withField(
            f"`{position_col}`", F.col("position")
        )
        mixed = mixed.withColumn("document", doc_with_position)
    return mixed.select("document.*")


def _document_key() -> Column:
    # Hashing skips nulls, so without the flag (source, text) = (x, null) and (null, x) would collide.
    return content_key("doc_id", "source", F.isnull("source"), "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0))
    else:
        sources = sources.withColumn("unnamed", F.isnull("source"))
        sources = number_rows(sources, "place", ["unnamed", "source"])
        weight = F.get(
            F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")
        )
    return checkpoint(
        sources.select("queue", "source_size", weight.cast("double").alias("weight"))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each queue's ``target`` and the total budget, in words.

    Uses water-filling: raise the words per unit of weight until no more sources hit their cap. Each
    iteration is one aggregation, so the potentially large source table is never collected.
    """
    word_cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    rate, prev_capped_words = 0.0, None
    while True:
        is_capped = word_cap <= rate * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(is_capped, word_cap)), F.lit(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        budget = budget_share * total_words
        if capped_words == prev_capped_words or not uncapped_weight:
            target = F.least(word_cap.cast("double"), rate * weight)
            return (
                sources.select("queue", "source_size", target.alias("target")),
                budget,
            )
        rate = max(rate, (budget - capped_words) / uncapped_weight)
        prev_capped_words = capped_words
