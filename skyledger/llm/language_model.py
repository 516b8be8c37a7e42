"""Scores texts using prediction by partial matching (PPM) and a word unigram baseline.

See Cleary and Witten, "Data compression using adaptive coding and partial string matching" (1984);
escapes follow Howard's method D. Each byte is predicted from the longest context seen in training.
If the byte never followed that context, the model applies an escape probability and backs off to
the next shorter context, excluding the symbols already ruled out.

The context trie is stored as one table per depth. A node has at most 257 children and 257 longer
contexts, so joins and windows cannot be skewed and the model can scale beyond a single machine.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import flatten_bytes, hash_words
from skyledger.llm.event_models import (
    MAX_FREQUENT_EVENTS,
    EventModel,
    count_events,
    sum_events,
)
from skyledger.llm.frames import limit_arrow_batch_size, checkpoint_to_parquet

ORDER = 5
MAX_ORDER = 6

# The alphabet is the 256 byte values plus a boundary symbol marking each text's start and end. A
# trie path is packed into a long at nine bits per symbol, with the predicted symbol in the low bits.
_BOUNDARY, _SYMBOLS, _BITS = 256, 257, 9
_END_OF_TEXT = 0


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    max_frequent_events: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Train on rows where ``training`` is true and score every ``text``, after ASCII lower-casing.

    Returns per row ``doc_id``, ``training``, ``score`` (the log10 probability of the text and its
    end marker under PPM with contexts of up to ``order`` bytes) and ``bits_per_byte``. The baseline
    adds ``n_tokens`` (words plus one end marker), ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``, the unigram log10 probability with add-one smoothing. Words
    are identified by a 64-bit hash.

    Texts are never truncated. Null text is treated as empty, so only its end marker is scored. A
    null ``training`` value is treated as false. Duplicate rows are all counted and returned. With
    no training rows, all symbols are equally likely. Other columns are ignored; empty input returns
    no rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        "doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")
    )

    extract_paths = partial(_trie_paths, order=order)
    ppm = EventModel(
        extract_paths,
        checkpoint_to_parquet(
            _ppm_probabilities(count_events(docs, extract_paths), order)
        ),
    )

    word_counts = count_events(docs, _tokenize_words)
    train_tokens, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(count))", "count_if(count > 0)"
    ).first()
    smoothed_log10_p = F.log10((F.col("count") + 1) / (train_tokens + vocab_size + 1))
    baseline = EventModel(
        _tokenize_words, word_counts.withColumn("log10_p", smoothed_log10_p)
    )

    return sum_events(
        docs, {"ppm": ppm, "baseline": baseline}, max_frequent_events
    ).select(
        "doc_id",
        "training",
        F.col("baseline.events").alias("n_tokens"),
        F.col("baseline.known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("baseline.log10_p").alias("base_score"),
        F.col("ppm.log10_p").alias("score"),
        (-F.col("ppm.log10_p") * F.log2(F.lit(10)) / F.col("ppm.events")).alias(
            "bits_per_byte"
        ),
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    tokens = np.insert(hashes.view(np.int64), offsets[1:], _END_OF_TEXT)
    return tokens, offsets + np.arange(len(offsets))


def _trie_paths(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each symbol with its ``order`` preceding symbols; return the paths and text offsets."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    path_length = order + 1
    symbols = np.insert(
        data.astype(np.uint16), np.repeat(offsets, path_length), _BOUNDARY
    )[1:]
    paths = np.zeros(len(symbols) - order, np.int64)
    for position in range(path_length):
        paths <<= _BITS
        paths |= symbols[position : position + len(paths)]
    # The first boundary symbol after a text is its end marker; the rest pad the next text's context.
    end_positions = offsets[1:] + path_length * np.arange(len(texts))
    padding = end_positions[:, None] + np.arange(1, path_length)
    return np.delete(paths, padding.ravel()), offsets + np.arange(len(offsets))


def _ppm_probabilities(path_counts: DataFrame, order: int) -> DataFrame:
    """Add the PPM log probability ``log10_p`` to the full-depth path counts."""
    levels = [path_counts]
    for depth in reversed(range(order)):
        by_suffix = levels[0].groupBy(_suffix_key(depth + 1).alias("key"))
        levels.insert(0, by_suffix.agg(F.sum("count").alias("count")))

    is_seen = F.col("count") > 0
    context_window = Window.partitionBy(F.shiftright("key", _BITS))
    context_stats = {
        "total": F.sum("count").over(context_window),
        "distinct": F.count_if(is_seen).over(context_window),
    }

    # "fallback" is the backoff log probability of a symbol unseen in its context, after the escape.
    level = levels[0].withColumns(context_stats)
    level = level.withColumn("fallback", -F.log10(_SYMBOLS - F.col("distinct")))
    for depth in range(1, order + 1):
        lower_order_df = level.select(
            F.col("key").alias("suffix"),
            F.struct("count", "total", "distinct", "fallback").alias("below"),
        )
        level = (
            levels[depth]
            .withColumn("suffix", _suffix_key(depth))
            .join(lower_order_df, "suffix")
        )
        excluded_count = F.sum(F.when(is_seen, F.col("below.count")).otherwise(0)).over(
            context_window
        )
        level = level.withColumns({**context_stats, "excluded": excluded_count})
        fallback = _ppmd_log_probability(
            F.col("below.count"),
            F.col("below.total") - F.col("excluded"),
            F.col("below.distinct") - F.col("distinct"),
            F.col("below.fallback"),
        )
        level = level.withColumn("fallback", F.when(~is_seen, fallback))

    log10_p = _ppmd_log_probability(
        *map(F.col, ("count", "total", "distinct", "fallback"))
    )
    return level.select(*path_counts.columns, log10_p.alias("log10_p"))


def _suffix_key(num_symbols: int) -> Column:
    return F.col("key").bitwiseAND(F.lit(2 ** (_BITS * num_symbols) - 1).cast("long"))


def _ppmd_log_probability(
    count: Column, total: Column, distinct: Column, fallback: Column
) -> Column:
    """Return a symbol's PPMD log10 probability, discounting each seen symbol's count by 0.5."""
    return (
        F.when(count > 0, F.log10((count - 0.5) / total))
        .when(distinct > 0, F.log10(0.5 * distinct / total) + fallback)
        .otherwise(fallback)
    )
