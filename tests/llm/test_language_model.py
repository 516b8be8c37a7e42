"""Test language model scores against a reference PPM model and unigram counts."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from skyledger.llm.language_model import ORDER, score_documents
from skyledger.llm.queries import language_model_scores
from tests.llm.support import documents, generate_text, read_texts
from tests.support.compare import assert_same_rows

END_SYMBOL = 256


def get_context_symbol_pairs(text, order):
    symbols = (*[END_SYMBOL] * order, *text.encode().lower(), END_SYMBOL)
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def train_reference_ppm(training_texts, order):
    """Return a function that computes P(symbol | context) using PPM method D with exclusion."""
    counts_by_context = defaultdict(Counter)
    pair_counts = Counter(
        pair
        for text in training_texts
        for pair in get_context_symbol_pairs(text, order)
    )
    for (context, symbol), count in pair_counts.items():
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += count

    @cache
    def get_probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for start in range(order + 1):
            counts = {
                s: n
                for s, n in counts_by_context[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * (2 * counts[symbol] - 1) / (2 * sum(counts.values()))
                )
            if counts:
                escape_prob *= len(counts) / (2 * sum(counts.values()))
            excluded |= counts.keys()
        return escape_prob / (257 - len(excluded))

    return get_probability


def score_text(model, text, order):
    return math.fsum(
        math.log10(model(*pair)) for pair in get_context_symbol_pairs(text, order)
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = train_reference_ppm(["abracadabra", "abba"], 2)
    for context in (b"ab", b"ra", b"zb", b"zz"):
        assert sum(
            model(tuple(context), symbol) for symbol in range(257)
        ) == pytest.approx(1)


def test_scores_match_reference_ppm_and_unigram_counts(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    def tokenize(text):
        return [*text.encode().lower().split(), None]

    rows = read_texts(corpus)
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    model = train_reference_ppm(training_texts, ORDER)
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokenize(text)
            ),
            score_text(model, text, ORDER),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        [row[:7] for row in language_model_scores(spark, corpus).collect()], expected
    )


@pytest.mark.parametrize(
    ("order", "head_events", "trained"), [(0, 5, 9), (2, 0, 0), (6, 300, 9)]
)
def test_scores_are_exact_for_any_model_order_and_head_size(
    spark, order, head_events, trained
):
    texts = [generate_text(200, seed) for seed in range(10)] + ["Qx9 #!é", ""]
    model = train_reference_ppm(texts[:trained], order)

    scores_df = score_documents(
        documents(spark, texts), F.col("doc_id") < trained, order, head_events
    )

    rows = sorted(scores_df.collect())
    expected = [score_text(model, text, order) for text in texts]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert not trained or rows[9].bits_per_byte < 5 < rows[10].bits_per_byte
