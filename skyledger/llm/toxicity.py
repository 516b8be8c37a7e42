"""Toxicity scoring with a weighted lexicon, which can be learned from labelled documents.

Texts and terms are normalized to a skeleton that maps homoglyphs and leetspeak to the same letters.
A single Aho-Corasick pass then finds all terms and exception phrases, regardless of lexicon size.
"""

import math
import re
import string
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import decode_texts
from skyledger.llm.frames import limit_arrow_batch_size, checkpoint_to_parquet

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Matches get full weight in texts of up to this many words. In longer texts, the weight is
# inversely proportional to the square root of the length.
FULL_WEIGHT_WORDS = 100

_STEM_LENGTHS = (4, 5, 6)
_MAX_TERM_LENGTH = 40
_EM_ITERATIONS = 300
_PRIOR_STRENGTH = 1.0
_MIN_WEIGHT = 0.02

# Substitutes for each letter: Cyrillic and Greek homoglyphs, digits and symbols. "l" maps to "i"
# because "1" can replace either. Accents are preserved because they distinguish words.
_HOMOGLYPHS = {
    "a": "аαɑ4@",
    "b": "вьβ8",
    "c": "сς¢",
    "d": "ԁ",
    "e": "еєε3€",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іӏιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσ0",
    "p": "рρ",
    "r": "г",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_SKELETON_TABLE = str.maketrans(
    dict.fromkeys(string.punctuation + "\0¡¿«»‘’‚“”„–—", " ")
    | dict.fromkeys(_INVISIBLE_CHARS)
    | {char: letter for letter, chars in _HOMOGLYPHS.items() for char in chars}
)
# str.translate is slow, so translate ASCII as bytes and only non-ASCII characters individually.
_ASCII_SKELETON_TABLE = bytes(range(128)).decode().translate(
    _SKELETON_TABLE
).encode() + bytes(range(128, 256))
_NON_ASCII_MAPPED_CHARS = re.compile(
    f"[{''.join(chr(codepoint) for codepoint in _SKELETON_TABLE if codepoint > 127)}]"
)

# Standalone numbers, runs of symbols and a trailing "@" are not treated as leetspeak.
_NON_WORD_PATTERN = r"\b[0-9]+\b|[$@]{3,}|@+\B"


class Lexicon(NamedTuple):
    """Weighted words, phrases and stems (``idiot*``), with exception phrases that suppress them."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


STARTER_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ("kill yourself", "go to hell", "piece of shit", "waste of oxygen"), 2.0
        ),
        **dict.fromkeys(
            ("asshole*", "bastard*", "bitch*", "dickhead*", "fuck*", "scumbag*"), 1.5
        ),
        **dict.fromkeys(
            ("cretin*", "dumbass*", "idiot*", "imbecile*", "moron*", "scum"), 1.0
        ),
        **dict.fromkeys(
            ("jerk", "loser", "losers", "shut up", "stupid", "hate you"), 0.5
        ),
        **dict.fromkeys(
            ("clown", "disgusting", "dumb", "pathetic", "trash", "worthless"), 0.3
        ),
    },
    exceptions=(
        "clown fish",
        "circus clown",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "no stupid questions",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)


def toxicity_score(text: Column | str, lexicon: Lexicon = STARTER_LEXICON) -> Column:
    """Score toxicity from 0 to 1 as ``1 - exp(-x)``, where x sums the length-scaled match weights.

    Matches inside an exception phrase are ignored, and no other column affects the score.
    Texts are never truncated; null or empty texts score 0.
    """

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(lexicon)
        weights = list(lexicon.weights.values())
        for texts in batches:
            batch_matches = map(matcher.hits, _to_skeletons(texts))
            raw_scores = (
                sum(weights[term_id] * rate for term_id, rate in matches)
                for matches in batch_matches
            )
            yield pa.array(
                [1 - math.exp(-raw_score) for raw_score in raw_scores], pa.float64()
            )

    return toxicity(text)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving duplicates and columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(toxicity_score("text", lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``seed_lexicon`` and fit its weights to ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. The
    ``max_terms`` words and stems most associated with the toxic class become candidates. Null ids
    and labels are skipped; duplicate ids form one example, which is toxic if any of its labels is.
    Returns ``seed_lexicon`` unchanged unless the sample contains both classes.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = _sample_examples(docs, labels, max_examples)
    toxic_count, total_count = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if toxic_count in (0, total_count):
        return seed_lexicon

    seed_patterns = set(map(_term_pattern, seed_lexicon.weights))
    candidate_terms = _select_candidate_terms(
        examples, toxic_count / total_count, max_terms
    )
    priors = {
        **seed_lexicon.weights,
        **{
            term: 0.0
            for term in candidate_terms
            if _term_pattern(term) not in seed_patterns
        },
    }
    candidates = Lexicon(priors, seed_lexicon.exceptions)
    fitted_weights = zip(
        priors, _fit_weights(examples, candidates).tolist(), strict=True
    )
    weights = {
        term: round(weight, 4)
        for term, weight in fitted_weights
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(weights, seed_lexicon.exceptions)


def _to_skeleton(text: str) -> str:
    normalized = unicodedata.normalize("NFKC", text).lower()
    translated = _NON_ASCII_MAPPED_CHARS.sub(
        lambda match: match[0].translate(_SKELETON_TABLE), normalized
    )
    return " ".join(
        translated.encode().translate(_ASCII_SKELETON_TABLE).decode().split()
    )


def _to_skeletons(texts: pa.Array) -> Iterator[str]:
    return map(
        _to_skeleton,
        decode_texts(pc.replace_substring_regex(texts, _NON_WORD_PATTERN, " ")),
    )


def _term_pattern(term: str) -> str:
    """Return the term's skeleton with spaces as word boundaries; stems get no trailing space."""
    return f" {_to_skeleton(term)}" if term.endswith("*") else f" {_to_skeleton(term)} "


class _Matcher:
    """An Aho-Corasick matcher that identifies terms by their index in the lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, text in (
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ):
            pattern = _term_pattern(text)
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, skeleton: str) -> list[tuple[int, float]]:
        """Return the index and length-scaled count of each term found outside exception phrases."""
        matches = self._automaton.iter(f" {skeleton} ") if len(self._automaton) else ()
        spans = [(end - length, end, term_id) for end, (term_id, length) in matches]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        exception_starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        counts = Counter(
            term_id
            for start, end, term_id in spans
            if end > max_ends[bisect_right(exception_starts, start)]
        )
        scale = math.sqrt(max((skeleton.count(" ") + 1) / FULL_WEIGHT_WORDS, 1))
        return [(term_id, count / scale) for term_id, count in counts.items()]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic training sample with ``doc_id``, ``toxic`` and ``skeleton``."""

    @F.arrow_udf("string")
    def skeleton(texts: pa.Array) -> pa.Array:
        return pa.array(_to_skeletons(texts), pa.string())

    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return checkpoint_to_parquet(
        deduplicated.select("doc_id", "toxic", skeleton("text").alias("skeleton"))
    )


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems whose documents are toxic far more often than ``base_rate``."""
    stems = (
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    )
    word_counts = (
        examples.withColumn(
            "word", F.explode(F.array_distinct(F.split("skeleton", " ")))
        )
        .filter(F.length("word").between(1, _MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("total"))
    )
    term_counts = (
        word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    precision = F.col("toxic") / (F.col("total") + 1)
    candidates = term_counts.filter(
        (F.col("toxic") >= 3) & (precision >= (1 + base_rate) / 2)
    )
    weighted_log_lift = F.col("toxic") * F.log(precision / base_rate)
    return [
        row.term
        for row in candidates.orderBy(weighted_log_lift.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_weights(examples: DataFrame, candidates: Lexicon) -> np.ndarray:
    """Fit term weights to the labels using expectation maximization (EM).

    The score is a noisy-OR, so responsibility for a toxic label is split among the document's
    terms. A word that merely co-occurs with toxic terms receives none. Rare terms stay close to
    their prior weight in ``candidates``.
    """

    @F.arrow_udf("array<struct<term int, rate double>>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(candidates)
        arrow_type = pa.list_(pa.struct({"term": pa.int32(), "rate": pa.float64()}))
        for skeletons in batches:
            yield pa.array(map(matcher.hits, decode_texts(skeletons)), arrow_type)

    matches = examples.select(
        "doc_id", "toxic", F.inline(match_terms("skeleton"))
    ).toArrow()
    matches = matches.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    doc_ids, is_toxic, term_ids, rates = (
        column.to_numpy() for column in matches.columns
    )

    priors = np.array(list(candidates.weights.values()), float)
    exposure = np.bincount(term_ids, rates, len(priors)) + _PRIOR_STRENGTH
    doc_indices = np.unique_inverse(doc_ids[is_toxic]).inverse_indices
    term_ids = term_ids[is_toxic]
    rates = rates[is_toxic]
    weights = np.maximum(priors, 0.1)
    for _ in range(_EM_ITERATIONS):
        contributions = weights[term_ids] * rates
        scores = 1 - np.exp(-np.bincount(doc_indices, contributions) - _MIN_WEIGHT)
        expected_counts = np.bincount(
            term_ids, contributions / scores[doc_indices], len(priors)
        )
        weights = (expected_counts + _PRIOR_STRENGTH * priors) / exposure
    return weights
