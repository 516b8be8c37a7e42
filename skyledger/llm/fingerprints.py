"""Similarity digests built from statistically improbable features.

See Roussev, "Data fingerprinting with similarity digests" (2010). Each byte window is ranked by how
unusual its entropy is, and windows that rank rarest in enough neighbourhoods become features. The
features are inserted in order into a sequence of small Bloom filters. Digests are compared by their
filters' bit overlap, corrected for chance. For long texts, a digest is about 5% of the input size.

Texts with few features get additional filters built from smaller windows. Filters are compared only
within the same scale, so fine-grained features never dilute a comparison with a longer text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    mix_bits,
    split_bytes,
    iter_text_blocks,
)


class Scale(NamedTuple):
    """Feature selection settings for one window size. ``usual_grade`` is typical prose entropy."""

    window: int
    neighbourhood: int
    min_popularity: int
    usual_grade: int


WINDOW = 32
NEIGHBOURHOOD = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Coarsest first. A text with fewer than MIN_FEATURES at one scale is also processed at the next.
SCALES = (
    Scale(WINDOW, NEIGHBOURHOOD, MIN_POPULARITY, usual_grade=740),
    Scale(window=8, neighbourhood=4, min_popularity=1, usual_grade=900),
    Scale(window=3, neighbourhood=1, min_popularity=1, usual_grade=1000),
)
MIN_FEATURES = 8

_FILTER_BYTES = FILTER_BITS // 8
_BLOCK_BYTES = 128 * 1024
_PAIR_BATCH_SIZE = 16_384
_CHANCE_DEVIATIONS = 4

# Entropy is scored from 0 to 1000. Windows below _LEAST_GRADE are padding or separator lines, which
# also appear in unrelated texts.
_GRADES, _LEAST_GRADE = 1000, 200

# The first word of a finer-scale filter is a marker: the bitwise complement of its scale index.
# Features set at most 40% of a filter's bits, so a data word will not be mistaken for a marker.
_MARK_BITS = 64


def fingerprint(text: Column | str) -> Column:
    """Compute a text's binary digest: one 256-byte filter per 160 features at each scale.

    The digest is deterministic and covers the full text. A text shorter than three bytes, or made
    of one repeated byte, is hashed whole as a single feature. Null is treated as an empty string.
    """

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_digests(block) for block in iter_text_blocks(texts, _BLOCK_BYTES)]
        )

    return digest(text)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the chance-corrected fraction of set bits shared by two digests, from 0 to 1.

    The score is symmetric, is 1 for identical digests, and approximates the fraction of text the
    documents share, regardless of position. The finest scale with any overlap determines the score.
    A null digest always scores 0.
    """

    @F.arrow_udf("double")
    def digest_likeness(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            _compare_digests(left_digests.fill_null(b""), right_digests.fill_null(b""))
        )

    return digest_likeness(left, right)


def window_entropy_scores(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Score the entropy of each sliding byte window, from 0 (all equal) to 1000 (all distinct)."""
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, window):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    # c * log2(c) for every count in a window, in fixed point so that sliding sums are exact.
    counts = np.arange(window + 1)
    entropy_terms = np.rint(counts * np.log2(np.maximum(counts, 1)) * 4096).astype(
        np.int32
    )
    # A byte's delta depends on its earlier matches when entering, and later matches when leaving.
    term_deltas = np.diff(entropy_terms)
    window_deltas = term_deltas.take(matches_before)
    window_deltas[window:] -= term_deltas.take(matches_after[:-window])
    window_sums = np.cumsum(window_deltas, dtype=np.int32)[window - 1 :]
    return _GRADES - window_sums * _GRADES // entropy_terms[window]


def select_features(
    data: np.ndarray, offsets: np.ndarray, scale: Scale = SCALES[0]
) -> np.ndarray:
    """Return start offsets of windows ranked rarest in at least ``min_popularity`` neighbourhoods.

    Ties go to the leftmost window. Neighbourhoods never cross the text boundaries in ``offsets``.
    """
    span = scale.window + scale.neighbourhood - 1
    if len(data) < span:
        return np.zeros(0, np.int64)
    scores = np.arange(_GRADES + 1)
    rank_by_score = _GRADES - np.abs(scores - scale.usual_grade)
    rank_by_score[:_LEAST_GRADE] = _GRADES + 1
    ranks = rank_by_score.take(window_entropy_scores(data, scale.window))
    minima = ranks << 32 | np.arange(len(ranks))
    width = 1
    while width < scale.neighbourhood:
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width

    cross_boundary_starts = (offsets[1:-1, None] - np.arange(1, span)).ravel()
    is_valid = np.ones(len(data), bool)
    is_valid[cross_boundary_starts[cross_boundary_starts >= 0]] = False
    candidates = minima[is_valid[: len(minima)]]
    # A window is selected by consecutive neighbourhoods, so its popularity is its run length.
    run_starts = np.flatnonzero(np.diff(candidates, prepend=-1))
    features = candidates[
        run_starts[np.diff(run_starts, append=len(candidates)) >= scale.min_popularity]
    ]
    return features[features >> 32 <= _GRADES] & 0xFFFFFFFF


def _compute_digests(texts: pa.Array) -> pa.Array:
    pending_rows = np.arange(len(texts))
    filters = []
    text_ids = []
    for level in range(len(SCALES)):
        hashes, counts = _hash_features(texts.take(pending_rows), level)
        level_filters, filter_offsets = _build_bloom_filters(hashes, counts, level)
        filters.append(level_filters)
        text_ids.append(pending_rows[offsets_to_segment_ids(filter_offsets)])
        pending_rows = pending_rows[counts < MIN_FEATURES]
        if not len(pending_rows):
            break
    text_ids = np.concatenate(text_ids)
    sorted_filters = np.concatenate(filters)[np.argsort(text_ids, kind="stable")]
    return split_bytes(
        sorted_filters, sizes_to_offsets(np.bincount(text_ids)) * _FILTER_BYTES
    )


def _hash_features(texts: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered feature hashes at one scale, and the feature count per text."""
    scale = SCALES[level]
    data, offsets = flatten_bytes(texts)
    starts = select_features(data, offsets, scale)
    windows = np.zeros((len(starts), -(-scale.window // 8) * 8), np.uint8)
    windows[:, : scale.window] = data[starts[:, None] + np.arange(scale.window)]
    hashes = np.zeros(len(starts), np.uint64)
    for word in windows.view("<u8").T:
        hashes = mix_bits(hashes ^ word)

    if level:
        # Deduplicate: long texts at finer scales are repetitive, and each repeat would be a feature.
        text_ids = np.searchsorted(offsets, starts, "right").astype(np.uint64)
        unique_indices = np.sort(np.unique(hashes + text_ids, return_index=True)[1])
        starts = starts[unique_indices]
        hashes = hashes[unique_indices]
    feature_offsets = np.searchsorted(starts, offsets)
    if level < len(SCALES) - 1:
        return hashes, np.diff(feature_offsets)

    featureless_rows = np.flatnonzero(np.diff(feature_offsets) == 0)
    text_hashes = [
        xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
        for i in featureless_rows
    ]
    hashes = np.insert(
        hashes, feature_offsets[featureless_rows], np.array(text_hashes, np.uint64)
    )
    return hashes, np.maximum(np.diff(feature_offsets), 1)


def _build_bloom_filters(
    hashes: np.ndarray, features_per_text: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one scale's Bloom filters as rows of 64-bit words, and per-text filter offsets."""
    filter_offsets = sizes_to_offsets(-(-features_per_text // FEATURES_PER_FILTER))
    padding = filter_offsets * FEATURES_PER_FILTER - sizes_to_offsets(features_per_text)
    positions = np.arange(len(hashes)) + np.repeat(padding[:-1], features_per_text)
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    reserved_bits = _MARK_BITS if level else 0
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS - reserved_bits)
        bits[positions // FEATURES_PER_FILTER, reserved_bits + bit] = True
    words = np.packbits(bits).view("<u8").reshape(-1, _FILTER_BYTES // 8)
    if level:
        words[:, 0] = ~np.uint64(level)
    return words, filter_offsets


class _BloomFilters:
    """One scale's Bloom filters from a column of digests, with a matched-bit count per filter."""

    def __init__(self, digests: pa.Array, level: int) -> None:
        data, offsets = flatten_bytes(digests)
        words = data.view("<u8").reshape(-1, _FILTER_BYTES // 8)
        markers = ~words[:, 0]
        filter_indices = np.flatnonzero(
            np.where(markers < len(SCALES), markers, 0) == level
        )
        self.words = words[filter_indices, 1:] if level else words[filter_indices]
        self.firsts = np.searchsorted(filter_indices, offsets // _FILTER_BYTES)
        self.counts = np.diff(self.firsts)
        self.bits = _popcount(self.words)
        self.found = np.zeros(len(self.words))

    def per_digest(self, values: np.ndarray) -> np.ndarray:
        digest_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        return np.bincount(digest_ids, np.minimum(values, self.bits), len(self.counts))


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=float)


def _compare_digests(left: pa.Array, right: pa.Array) -> np.ndarray:
    scores = np.zeros(len(left))
    for level in range(len(SCALES)):
        level_scores = _overlap_ratios(
            _BloomFilters(left, level), _BloomFilters(right, level)
        )
        scores = np.where(level_scores > 0, level_scores, scores)
    return scores


def _overlap_ratios(left: _BloomFilters, right: _BloomFilters) -> np.ndarray:
    pair_offsets = sizes_to_offsets(left.counts * right.counts)
    filter_size = 64 * left.words.shape[1]
    for start in range(0, pair_offsets[-1], _PAIR_BATCH_SIZE):
        pairs = np.arange(start, min(start + _PAIR_BATCH_SIZE, pair_offsets[-1]))
        row = np.searchsorted(pair_offsets, pairs, "right") - 1
        left_indices, right_indices = np.divmod(
            pairs - pair_offsets[row], right.counts[row]
        )
        left_indices = left_indices + left.firsts[row]
        right_indices = right_indices + right.firsts[row]
        overlap = _popcount(left.words[left_indices] & right.words[right_indices])
        shared_bits = _chance_corrected_overlap(
            overlap, left.bits[left_indices], right.bits[right_indices], filter_size
        )
        np.add.at(left.found, left_indices, shared_bits)
        np.add.at(right.found, right_indices, shared_bits)
    matched_bits = left.per_digest(left.found) + right.per_digest(right.found)
    return matched_bits / np.maximum(
        left.per_digest(left.bits) + right.per_digest(right.bits), 1
    )


def _chance_corrected_overlap(
    overlap: np.ndarray, left_bits: np.ndarray, right_bits: np.ndarray, filter_size: int
) -> np.ndarray:
    """Estimate the overlapping bits due to shared features, or 0 if the overlap is insignificant."""
    expected = left_bits * right_bits / filter_size
    max_overlap = np.minimum(left_bits, right_bits)
    stddev = np.sqrt(
        expected * (1 - left_bits / filter_size) * (1 - right_bits / filter_size)
    )
    is_significant = overlap > expected + _CHANCE_DEVIATIONS * stddev
    is_significant &= overlap >= np.minimum(
        max_overlap, expected + BITS_PER_FEATURE - 1
    )
    return (
        np.divide(
            overlap - expected,
            max_overlap - expected,
            np.zeros(len(max_overlap)),
            where=is_significant,
        )
        * max_overlap
    )
