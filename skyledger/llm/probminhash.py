"""Weighted word shingles, ProbMinHash signatures, and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions" (2018). When no shingle repeats, probability Jaccard
equals the standard Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO,
    sizes_to_offsets,
    offsets_to_segment_ids,
    mix_bits,
    hash_words,
)

_TAG_MASK = np.uint64(0xFF)
_ARRIVALS_PER_BATCH = 65_536
_CELLS_PER_BATCH = 2_000_000


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, sorted by hash and delimited by ``offsets``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        segment = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[segment], self.weights[segment]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, weighted by ``1 + ln(count in the text)``.

    Log scaling keeps a frequently repeated line from dominating the weights. A text with fewer
    than ``width`` words, including an empty one, yields a single shingle.
    """
    word_hashes, offsets = hash_words(pc.utf8_lower(texts))
    sizes = np.maximum(np.diff(offsets), width)
    word_hashes = np.insert(
        word_hashes, np.repeat(offsets[1:], sizes - np.diff(offsets)), 0
    )

    ngrams = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        ngrams = (ngrams ^ ngrams >> 29) * GOLDEN_RATIO + word_hashes[
            position : position + len(ngrams)
        ]
    cross_text_idx = sizes_to_offsets(sizes)[1:-1, None] - np.arange(1, width)
    hashes = mix_bits(np.delete(ngrams, cross_text_idx.ravel()))
    offsets = sizes_to_offsets(sizes - width + 1)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1]] = True
    first_idx = np.flatnonzero(is_first)
    counts = np.diff(first_idx, append=len(hashes))
    return Shingles(
        hashes[first_idx], 1 + np.log(counts), np.searchsorted(first_idx, offsets)
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_registers`` bytes for each text.

    The fraction of matching registers in two signatures estimates the similarity of their texts.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, which stores a one-byte tag of the earliest shingle. A process stops once its
    time exceeds the maximum register value of its text, so a long text costs little more than one
    arrival per shingle.
    """
    seeds, weights, offsets = shingles
    text_ids = offsets_to_segment_ids(offsets)
    last_times = np.zeros(len(seeds))
    # Positive floats sort like their bit patterns, so a time's low byte can store the shingle tag.
    min_times = np.full((len(offsets) - 1, num_registers), np.inf).view(np.uint64)
    num_drawn = 0
    while len(seeds):
        count = min(max(_ARRIVALS_PER_BATCH // len(seeds), 1), num_registers)
        intervals, register_ids = draw_arrivals(seeds, num_drawn, count, num_registers)
        intervals /= weights
        intervals[0] += last_times
        times = np.cumsum(intervals, axis=0) if count > 1 else intervals
        tagged_times = times.view(np.uint64) & ~_TAG_MASK | seeds & _TAG_MASK
        np.minimum.at(
            min_times.ravel(),
            (text_ids * num_registers + register_ids).ravel(),
            tagged_times.ravel(),
        )

        active = np.flatnonzero(tagged_times[-1] < min_times.max(axis=1)[text_ids])
        seeds = seeds[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        num_drawn = num_drawn + count
    return (min_times & _TAG_MASK).astype(np.uint8)


def draw_arrivals(
    seeds: np.ndarray, num_drawn: int, count: int, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each seed's next ``count`` exponential intervals and register ids, one row per draw."""
    steps = (
        np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64) * GOLDEN_RATIO
    )
    bits = mix_bits(steps[:, None] + seeds)
    uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
    return -np.log(uniform), (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum over common shingles ``i`` of ``1 / sum_j max(x[j] / x[i], y[j] / y[i])``.
    With the shingles sorted by ``x / y``, the maximum is the ``y`` term before ``i`` and the ``x``
    term from there on, so two cumulative sums replace the inner sum.
    """
    (x_hashes, all_x), (y_hashes, all_y) = shingles.of(left), shingles.of(right)
    _, x_idx, y_idx = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(all_x[x_idx] / all_y[y_idx])
    x, y = all_x[x_idx[order]], all_y[y_idx[order]]
    x_suffix_sum = all_x.sum() - np.cumsum(x)
    y_prefix_sum = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute an upper bound on the probability Jaccard similarity of every pair of texts.

    If the common shingles make up fractions ``p`` and ``q`` of the two texts' total weights, the
    bound is ``1 / (1/p + 1/q - 1)``. It is tight when the common weights are proportional.
    """
    text_ids = offsets_to_segment_ids(shingles.offsets)
    num_texts = len(shingles.offsets) - 1
    normalized_weights = (
        shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    )
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    common = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[common]]

    overlap = np.zeros((num_texts, num_texts))
    chunk_ids, columns = np.divmod(columns, max(_CELLS_PER_BATCH // num_texts, 1))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        weight_matrix = np.zeros((num_texts, columns[in_chunk].max() + 1))
        weight_matrix[text_ids[common[in_chunk]], columns[in_chunk]] = (
            normalized_weights[common[in_chunk]]
        )
        overlap += weight_matrix @ np.sign(weight_matrix).T
    product = overlap * overlap.T
    return np.divide(
        product, overlap + overlap.T - product, out=product, where=product > 0
    )
