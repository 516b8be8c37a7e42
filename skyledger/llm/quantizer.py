"""An inverted file index with product-quantized residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Each
vector is assigned to the inverted list of its nearest coarse centre. Its residual from that centre
is split into short sub-vectors, each stored as the one-byte index of its nearest codeword.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import sizes_to_offsets

SUBSPACE_DIMENSIONS = 4
CODEBOOK_SIZE = 256

_POINTS_PER_CENTRE = 16
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4000
_CELLS_PER_BATCH = 2_000_000


class Quantizer(NamedTuple):
    """Coarse ``centres``, ``codebooks`` (subspace, codeword, coordinate) and the probe ``margin``.

    A vector probes every list whose squared distance is within ``margin`` of the nearest list's.
    """

    centres: np.ndarray
    codebooks: np.ndarray
    margin: float

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate vectors to the index dimension, which never increases distances."""
        return _pad_or_truncate(unit_vectors, self.centres.shape[1])

    def probe(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's assigned list, its probed lists (ascending), and their offsets."""
        assigned, probed, counts = [], [], []
        for distances in _distance_blocks(points, self.centres):
            within_margin = (
                distances <= distances.min(axis=1, keepdims=True) + self.margin
            )
            assigned.append(distances.argmin(axis=1))
            probed.append(within_margin.nonzero()[1])
            counts.append(within_margin.sum(axis=1))
        return (
            np.concatenate(assigned),
            np.concatenate(probed),
            sizes_to_offsets(np.concatenate(counts)),
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's code (one byte per subspace) and its reconstruction error."""
        pairs = list(zip(_split_subspaces(residuals), self.codebooks, strict=True))
        codes = np.stack(
            [
                _nearest_centre_indices(subvectors, codebook)
                for subvectors, codebook in pairs
            ],
            axis=1,
        )
        reconstructed = self.codebooks[np.arange(len(pairs)), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - reconstructed, axis=1)

    def squared_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute squared distances from codes (rows) to exact residuals (columns) by table lookup."""
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T, strict=True
        ):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding intermediate overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def fit_quantizer(
    sample: np.ndarray, lists: int, cosine: float, recall: float
) -> Quantizer:
    """Fit a quantizer with up to ``lists`` inverted lists on a shuffled sample of unit vectors.

    The probe margin is calibrated to reach ``recall`` on pairs with similarity ``cosine``.
    """
    rng = np.random.default_rng(0)
    dimensions = SUBSPACE_DIMENSIONS * math.ceil(sample.shape[1] / SUBSPACE_DIMENSIONS)
    points = _pad_or_truncate(sample, dimensions)
    # Calibrate the margin on held-out points that were not used to fit the centres.
    held_out = points[: len(points) // 8 + 1]
    points = points[len(points) // 8 :]

    # Deduplicate the initial centres: a large cluster of near duplicates would otherwise get many
    # centres, and its members would have to probe them all.
    num_centres = max(min(lists, len(points) // _POINTS_PER_CENTRE), 1)
    centres = _fit_kmeans(
        points,
        _deduplicate_points(points[: 2 * num_centres], cosine_to_distance(cosine))[
            :num_centres
        ],
    )

    points = points[: CODEBOOK_SIZE * _POINTS_PER_CENTRE]
    residuals = points - centres[_nearest_centre_indices(points, centres)]
    codebooks = np.stack(
        [
            _fit_kmeans(subvectors, subvectors[:CODEBOOK_SIZE])
            for subvectors in _split_subspaces(residuals)
        ]
    )
    margins = _required_probe_margins(held_out, points, centres, cosine, rng)
    return Quantizer(centres, codebooks, max(float(np.quantile(margins, recall)), 1e-5))


def _required_probe_margins(
    anchors: np.ndarray,
    points: np.ndarray,
    centres: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the margin each synthetic pair at ``cosine`` needs for one to probe the other's list."""
    queries = rng.choice(anchors, _CALIBRATION_PAIRS)
    # Real neighbours differ along the directions in which the data varies.
    directions = rng.choice(points, _CALIBRATION_PAIRS) - rng.choice(
        points, _CALIBRATION_PAIRS
    )
    directions += rng.normal(0, 1e-3, directions.shape)
    directions -= queries * np.sum(queries * directions, axis=1, keepdims=True)
    neighbours = cosine * queries + math.sqrt(1 - cosine**2) * l2_normalize(
        directions
    ).astype(np.float32)

    query_centres = centres[_nearest_centre_indices(queries, centres)]
    neighbour_centres = centres[_nearest_centre_indices(neighbours, centres)]

    def compute_margin(
        vectors: np.ndarray, assigned: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        return np.sum((vectors - target) ** 2 - (vectors - assigned) ** 2, axis=1)

    return np.minimum(
        compute_margin(queries, query_centres, neighbour_centres),
        compute_margin(neighbours, neighbour_centres, query_centres),
    )


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    truncated = vectors[:, :dimensions].astype(np.float32)
    return np.pad(truncated, ((0, 0), (0, dimensions - truncated.shape[1])))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    subvectors = vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS)
    return np.ascontiguousarray(subvectors.swapaxes(0, 1))


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = (-2 * rows) @ columns.T
    distances += np.sum(rows**2, axis=1)[:, None]
    distances += np.sum(columns**2, axis=1)
    return distances


def _distance_blocks(points: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = max(_CELLS_PER_BATCH // len(centres), 1)
    for start in range(0, len(points), batch_size):
        yield _squared_distances(points[start : start + batch_size], centres)


def _nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.argmin(axis=1) for block in _distance_blocks(points, centres)]
    )


def _deduplicate_points(points: np.ndarray, radius: float) -> np.ndarray:
    """Drop every point that lies within ``radius`` of an earlier point."""
    blocks = _distance_blocks(points, points)
    first_neighbour = np.concatenate(
        [(block <= radius**2 + 1e-4).argmax(axis=1) for block in blocks]
    )
    return points[first_neighbour == np.arange(len(points))]


def _fit_kmeans(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centre_indices(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centres)) for coords in points.T], axis=1
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
            np.float32
        )
    return centres
