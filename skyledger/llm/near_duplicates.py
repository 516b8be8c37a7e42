"""Find near-duplicate documents by the probability Jaccard similarity of weighted word shingles.

1. Compute ProbMinHash signatures in one pass, and collapse exact duplicates into one node.
2. Group nodes that share an LSH band and have similar full signatures into candidate clusters.
3. Re-read only the candidates' texts and compute their exact similarity.

Exact verification rules out false-positive edges. With the default bands, the false-negative rate
is about 1 in 4,000 at a similarity of 0.8, and about 1 in a million at 0.85.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import split_bytes, iter_text_blocks
from skyledger.llm.expressions import or_empty
from skyledger.llm.frames import (
    content_key,
    limit_arrow_batch_size,
    checkpoint_to_parquet,
    with_duplicate_classes,
)
from skyledger.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from skyledger.llm.tiles import BLOCK_ROWS, Comparison, link_within_groups
from skyledger.operators.components import connected_components
from skyledger.operators.frames import broadcast_if_small
from skyledger.operators.joins import lookup_join

_SIGNATURE_BATCH_BYTES = 512 * 1024
_ESTIMATE_MARGIN_STDDEVS = 4
_FLOAT_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_width: int = 7
    block_rows: int = BLOCK_ROWS

    @property
    def registers(self) -> int:
        """The length of a signature in bytes."""
        return self.bands * self.band_width


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    A class is a connected component of pairs at or above the threshold. Its ``class_id`` is its
    smallest id (null only if all ids are null), and that row is marked ``kept``, as are any repeats
    of it. Case and whitespace are ignored, text is never truncated, and null, empty and blank texts
    form one class. Other columns are ignored, and empty input returns an empty result.
    """
    signatures, classes = _classify(docs, similarity)
    classified = lookup_join(
        signatures.select("doc_id", "key"), classes, ["key"], "inner"
    )
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return classified.select("doc_id", "class_id", is_representative.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per class (see ``duplicate_classes``), preserving all columns."""
    _, classes = _classify(docs, similarity)
    representative_keys = classes.filter("leads").select(
        _row_key(F.col("key"), "class_id")
    )
    keyed_docs = docs.select(
        _row_key(_text_key(), "doc_id"), F.struct("*").alias("document")
    )
    unique_docs = keyed_docs.dropDuplicates(["row_key"])
    return unique_docs.join(representative_keys, "row_key", "left_semi").select(
        "document.*"
    )


def signature(
    text: Column | str, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Compute a text's ProbMinHash signature, one byte per register. Null is treated as empty."""

    @F.arrow_udf("binary")
    def probminhash(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, _SIGNATURE_BATCH_BYTES)
        shingle_blocks = (
            weighted_shingles(block, similarity.shingle_words) for block in blocks
        )
        signatures = np.concatenate(
            [
                compute_signatures(shingles, similarity.registers)
                for shingles in shingle_blocks
            ]
        )
        return split_bytes(
            signatures, np.arange(len(signatures) + 1) * similarity.registers
        )

    return probminhash(F.make_valid_utf8(text))


def _text_key() -> Column:
    return content_key(or_empty("text"))


def _row_key(text_key: Column, id_col: str) -> Column:
    return content_key(text_key, id_col).alias("row_key")


def _classify(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``key`` and signature, and each key's ``class_id`` and ``leads``."""
    if not 0 < similarity.threshold <= 1 or min(similarity[1:]) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and all sizes must be positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.select("doc_id", "text", _text_key().alias("key"))
    signatures = checkpoint_to_parquet(
        keyed_docs.select(
            "doc_id", "key", signature("text", similarity).alias("signature")
        )
    )
    nodes = signatures.groupBy("key", "signature").agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = checkpoint_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = checkpoint_to_parquet(
        _shared_buckets(nodes, similarity).join(nodes, "node")
    )
    bucket_members = candidates.select(
        F.explode("buckets").alias("group"),
        *("node", "typicality"),
        F.col("signature").alias("payload"),
    )
    candidate_edges = link_within_groups(
        bucket_members, partial(_compare_signatures, similarity), similarity.block_rows
    )

    cluster_members = connected_components(candidate_edges).join(candidates, "node")
    cluster_members = cluster_members.select(
        F.col("component").alias("group"), "node", "typicality", "key"
    )
    # Exact copies are deduplicated before and after any shuffle, so they cannot create a hot key.
    texts = keyed_docs.join(
        broadcast_if_small(checkpoint_to_parquet(cluster_members)), "key"
    ).dropDuplicates(["node"])
    payload = F.make_valid_utf8(or_empty("text")).cast("binary")
    verified_edges = link_within_groups(
        checkpoint_to_parquet(
            texts.select("group", "node", "typicality", payload.alias("payload"))
        ),
        partial(_compare_texts, similarity),
        similarity.block_rows,
    )
    classes = with_duplicate_classes(nodes.drop("signature"), verified_edges)
    return signatures, classes.select("key", "class_id", "leads")


def _shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shared LSH ``buckets`` and their total size for each node with a band collision."""
    band_width = similarity.band_width
    band_starts = F.lit(list(range(1, similarity.registers, band_width)))
    node_buckets = nodes.select(
        "node", "signature", F.explode(band_starts).alias("start")
    ).select(
        "node",
        F.xxhash64("start", F.substring("signature", F.col("start"), band_width)).alias(
            "bucket"
        ),
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        node_buckets.join(
            broadcast_if_small(checkpoint_to_parquet(shared_buckets)), "bucket"
        )
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("typicality"),
        )
    )


def _compare_signatures(
    similarity: SimilarityConfig, payloads: list[bytes]
) -> Comparison:
    """Accept pairs whose estimated similarity is at most four standard deviations below threshold."""
    signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    expected_matches = similarity.registers * similarity.threshold
    min_matches = expected_matches - _ESTIMATE_MARGIN_STDDEVS * math.sqrt(
        expected_matches * (1 - similarity.threshold)
    )

    def filter_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (signatures[candidates] == signatures[i]).sum(axis=1, dtype=np.int32)
            >= min_matches
        ]

    return Comparison(filter_candidates, confirm=lambda i, j: True)


def _compare_texts(similarity: SimilarityConfig, payloads: list[bytes]) -> Comparison:
    shingles = weighted_shingles(
        pa.array(payloads, pa.string()), similarity.shingle_words
    )
    upper_bounds = similarity_upper_bounds(shingles)
    min_similarity = similarity.threshold - _FLOAT_TOLERANCE
    return Comparison(
        shortlist=lambda i, candidates: candidates[
            upper_bounds[i, candidates] >= min_similarity
        ],
        confirm=lambda i, j: probability_jaccard(shingles, i, j) >= min_similarity,
    )
