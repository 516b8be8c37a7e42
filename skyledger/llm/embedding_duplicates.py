"""Finds near-duplicate embeddings with a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated into one node. Each node is indexed in its home inverted list and
queries the lists it probes. PQ distance lookups prune nearly all candidate pairs, and the rest are
verified with exact cosine similarity. Large lists are split into tiles, which return link counts
and one edge per node instead of all matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import split_bytes
from skyledger.llm.frames import (
    content_key,
    checkpoint_to_parquet,
    with_duplicate_classes,
)
from skyledger.llm.quantizer import (
    Quantizer,
    cosine_to_distance,
    fit_quantizer,
    l2_normalize,
)
from skyledger.operators.frames import (
    broadcast_if_small,
    checkpoint,
    create_local_frame,
)
from skyledger.operators.joins import lookup_join

MIN_COSINE = 0.95
RECALL = 0.995
SAMPLE_SIZE = 65_536
BLOCK_ROWS = 16_384

_MAX_CELLS_PER_BATCH = 1_000_000
_QUERY_BATCH_SIZE = 2048
_FLOAT32_TOLERANCE = 1e-3

_INDEXED_SCHEMA = "home long, probes array<long>, code binary, error float"
_LINKS_SCHEMA = "node long, root long, links long"


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. Each
    connected component is identified by its smallest id, and rows with that id are kept. The index
    is trained on at most ``sample_size`` vectors but contains all of them. It probes enough lists
    to reach the target ``recall`` for pairs at the threshold, with higher recall for closer pairs.
    PQ pruning adds no false negatives.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other. A component
    id is null only if all its ids are null. Other columns are ignored; empty input returns no rows.
    """
    if (
        not (0 < min_cosine <= 1 and 0 < recall <= 1)
        or min(sample_size, block_rows) < 1
    ):
        raise ValueError(
            "the cosine and the recall must lie in (0, 1], and sizes must be positive"
        )
    key = F.when(_is_valid_vector(F.col("embedding")), content_key("embedding"))
    keyed_df = vectors.select("vec_id", "embedding", key.alias("key"))
    valid_df = keyed_df.filter(F.col("key").isNotNull())
    nodes = valid_df.groupBy("key").agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    nodes = checkpoint_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    if num_nodes := nodes.count():
        sample = _sample_vectors(nodes, num_nodes, sample_size)
        quantizer = fit_quantizer(sample, math.isqrt(num_nodes), min_cosine, recall)
        tile_links = _search_neighbours(nodes, quantizer, min_cosine, block_rows)
    else:
        tile_links = create_local_frame(vectors.sparkSession, [], _LINKS_SCHEMA)

    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = tile_links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = with_duplicate_classes(nodes.drop("embedding"), edges).join(
        link_counts, "node", "left"
    )
    labelled_df = lookup_join(
        valid_df.select("vec_id", "key"), components, ["key"], "inner"
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.col("class_id").alias("component_id"),
    )
    invalid_df = keyed_df.filter(F.col("key").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return labelled_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix of L2-normalised rows."""
    return l2_normalize(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _sample_vectors(nodes: DataFrame, num_nodes: int, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors of the most common dimension, in deterministic order."""
    dimension = nodes.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    eligible_df = nodes.filter(F.size("embedding") == dimension)
    sampled_df = eligible_df.filter(
        F.pmod("key.low", F.lit(max(num_nodes // (2 * sample_size + 1000), 1))) == 0
    )
    return _to_unit_vectors(
        sampled_df.orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )


def _search_neighbours(
    nodes: DataFrame, quantizer: Quantizer, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``root`` and linked row count (``links``)."""
    quantizer_broadcast = nodes.sparkSession.sparkContext.broadcast(tuple(quantizer))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["length"].unique():
                dimension_batch = batch.filter(pc.equal(batch["length"], dimension))
                yield _index_batch(
                    dimension_batch, Quantizer(*quantizer_broadcast.value)
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, Quantizer(*quantizer_broadcast.value), min_cosine)

    vectors = nodes.select(
        "node", "copies", "embedding", F.size("embedding").alias("length")
    )
    indexed_df = checkpoint_to_parquet(
        vectors.mapInArrow(
            encode_batches, f"{vectors.schema.toDDL()}, {_INDEXED_SCHEMA}"
        )
    )
    tiles = _build_tiles(indexed_df, block_rows).groupBy(
        "length", "list", "row", "column"
    )
    return checkpoint_to_parquet(tiles.applyInArrow(search_tile, _LINKS_SCHEMA))


def _index_batch(batch: pa.RecordBatch, quantizer: Quantizer) -> pa.RecordBatch:
    points = quantizer.project(_to_unit_vectors(batch["embedding"]))
    list_ids, probe_ids, offsets = quantizer.probe(points)
    codes, errors = quantizer.encode(points - quantizer.centres[list_ids])
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True))
        | {
            "home": list_ids,
            "probes": pa.ListArray.from_arrays(offsets, probe_ids),
            "code": split_bytes(codes, np.arange(len(codes) + 1) * codes.shape[1]),
            "error": errors,
        }
    )


def _build_tiles(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Partition each inverted list into tiles of candidates (grid rows) by queries (columns)."""
    probes = indexed_df.withColumn("list", F.explode("probes"))
    is_home_list = F.col("list") == F.col("home")
    grid_sizes = probes.groupBy("length", "list").agg(
        F.ceil(F.count_if(is_home_list) / block_rows).alias("rows"),
        F.ceil(F.count("*") / block_rows).alias("columns"),
    )
    grid_sizes = broadcast_if_small(checkpoint(grid_sizes.filter(F.col("rows") > 0)))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            df.join(grid_sizes, ["length", "list"])
            .withColumn(hash_axis, F.pmod(F.xxhash64("node"), f"{hash_axis}s"))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            .drop("rows", "columns")
        )

    candidates = assign_tiles(
        indexed_df.withColumn("list", F.col("home")), "row", "column"
    )
    queries = assign_tiles(probes.drop("probes", "code", "error"), "column", "row")
    return candidates.unionByName(queries, allowMissingColumns=True)


def _find_tile_links(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float
) -> pa.Table:
    is_candidate = tile["code"].is_valid().to_numpy()
    nodes, first_indices, node_indices, _ = np.unique_all(tile["node"].to_numpy())
    copies = tile["copies"].to_numpy()[first_indices]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if is_candidate.any() and not is_candidate.all():
        candidate_indices = node_indices[is_candidate]
        query_indices = node_indices[~is_candidate]
        for rows, columns in _iter_similar_pairs(
            tile.filter(is_candidate), tile.filter(~is_candidate), quantizer, min_cosine
        ):
            src = candidate_indices[rows]
            dst = query_indices[columns]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = _merge_components(roots, src, dst)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_similar_pairs(
    candidates: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching candidate-query pairs in bounded batches."""
    candidate_vectors = _to_unit_vectors(candidates["embedding"])
    nodes = candidates["node"].to_numpy()
    codes = np.frombuffer(b"".join(candidates["code"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )
    # By the triangle inequality, this bounds a neighbour's distance from the PQ reconstruction.
    max_distance = (
        cosine_to_distance(min_cosine) + candidates["error"].to_numpy()[:, None]
    )
    centroid = quantizer.centres[candidates["home"][0].as_py()]
    num_lists = len(quantizer.centres)
    probes = candidates["probes"].combine_chunks()
    probe_keys = (
        probes.value_parent_indices().to_numpy() * num_lists
        + probes.flatten().to_numpy()
    )

    batch_size = min(max(_MAX_CELLS_PER_BATCH // len(nodes), 1), _QUERY_BATCH_SIZE)
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_vectors = _to_unit_vectors(query_batch["embedding"])
        squared_distances = quantizer.squared_distances(
            codes, quantizer.project(query_vectors) - centroid
        )
        in_range = squared_distances <= max_distance**2 + _FLOAT32_TOLERANCE

        rows, columns = np.flatnonzero(in_range.any(axis=1)), np.flatnonzero(
            in_range.any(axis=0)
        )
        is_match = in_range[np.ix_(rows, columns)] & (
            candidate_vectors[rows] @ query_vectors[columns].T >= min_cosine
        )
        rows, columns = (
            indices[matched]
            for indices, matched in zip((rows, columns), is_match.nonzero())
        )

        # Nodes that probe each other's list match twice; keep the match with the smaller query id.
        is_mutual = np.isin(
            rows * num_lists + query_batch["home"].to_numpy()[columns], probe_keys
        )
        keep_mask = ~is_mutual | (query_batch["node"].to_numpy()[columns] < nodes[rows])
        yield rows[keep_mask], columns[keep_mask] + start


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the edges and return each node's root, the smallest connected node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
