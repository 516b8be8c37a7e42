"""Links similar members within groups of any size, without materializing all pairs.

A task holds one tile of one or two blocks at a time and emits one edge per member. A large group is
first split into blocks, and its most typical member, the pivot, is replicated to each block. Members
connected to the pivot are marked ``settled`` and need not be compared with each other. Only the
unsettled members are then compared against all blocks. A large cluster of near duplicates therefore
takes linear work, with no loss of connectivity.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.frames import checkpoint_to_parquet
from skyledger.operators.frames import broadcast_if_small

BLOCK_ROWS = 1024
BLOCK_BYTES = 4 * 1024**2

_TILE_KEY = ("group", "low", "high")
_RESULT_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "settled": pa.bool_(),
        "payload": pa.binary(),
    }
)


class Comparison(NamedTuple):
    """Callbacks that compare the members of a tile, identified by their index within it.

    ``shortlist(index, candidates)`` prefilters the candidates to those that may be similar to the
    member at ``index``, and ``confirm(index, candidate)`` verifies that a pair is similar.
    """

    shortlist: Callable[[int, np.ndarray], np.ndarray]
    confirm: Callable[[int, int], bool]


Comparer = Callable[[list[bytes]], Comparison]


def link_within_groups(
    members: DataFrame, comparer: Comparer, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as each group's similar pairs.

    ``members`` has long columns ``group``, ``node`` and ``typicality``, and a binary ``payload``.
    It is read twice, so it should already be materialized.
    """
    block_fraction = F.greatest(
        F.length("payload") / BLOCK_BYTES, F.lit(1 / block_rows)
    )
    block_fraction = F.least(block_fraction, F.lit(1.0))

    edges = checkpoint_to_parquet(
        _connect_tiles(_build_pivot_tiles(members, block_fraction), comparer)
    )
    large_group_members = edges.where(F.col("payload").isNotNull())
    if not large_group_members.where(~F.col("settled")).isEmpty():
        edges = edges.union(
            _connect_tiles(
                _build_remaining_tiles(large_group_members, block_fraction), comparer
            )
        )
    return edges.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node", "group", num_blocks), num_blocks)


def _build_pivot_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Build one tile per block, each with a copy of the pivot; single-block groups need no pivot."""
    groups = members.groupBy("group").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks"),
        F.max(F.struct("typicality", "node"))["node"].alias("pivot"),
    )
    large_groups = broadcast_if_small(
        checkpoint_to_parquet(groups.where(F.col("blocks") > 1))
    )
    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.join(large_groups, "group", "left").select(
        *("group", "node", "payload"),
        F.explode(
            block_ids.otherwise(F.array(F.zeroifnull(_block_id("blocks"))))
        ).alias("low"),
        F.lit(0).alias("high"),
        is_pivot.alias("settled"),
        F.isnotnull("blocks").alias("unfinished"),
    )


def _build_remaining_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Pair each block of unsettled members with every block; unsettled blocks are numbered first."""
    is_settled = F.col("settled")
    unsettled_blocks = F.col("loose")
    settled_blocks = F.col("firm")
    groups = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_settled, block_fraction))).alias("loose"),
        F.ceil(F.sum(F.when(is_settled, block_fraction))).alias("firm"),
    )
    num_tiles = F.when(is_settled, unsettled_blocks).otherwise(
        unsettled_blocks + settled_blocks
    )
    paired = members.join(
        broadcast_if_small(checkpoint_to_parquet(groups.where(unsettled_blocks > 0))),
        "group",
    ).select(
        *("group", "node", "payload", "settled"),
        F.when(is_settled, unsettled_blocks + _block_id(settled_blocks))
        .otherwise(_block_id(unsettled_blocks))
        .alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    return paired.withColumns(
        {
            "low": F.least("own", "other"),
            "high": F.greatest("own", "other"),
            "unfinished": F.lit(False),
        }
    )


def _connect_tiles(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    """Return each member's ``root`` within its tile, keeping the payload for ``unfinished`` groups.

    Most tiles have only two or three members, so they are streamed in one sorted pass. A grouped
    map UDF would cost a function call and an Arrow table per tile.
    """

    def connect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer, buffer_bytes = [], 0
        for (group, _, _, unfinished), tile in groupby(rows, key=lambda row: row[:4]):
            nodes, settled, payloads = zip(*(row[4:] for row in tile), strict=True)
            roots, settled = _find_roots(comparer(list(payloads)), np.array(settled))
            for node, root, is_settled, payload in zip(
                nodes, roots, settled, payloads, strict=True
            ):
                buffer.append(
                    (
                        group,
                        node,
                        nodes[root],
                        is_settled,
                        payload if unfinished else None,
                    )
                )
            buffer_bytes += sum(map(len, payloads)) + 256 * len(nodes)
            if buffer_bytes > BLOCK_BYTES:
                yield _to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    tile_rows = sorted_tiles.select(
        *_TILE_KEY, "unfinished", "node", "settled", "payload"
    )
    return tile_rows.mapInArrow(connect_partition, from_arrow_schema(_RESULT_SCHEMA))


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), schema=_RESULT_SCHEMA
    )


def _find_roots(
    comparison: Comparison, settled: np.ndarray
) -> tuple[list[int], list[bool]]:
    """Return each member's component root (its lowest index) and whether the component is settled."""
    roots = np.arange(len(settled))
    first_settled = settled.argmax()
    roots[settled] = first_settled
    for index in range(1, len(roots)):
        candidates = comparison.shortlist(
            index, np.flatnonzero(roots[:index] != roots[index])
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if comparison.confirm(index, candidate):
                low_root, high_root = sorted((roots[index], roots[candidate]))
                roots[roots == high_root] = low_root
                candidates = candidates[roots[candidates] != low_root]
    return (
        roots.tolist(),
        (settled[first_settled] & (roots == roots[first_settled])).tolist(),
    )
