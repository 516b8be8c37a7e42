"""Pack documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. A cutting-stock solver turns the histogram of piece
lengths into patterns that specify which lengths share a sequence. Pieces are then ranked within
each length, and each rank maps to a slot in a pattern, so slot assignment is fully distributed.
Only keys are ranked: token ids are materialized once and shuffled once to join their assignments.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_bytes,
    iter_text_blocks,
)
from skyledger.llm.cutting_stock import plan_patterns
from skyledger.llm.frames import limit_arrow_batch_size
from skyledger.llm.tokens import ID_TYPE, CachingEncoder, default_tokenizer_file
from skyledger.operators.frames import materialize, create_local_frame
from skyledger.operators.numbering import number_rows

CAPACITY = 1024
END_ID = 0

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). Null or empty text yields one piece with only the EOS token.
    Rows with null or duplicate ids are processed like any other. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    # Worker processes reuse broadcast values across tasks, which preserves the encoder's cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = CachingEncoder(
                    worker_state.value["definition"]
                )
            encoder = worker_state.value["encoder"]
            doc_ids = batch["doc_id"]
            for texts in iter_text_blocks(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    doc_ids[: len(texts)], ids_with_eos, np.diff(offsets) + 1, capacity
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``start``, ``length``).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in order of id and start, and duplicate rows get separate slots. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input
    returns an empty result; a length outside 1 to ``capacity`` raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(
        F.raise_error(f"the length of a piece must lie between 1 and {capacity}")
    )
    pieces = pieces.select(
        validated_length.alias("length"),
        "doc_id",
        "start",
        F.struct("*").alias("piece"),
    )
    pieces = materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    histogram = sorted(pieces.groupBy("length").count().collect())
    # Safe to broadcast for any corpus: there are fewer than 3 x capacity patterns, each with fewer
    # than sqrt(2 x capacity) distinct lengths.
    slots = F.broadcast(
        create_local_frame(
            pieces.sparkSession, _allocate_slots(histogram, capacity), _SLOT_SCHEMA
        )
    )

    ranked = number_rows(
        pieces.drop("piece"), "rank", ["doc_id", "start"], within=["length"]
    )
    in_rank_range = F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    piece_slots = ranked.join(slots, "length").filter(in_rank_range)
    assignments = piece_slots.selectExpr(
        "piece_id",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )
    # Force a sort-merge join: both sides grow with the corpus, but compressed token ids can look
    # small enough to broadcast.
    return pieces.join(assignments.hint("merge"), "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": split_bytes(token_ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize),
        }
    )


def _allocate_slots(
    histogram: list[tuple[int, int]], capacity: int
) -> list[tuple[int, ...]]:
    """Allocate a rank range, starting sequence and offset to each length in each pattern."""
    if not histogram:
        return []
    lengths, demand = np.array(histogram).T
    slots = []
    next_rank = dict.fromkeys(lengths.tolist(), 0)
    sequence_id = 0
    for pattern, repeats in plan_patterns(lengths, demand, capacity):
        offset, in_pattern = 0, pattern > 0
        for length, piece_count in zip(
            lengths[in_pattern].tolist(), pattern[in_pattern].tolist(), strict=True
        ):
            first_rank = next_rank[length]
            next_rank[length] += piece_count * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    piece_count,
                    sequence_id,
                    offset,
                )
            )
            offset += piece_count * length
        sequence_id += repeats
    return slots
