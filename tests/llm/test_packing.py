"""Tests for sequence packing: tokenization, the cutting-stock solver and round-tripping."""

import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.cutting_stock import (
    most_valuable_pattern,
    plan_patterns,
    solve_relaxation,
)
from skyledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from skyledger.llm.queries import packed_pieces
from skyledger.llm.tokens import CachingEncoder, default_tokenizer_file
from skyledger.operators.frames import create_local_frame
from skyledger.sources.folders import get_shared_folder
from tests.llm.support import documents, generate_text, read_texts
from tests.support.compare import assert_same_rows, bag, settings


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def validate_and_collect_sequences(pieces):
    """Assert that sequence IDs and offsets are contiguous and return each sequence's token count."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_caching_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokens._CACHE_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(
        default_tokenizer_file().replace("byte_bpe_50k", name)
    )
    rng = random.Random(1)
    parts = [
        *"   \n\t\u00a0\u2003\u3000\x85\x1c<.é中😀7",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(30_000)]

    encoder = CachingEncoder(tokenizer.to_str())
    encoder.encode(pa.array(texts[:1000]))
    ids, offsets = encoder.encode(pa.array(texts))

    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packs_every_token_exactly_once(spark, corpus, encode):
    expected = []
    for doc_id, text in read_texts(corpus):
        ids = np.array(encode(text), "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))

    pieces = packed_pieces(spark, corpus).collect()

    assert_same_rows([piece[:5] for piece in pieces], expected)
    token_counts = validate_and_collect_sequences(pieces)
    assert max(token_counts, default=0) <= 1024
    assert len(token_counts) <= 1.03 * sum(token_counts) / 1024 + 1


def test_documents_round_trip_through_assembled_sequences(spark, encode):
    texts = [generate_text(i % 9, i) for i in range(60)]
    packed = pack_pieces(
        tokenize_and_split(documents(spark, texts), capacity=64), capacity=64
    )
    actual = []
    for row in assemble_sequences(packed, capacity=64, pad_id=70_000).collect():
        *pieces, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [70_000] * (64 - sum(row.lengths))
        actual += [piece.tolist() for piece in pieces]
    assert sorted(actual) == sorted(map(encode, texts))


def test_packing_identical_pieces_avoids_skew_and_preserves_columns(spark):
    pieces = spark.range(3000, numPartitions=6).select(
        *(
            F.lit(0).alias(name)
            for name in ("doc_id", "start", "rank", "each", "offset")
        ),
        F.when(F.col("id") % 3 == 0, 424).otherwise(300).alias("length"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed = pack_pieces(pieces)
        assert validate_and_collect_sequences(packed.collect()) == [1024] * 1000
        assert max(bag(packed.select(F.spark_partition_id())).values()) < 1000
    assert bag(packed, "rank", "each") == {(0, 0): 3000}


def test_token_ids_are_written_once_and_preserved_per_piece(spark):
    # Random bytes do not compress, so each stored copy counts in full. Keys repeat and can be null.
    rng = random.Random(1)
    keys = itertools.product([None, 1, 2], [0, 1024], [424, 600, 1024])
    rows = [(*key, rng.randbytes(4 * key[2])) for key in keys for _ in range(50)]
    pieces = create_local_frame(
        spark, rows, "doc_id long, start long, length long, ids binary"
    )
    shared_folder = Path(get_shared_folder(spark).path)
    existing_paths = set(shared_folder.rglob("*"))

    packed = pack_pieces(pieces)

    assert bag(packed, *pieces.columns) == Counter(rows)
    assert validate_and_collect_sequences(packed.collect()) == [1024] * 600
    bytes_written = sum(
        path.stat().st_size for path in set(shared_folder.rglob("*")) - existing_paths
    )
    assert bytes_written < 1.3 * sum(len(ids) for *_, ids in rows)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 8"):
        pack_pieces(
            create_local_frame(
                spark, [(0, 0, 9)], "doc_id long, start long, length long"
            ),
            8,
        )


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 5, 7, 11])
    patterns = [p for p in itertools.product(range(9), repeat=4) if lengths @ p <= 26]
    for prices in rng.uniform(-0.2, 1, (30, 4)):
        best = most_valuable_pattern(lengths, prices, 26)
        assert lengths @ best <= 26
        assert prices @ best == pytest.approx(max(patterns @ prices))


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    # The classic worst case of first-fit decreasing, which needs 11 bins where 9 suffice.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_relaxation(lengths, demand, 100, 0, max_columns=0)[1].sum() > 1000
    assert sum(repeats for _, repeats in plan_patterns(lengths, demand, 100)) == 900


@pytest.mark.parametrize("most", [2, 50, 10**10])
def test_rounded_patterns_meet_demand_exactly(most):
    rng = np.random.default_rng(most)
    lengths = np.sort(rng.choice(np.arange(20, 128), 60, replace=False))
    demand = rng.integers(1, most, 60)
    plan = plan_patterns(lengths, demand, 256)
    assert (sum(pattern * repeats for pattern, repeats in plan) == demand).all()
    assert all(lengths @ pattern <= 256 for pattern, _ in plan)
    assert sum(repeats for _, repeats in plan) <= 1.002 * (lengths @ demand) / 256 + 2
