"""Executor-side helpers for processing batches of texts as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 * 1024**2

# 2^64 divided by the golden ratio: the standard odd multiplier for 64-bit Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Per-row overhead added to the text size, which bounds the row count in a block of short texts.
_ROW_BYTES = 256


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive blocks of whole texts, about ``block_bytes`` each, treating null as empty.

    Processing in blocks makes task memory depend on the longest text instead of the batch size.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // block_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and invalid UTF-8 as U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte ``offsets`` into an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy()
    return (
        hashes[np.delete(encoded.indices.to_numpy(), empty_indices)],
        offsets - np.searchsorted(empty_indices, offsets),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
