"""Batch tokenization with a cache that avoids re-encoding repeated words."""

import os
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import flatten_bytes, split_bytes

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * 1024**2
_ENTRY_BYTES = 130

_BEFORE, _BETWEEN = 1, 2
_ASCII_LETTERS = list(string.ascii_letters.encode())
# Visible ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
_NEVER_SPACE = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Up to the end of the Cyrillic block, all Unicode versions in use classify letters identically.
_MAX_SAFE_CHAR = chr(0x4FF)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, several times faster.

    Byte-level BPE never merges across word boundaries, so a text can be split there and its
    segments looked up in a bounded cache. For other tokenizers, texts are encoded unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._cuts = _build_safe_split_table(self._tokenizer)
        self._is_byte_level = bool(self._cuts.any())
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_mask[:-2] = split_types == _BEFORE
        split_mask[1:-1] |= split_types == _BETWEEN
        # Discard splits derived from byte pairs that span two texts.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)

        self._make_room()
        segments = split_bytes(data, split_offsets).dictionary_encode()
        get_cached = self._cache.get
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [get_cached(segment) or self._add(segment) for segment in unique_segments],
            pa.large_binary(),
        )

        ids, segment_offsets = flatten_bytes(packed_ids.take(segments.indices))
        offsets = (
            segment_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), offsets

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent words tend to be cached first."""
        if self._cached_bytes > _CACHE_BYTES:
            while self._cached_bytes > _CACHE_BYTES // 2:
                segment, packed_ids = self._cache.popitem()
                self._cached_bytes -= len(segment) + len(packed_ids) + _ENTRY_BYTES

    def _add(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        is_word = text.removeprefix(" ").isalpha() and (
            text.isascii() or max(text) <= _MAX_SAFE_CHAR
        )
        if is_word and self._is_byte_level:
            # Skip pre-tokenization: it is the slowest step, and a single word does not need it.
            ids = [
                token.id
                for token in self._merge(
                    segment.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = self._cache[segment] = struct.pack(f"<{len(ids)}I", *ids)
        self._cached_bytes += len(segment) + len(packed_ids) + _ENTRY_BYTES
        return packed_ids


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Map each byte pair to whether a split before or between its bytes preserves token ids."""
    split_table = np.zeros((256, 256), np.uint8)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content[0] in string.punctuation and not token.rstrip
            for token in added_tokens
        )
    ):
        split_table[np.ix_(list(b" \n"), _NEVER_SPACE)] = _BEFORE
        split_table[np.ix_(_ASCII_LETTERS, list(string.punctuation.encode()))] = (
            _BETWEEN
        )
        for token_bytes in (list(token.content.encode()) for token in added_tokens):
            split_table[:, token_bytes[0]] = split_table[
                token_bytes[:-1], token_bytes[1:]
            ] = 0
    return split_table
