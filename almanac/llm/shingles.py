"""Compute 64-bit hashes of text shingles (word or character n-grams)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac.llm.batches import as_strings, text_bytes
from almanac.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges, mix64

# Spark regex for a word character: anything except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Base of the polynomial hash over a shingle's items: 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15


def string_hashes(strings: pa.Array) -> np.ndarray:
    raw_bytes = text_bytes(strings)
    return _span_hashes(raw_bytes.values, raw_bytes.offsets[:-1], raw_bytes.offsets[1:])


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte blocks, each mixed with its distance from the end of the span."""
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    block_starts = np.repeat(starts, block_counts) + (
        concat_ranges(0, block_counts) << 3
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    blocks = uint64_view[block_starts] << (8 - np.minimum(remaining_bytes, 8) << 3)
    return np.diff(
        np.pad(np.cumsum(mix64(blocks + remaining_bytes * _BASE)), (1, 0))[
            sizes_to_offsets(block_counts)
        ]
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text. Null is treated as empty."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(as_strings(texts))
    points = np.frombuffer(
        str(text_bytes(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray.of_sizes(points, pc.utf8_length(texts).fill_null(0).to_numpy())


def hash_shingles(items: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` items per row. Shorter rows yield one shingle, and empty rows none."""
    sizes = items.sizes
    pad_sizes = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    # Add one to each item to reserve zero for padding short rows.
    padded = items.values + np.uint64(1)
    if pad_sizes.any():
        padded = np.insert(padded, np.repeat(items.offsets[1:], pad_sizes), 0)
    hashes = padded.copy()
    for step in range(1, width):
        hashes *= _BASE
        hashes[:-step] += padded[step:]
    shingle_counts = np.where(sizes > 0, sizes + pad_sizes - width + 1, 0)
    cross_row_counts = sizes + pad_sizes - shingle_counts
    is_within_row = np.tile([True, False], len(items)).repeat(
        np.column_stack([shingle_counts, cross_row_counts]).ravel()
    )
    return RaggedArray.of_sizes(mix64(hashes[is_within_row]), shingle_counts)


def character_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's code point shingle hashes, preserving order and duplicates."""
    return hash_shingles(code_points(texts), width)


def word_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct word shingle hashes. Lowercases A-Z and splits on ASCII whitespace."""
    raw_bytes = text_bytes(pc.binary_join_element_wise(pc.ascii_lower(texts), "", " "))
    is_space = (raw_bytes.values == 0x20) | (raw_bytes.values - 0x09 <= 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    return hash_shingles(
        RaggedArray(
            _span_hashes(raw_bytes.values, starts, ends),
            starts.searchsorted(raw_bytes.offsets),
        ),
        width,
    ).as_sets()
