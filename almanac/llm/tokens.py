"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Plain byte-level BPE uses a fast path that produces the same ids. It never merges a word with the following
space, so texts are split at those spaces and each distinct segment is encoded once, using ``tiktoken`` with the
tokenizer file's vocabulary.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almanac.llm.batches import (
    BATCH_BYTES,
    as_strings,
    configure_arrow_batch_size,
    text_bytes,
    iter_text_chunks,
)
from almanac.llm.ragged import RaggedArray

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text that share one dictionary of distinct segments: the target batch size plus headroom.
_TOKENIZE_CHUNK_BYTES = BATCH_BYTES * 5 // 4
# The ByteLevel pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Terminates each segment when many are encoded in one call. No segment can contain it, as the space forces a split.
_SEPARATOR = "< >"
# tiktoken's regex engine overflows on runs of a million characters, so such batches fall back to ``tokenizers``.
_MAX_SEGMENT_BYTES = 250_000


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
        )
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = path.read_text(encoding="utf-8")
    configure_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(
        (definition, _to_tiktoken_args(json.loads(definition)))
    )


def _to_tiktoken_args(definition: dict) -> dict | None:
    """Return arguments for an equivalent ``tiktoken.Encoding``, or None if this is not plain byte-level BPE."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        definition["normalizer"]
        or not expected_pre_tokenizer.items()
        <= (definition["pre_tokenizer"] or {}).items()
        or model["type"] != "BPE"
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(set(merged_tokens), key=model["vocab"].get):
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(code_point): b for code_point, b in enumerate(unprintable, 256)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    special_tokens[_SEPARATOR] = max([*ranks.values(), *special_tokens.values()]) + 1
    return {
        "pat_str": _BYTE_LEVEL_SPLIT,
        "mergeable_ranks": ranks,
        "special_tokens": special_tokens,
    }


class Encoder:
    """Tokenizes texts within a Spark task. Adds no special tokens and treats null as empty."""

    def __init__(self, tokenizer_broadcast: Broadcast):
        self._definition, tiktoken_args = tokenizer_broadcast.value
        self._ranks = tiktoken_args and tiktoken.Encoding("byte-level", **tiktoken_args)
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield ``(slice, token ids)`` for consecutive slices of ``texts``."""
        for outer_chunk in iter_text_chunks(texts, _TOKENIZE_CHUNK_BYTES):
            for chunk, ids in self._encode_stretch(texts[outer_chunk]):
                yield slice(
                    outer_chunk.start + chunk.start, outer_chunk.start + chunk.stop
                ), ids

    def _encode_stretch(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        chunks = list(iter_text_chunks(texts))
        if self._ranks:
            segments, offsets = zip(
                *(_split_into_segments(texts[chunk]) for chunk in chunks)
            )
            dict_arrays = pa.chunked_array(segments).dictionary_encode().chunks
            if (
                pc.max(
                    pc.binary_length(distinct_segments := dict_arrays[-1].dictionary)
                ).as_py()
                <= _MAX_SEGMENT_BYTES
            ):
                ids = self._distinct_segments(distinct_segments)
                return zip(
                    chunks,
                    (
                        ids.take(array.indices.to_numpy()).joined(text_offsets)
                        for array, text_offsets in zip(dict_arrays, offsets)
                    ),
                )
        return ((chunk, self._whole_texts(texts[chunk])) for chunk in chunks)

    def _whole_texts(self, texts: pa.Array) -> RaggedArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_strings(texts)
        ]
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(ids), "<u4"), list(map(len, ids))
        )

    def _distinct_segments(self, segments: pa.Array) -> RaggedArray:
        delimited = pc.binary_join_element_wise(segments, "", _SEPARATOR)
        chunk_texts = (
            str(text_bytes(delimited[chunk]).values, "utf-8", "replace")
            for chunk in iter_text_chunks(delimited)
        )
        ids = np.concatenate(
            [
                self._ranks.encode_to_numpy(text, allowed_special="all")
                for text in chunk_texts
            ]
        )
        is_separator = ids == self._ranks.max_token_value
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).without(
            is_separator
        )


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into one or more segments; return the flattened segments and the texts' offsets into them."""
    raw_bytes = text_bytes(texts)
    # A space after a visible ASCII character always starts a new token, regardless of what follows.
    previous_bytes = raw_bytes.values[:-1]
    split_points = 1 + np.flatnonzero(
        (raw_bytes.values[1:] == 0x20)
        & (previous_bytes > 0x20)
        & (previous_bytes < 0x7F)
    )
    insert_indices = split_points.searchsorted(raw_bytes.offsets)
    segment_offsets = np.insert(split_points, insert_indices, raw_bytes.offsets).astype(
        np.int32
    )
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1,
        pa.py_buffer(segment_offsets),
        pa.py_buffer(raw_bytes.values),
    )
    return segments, insert_indices + np.arange(len(raw_bytes.offsets))


def token_count(
    spark: SparkSession, text_column: str = "text", *, tokenizer_file: str | None = None
) -> Column:
    """Return a column with the untruncated token count of each text, or 0 for null."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_broadcast)
        for texts in batches:
            counts = np.empty(len(texts), np.int64)
            for chunk, ids in encoder.encode(texts):
                counts[chunk] = ids.sizes
            yield pa.array(counts)

    return count_tokens(text_column)
