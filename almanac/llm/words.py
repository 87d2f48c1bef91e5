"""Word tokenisation for the classifiers. A word is a lowercased run of Unicode letters and marks in any script."""

import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac.llm.ragged import RaggedArray
from almanac.llm.shingles import code_points

# Each distinct word is processed once per chunk, so these chunks are larger than those for shingles.
WORD_CHUNK_BYTES = 1 << 21
_ASCII_SIZE = 128


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of ``texts`` and each text as indices into it. Null is treated as empty."""
    codepoints = code_points(texts)
    char_map = np.full(
        max(_ASCII_SIZE, codepoints.values.max(initial=0) + 1), ord(" "), "<u4"
    )
    for codepoint in [
        *range(_ASCII_SIZE),
        *pc.unique(codepoints.values[codepoints.values >= _ASCII_SIZE]).to_pylist(),
    ]:
        if unicodedata.category(chr(codepoint))[0] in "LM":
            char_map[codepoint] = ord(chr(codepoint).lower()[0])
    flat_text = str(pc.take(char_map, codepoints.values).to_numpy(), "utf-32-le")
    normalized = pa.array(
        [flat_text[start:end] for start, end in pairwise(codepoints.offsets.tolist())],
        pa.string(),
    )
    token_lists = pc.ascii_split_whitespace(normalized)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    token_ids = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return encoded.dictionary, token_ids.without(
        pc.binary_length(tokens).to_numpy() == 0
    )
