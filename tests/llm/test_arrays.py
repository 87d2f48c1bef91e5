"""The array code that runs inside tasks."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm.batches import as_strings, split_batches, rebatch_by_key
from almanac.llm.ragged import RaggedArray
from almanac.llm.shingles import character_shingles, word_shingle_sets
from almanac.llm.words import tokenize_words
from tests.llm.corpus import make_ngrams, word_shingles

ROWS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)
ODD_TEXTS = st.lists(
    st.none() | st.text("abAÉé😀\0 \t\n\v\f\r\x1c\xa0", max_size=24), max_size=5
)


def listed(rows):
    return [rows[row].tolist() for row in range(len(rows))]


def compute_intersection_sizes(sets):
    return [[len(set(one) & set(other)) for other in sets] for one in sets]


@settings(deadline=None)
@given(ROWS)
def test_ragged_rows_behave_like_lists(rows):
    ragged = RaggedArray.of_sizes(
        np.array(sum(rows, []), np.int64),
        np.array([len(row) for row in rows], np.int64),
    )
    assert listed(ragged.as_sets()) == [sorted(set(row)) for row in rows]
    assert listed(ragged.heads(2)) == [row[:2] for row in rows]
    assert listed(ragged.take(np.arange(len(rows))[::-1])) == rows[::-1]
    assert listed(ragged.without(ragged.values == 0)) == [
        [value for value in row if value] for row in rows
    ]


@settings(deadline=None)
@given(ODD_TEXTS, st.integers(1, 4))
def test_hashed_shingles_overlap_like_the_real_ones(texts, width):
    array = pa.array(texts, pa.string())
    assert compute_intersection_sizes(
        listed(word_shingle_sets(array, width))
    ) == compute_intersection_sizes([word_shingles(text, width) for text in texts])
    assert compute_intersection_sizes(
        listed(character_shingles(array, width))
    ) == compute_intersection_sizes([make_ngrams(text, width) for text in texts])


def test_words_are_lower_case_letters_of_any_script():
    vocabulary, words = tokenize_words(
        pa.array(["Élan, ΓΑΤΑ 42x!", None, "...", "हिंदी élan"])
    )
    spelled = [vocabulary.take(words[row]).to_pylist() for row in range(len(words))]
    assert spelled == [["élan", "γατα", "x"], [], [], ["हिंदी", "élan"]]


def test_invalid_utf8_is_replaced():
    assert as_strings(pa.array([b"a\xffb", None]).view(pa.string())) == ["a\ufffdb", ""]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 200))
def test_recut_batches_keep_all_rows_and_part_no_group(keys, limit):
    batch = pa.record_batch(
        {"key": pa.array(sorted(keys), pa.int64()), "text": pa.repeat("abc", len(keys))}
    )
    parts = [
        part["key"].to_pylist()
        for part in rebatch_by_key(split_batches([batch], limit), "key")
    ]
    assert sum(parts, []) == sorted(keys)
    assert [key for part in parts for key, _ in groupby(part)] == sorted(set(keys))
