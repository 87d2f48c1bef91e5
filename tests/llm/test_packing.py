import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almanac.llm.jobs import packed_documents, read_documents
from almanac.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from almanac.llm.packing_plan import (
    iter_integer_partitions,
    non_negative_least_squares,
    plan_slots,
)
from almanac.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    broadcast_tokenizer,
    token_count,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_text_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "1",
    ".",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "é",
    "😀",
    "\0",
    "<|endoftext|>",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request, spark):
    path = get_tokenizer_path(request.param)
    return Encoder(broadcast_tokenizer(spark, path)), Tokenizer.from_file(path)


def get_packed_lengths(placements):
    """Return each sequence's length from (sequence, offset, length) placements, asserting they are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def get_planned_lengths(histogram):
    placements, ranks = [], defaultdict(list)
    for slot in plan_slots(np.array(histogram), depth=3):
        ranks[slot.length] += range(slot.first_rank, slot.end_rank)
        for sequence_index, copy_index in (
            divmod(i, slot.copies) for i in range(slot.end_rank - slot.first_rank)
        ):
            placements.append(
                (
                    slot.first_sequence + sequence_index,
                    slot.offset + copy_index * slot.length,
                    slot.length,
                )
            )
    assert [sorted(ranks[length]) for length in range(len(histogram))] == [
        list(range(n)) for n in histogram
    ]
    return get_packed_lengths(placements)


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text("< >") | st.text()).map(
            "".join
        ),
        max_size=5,
    )
)
def test_segmented_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids[i].tolist()
        for _, ids in encoder.encode(pa.array(texts, pa.string()))
        for i in range(len(ids))
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encodes_long_whitespace_run(encoders):
    (encoder, tokenizer), text = encoders, " " * 1_100_000
    [(_, ids)] = encoder.encode(pa.array([text]))
    assert ids[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_integer_partitions_sum_to_window_size():
    assert list(iter_integer_partitions(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("shape", [(8, 30), (30, 8)])
def test_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[solution > 0]).max() < 1e-8
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    assert get_planned_lengths([0, 0, 0, 200, 100, 0, 0, 0, 0, 0, 0]) == [10] * 100


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=24))
def test_plan_assigns_each_chunk_one_slot_without_overflow(counts):
    assert max(get_planned_lengths([0, *counts]), default=0) <= len(counts)


@pytest.mark.parametrize("median", [3, 100, 700])
def test_large_histogram_packs_with_low_padding(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, 100_000).astype(int)
        % 2048
        + 1
    )
    packed_lengths = get_planned_lengths(np.bincount(lengths, minlength=2049))
    assert max(packed_lengths) <= 2048 and sum(packed_lengths) > 0.99 * 2048 * len(
        packed_lengths
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(as_if_huge, ids_of):
    rows = [
        (0, None),
        (1, ""),
        (2, " a" * 31),
        (3, " a" * 32),
        (4, make_random_text(4, 30_000)),
        (None, "x"),
        *[(5, "twice")] * 2,
    ]
    chunks_df = tokenize_and_split(
        with_clashing_columns(make_df(as_if_huge, rows, TEXT_SCHEMA)),
        window=32,
        end_id=1,
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), window=32)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window=32, pad_id=70_000).collect()
    }
    unpacked_tokens = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        unpacked_tokens[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert unpacked_tokens == {
        doc_id: [*ids_of(text), 1] * rows.count((doc_id, text)) for doc_id, text in rows
    }
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [70_000] * (
            32 - num_tokens
        )
    assert_conflicting_columns_preserved(packed_df)


def test_manifest_matches_tokenizer_with_low_padding(spark, sample, ids_of):
    tokens = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in read_documents(spark, sample).collect()
    }
    chunks = packed_documents(spark, sample).collect()
    for chunk in chunks:
        ids = np.array(tokens[chunk.doc_id], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[chunk.start :][: chunk.length]),
        )
    assert get_packed_lengths(chunk[:3] for chunk in chunks) == [
        len(tokens[doc_id]) for doc_id in sorted(tokens)
    ]
    packed_lengths = get_packed_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert max(packed_lengths) <= 2048 and sum(packed_lengths) > 0.98 * 2048 * len(
        packed_lengths
    )


def test_token_count_matches_tokenizer(spark, ids_of):
    texts = [None, "", make_random_text(0, 50)]
    assert_rows_equal(
        make_text_df(spark, texts).select(token_count(spark)),
        [(len(ids_of(text)),) for text in texts],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        pack_pieces(
            tokenize_and_split(make_text_df(spark, []), window=8, end_id=1), window=8
        ),
        [],
    )


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(make_df(spark, [(1, 0, length)], CHUNK_SCHEMA), window=8)
