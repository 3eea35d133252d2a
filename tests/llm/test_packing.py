"""Tests comparing bin packing plans with exhaustive search and packed sequences with the reference tokenizer."""

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeloom.llm.bin_plan import best_fit_decreasing, fix_dominant_sets, plan_bins
from changeloom.llm.bpe import BytePairEncoder, read_vocabulary, get_tokenizer_path
from changeloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from changeloom.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
)

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=11)
DETERMINISTIC_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@cache
def tokenizers():
    path = get_tokenizer_path("byte_bpe_50k.json")
    return Tokenizer.from_file(path), BytePairEncoder(*read_vocabulary(path))


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def optimal_bin_count(sizes) -> int:
    @cache
    def solve(remaining: tuple) -> tuple[int, int]:
        subproblems = [
            (*solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        ]
        candidates = (
            (bins, load + size) if load + size <= CAPACITY else (bins + 1, size)
            for bins, load, size in subproblems
        )
        return min(candidates, default=(0, CAPACITY))

    return solve(tuple(sorted(sizes)))[0]


@DETERMINISTIC_SETTINGS
@given(SIZES)
def test_fixing_dominant_sets_preserves_optimal_bin_count(sizes):
    fixed, remaining = fix_dominant_sets(Counter(sizes), CAPACITY)
    assert fixed.total() + optimal_bin_count(remaining.elements()) == optimal_bin_count(
        sizes
    )
    bins = list(plan_bins(Counter(sizes), CAPACITY).elements())
    assert sorted(size for pattern in bins for size in pattern) == sorted(sizes)
    assert all(sum(pattern) <= CAPACITY for pattern in bins)


@DETERMINISTIC_SETTINGS
@given(SIZES, st.integers(1, 5))
def test_bulk_best_fit_matches_sequential_best_fit(sizes, repetitions):
    loads = []
    for size in sorted(sizes * repetitions, reverse=True):
        load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if load:
            loads.remove(load)
        loads.append(load + size)
    assert sorted(
        map(sum, best_fit_decreasing(Counter(sizes * repetitions), CAPACITY).elements())
    ) == sorted(loads)


def test_singles_pairs_and_triples_are_fixed_in_bulk():
    count = 10**12
    fixed, remaining = fix_dominant_sets(
        {29: count, 20: count, 10: count, 9: 3 * count}, CAPACITY
    )
    assert (fixed, remaining) == ({(29,): count, (20, 10): count, (9, 9, 9): count}, {})


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text() | st.text(" \n\t  \x1fas'é1!")))
@example(["a<|endoftext|> b <|endoftext|>", " " * 129 + "x", "\n" * 66 + "x"])
def test_token_ids_match_tokenizers_library(texts):
    reference_tokenizer, encoder = tokenizers()
    ids, offsets = encoder.encode_texts(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encodes_very_long_whitespace_run():
    reference_tokenizer, encoder = tokenizers()
    text = "\n" * 1_200_000 + "x"
    assert (
        encoder.encode_texts(pa.array([text]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packs_sample_contiguously_with_high_utilization(
    spark, sample_dir, sample_texts
):
    rows = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(sample_texts.items(), 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = Counter()
    for row in rows:
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= 1024 and len(loads) < 1.005 * loads.total() / 1024


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            make_edge_case_documents(spark), capacity=64
        ).withColumnRenamed("start", "rank"),
        64,
    )
    expected = list(expected_pieces(EDGE_CASE_ROWS, 64))
    assert collect_multiset(packed_df, "doc_id", "piece", "rank") == Counter(
        piece[:3] for piece in expected
    )
    actual = Counter(
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    )
    assert actual == Counter(
        (doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in expected
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(split_into_pieces(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_pieces(
            split_into_pieces(make_documents(spark, ["one two three"])), capacity=2
        )
