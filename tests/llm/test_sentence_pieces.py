"""Tests for n-best segmentation against a full-text dynamic programming reference, and for round-trip decoding."""

from collections import Counter, defaultdict

import pytest
import sentencepiece

from changeloom.llm.bpe import get_tokenizer_path
from changeloom.llm.queries import best_segmentations
from changeloom.llm.sentence_pieces import decode_pieces, encode_n_best
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def best_scores(
    text: str, piece_scores: dict, byte_score: float, n: int
) -> list[float]:
    text, table = f" {text}", [[0.0]]
    for end in range(1, len(text) + 1):
        starts = range(max(end - 16, 0), end)
        edges = [
            (start, piece_scores[text[start:end]])
            for start in starts
            if text[start:end] in piece_scores
        ]
        if text[end - 1] not in piece_scores:
            edges.append((end - 1, byte_score * len(text[end - 1].encode())))
        table.append(
            sorted(
                (
                    prefix_score + score
                    for start, score in edges
                    for prefix_score in table[start]
                ),
                reverse=True,
            )[:n]
        )
    return table[-1]


@pytest.mark.parametrize("n", [1, 3, 12])
def test_scores_match_brute_force_and_segmentations_are_distinct(
    spark, library, sample_texts, n
):
    texts = [
        "a",
        " ",
        "the the the the",
        "  two  spaces   ",
        "né 😀 𓀀\n\tend",
        generate_text(0, 200),
    ]
    texts += list(sample_texts.values())[:15]
    piece_scores = {
        library.id_to_piece(piece_id).replace("▁", " "): library.get_score(piece_id)
        for piece_id in range(259, 32000)
    }
    byte_score = min(piece_scores.values()) - 10
    rows_by_doc = defaultdict(list)
    for row in encode_n_best(make_documents(spark, texts), n).orderBy("rank").collect():
        rows_by_doc[row.doc_id].append(row)
        assert library.decode(row.ids) == texts[row.doc_id]
        assert row.score == sum(
            byte_score if library.is_byte(piece_id) else library.get_score(piece_id)
            for piece_id in row.ids
        )
    for doc_id, text in enumerate(texts):
        expected = best_scores(text, piece_scores, byte_score, n)
        assert [(row.rank, row.score) for row in rows_by_doc[doc_id]] == list(
            enumerate(expected, 1)
        )
        assert len({tuple(row.ids) for row in rows_by_doc[doc_id]}) == len(expected)


def test_all_segmentations_round_trip_on_sample(spark, sample_dir, sample_texts):
    rows = decode_pieces(best_segmentations(spark, sample_dir)).drop("ids").collect()
    assert {row.doc_id for row in rows} == set(sample_texts)
    assert all(row.round_trip and row.text == sample_texts[row.doc_id] for row in rows)


def test_decodes_sentencepiece_ids_and_tolerates_invalid_ids(spark, library):
    # The last list is deliberately malformed: a truncated UTF-8 sequence, then null and out-of-range IDs.
    id_lists = [
        [1, *library.encode(" héllo\n😀"), 2],
        [],
        None,
        [library.piece_to_id("<0xC3>"), None, -5, 32000, 10**6],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            [(ids, "stale") for ids in id_lists], "ids array<int>, text string"
        )
    )
    assert [row.text for row in decoded_df.collect()] == [" héllo\n😀", "", None, "�"]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    encoded_df = encode_n_best(docs, verify=True)
    assert encoded_df.where("NOT round_trip").isEmpty()
    decoded_rows = collect_multiset(
        decode_pieces(encoded_df.where("rank = 1")), "doc_id", "text"
    )
    assert decoded_rows == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert encode_n_best(docs.where("doc_id = 1")).collect() == [(1, 1, 0.0, [])]
    assert encode_n_best(docs.limit(0)).collect() == []
