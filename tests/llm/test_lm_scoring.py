"""Tests for language model scoring, covering the attention network, windowing and the unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.llm.attention import (
    PADDING,
    AttentionNetwork,
    AttentionShape,
    split_into_windows,
    init_weights,
)
from changeloom.llm.lm_scoring import ScoringOptions, Subwords, score_documents
from changeloom.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.gradients import assert_gradients_match

SHAPE = AttentionShape(width=4, window=6, stride=4, classes=3, symbols=10)
BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def network():
    weights = {
        name: 3 * value.astype(float)
        for name, value in init_weights(SHAPE, np.ones(3) / 3).items()
    }
    return AttentionNetwork(SHAPE, weights, np.arange(10) % 3)


def assert_baseline(scored_rows, input_rows, is_training_doc) -> None:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in input_rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )

    actual = sorted(
        (tuple(row[name] for name in BASELINE_COLUMNS) for row in scored_rows), key=repr
    )
    expected = sorted((build_expected_row(*doc) for doc in tokenized_docs), key=repr)
    assert actual == [
        (*exact_fields, pytest.approx(score, rel=1e-9))
        for *exact_fields, score in expected
    ]


def test_windows_overlap_within_document_and_target_each_token_once():
    symbols = np.arange(1, 16)
    offsets = np.array([0, 1, 5, 15])
    windows, window_offsets = split_into_windows(symbols, offsets, SHAPE)
    targets = windows[:, -SHAPE.stride :]
    assert targets[
        targets != PADDING
    ].tolist() == symbols.tolist() and window_offsets.tolist() == [0, 1, 2, 5]
    assert windows[2:4].tolist() == [[0, 0, 0, 6, 7, 8, 9], [7, 8, 9, 10, 11, 12, 13]]


def test_attention_is_causal(network):
    original, suffix_changed, prefix_changed = network.log_probabilities(
        np.array([[1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 4, 5, 8, 9], [9, 2, 3, 4, 5, 6, 7]])
    )
    assert (
        suffix_changed[:2] == pytest.approx(original[:2], rel=1e-12)
        and (prefix_changed != original).any()
    )


def test_gradients_match_finite_differences(network):
    windows, _ = split_into_windows(
        np.random.default_rng(0).integers(1, 10, 30), np.array([0, 9, 30]), SHAPE
    )
    gradients = network.gradients(windows)
    assert_gradients_match(
        lambda: -network.log_probabilities(windows).sum() / 30,
        network.weights,
        gradients,
    )


def test_next_subword_probabilities_sum_to_one():
    subwords = Subwords.from_counts(np.arange(40.0), np.arange(40), SHAPE)
    windows = np.array([[4, 5, 6, 7, 8, 9, symbol] for symbol in subwords.symbol])
    shape = replace(SHAPE, symbols=41)
    weights = {
        name: 3 * value.astype(float)
        for name, value in init_weights(shape, np.ones(3) / 3).items()
    }
    log_probs = subwords.network(shape, weights).log_probabilities(windows)[:, -1]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_subword_symbols_are_unique_in_large_vocabulary():
    subwords = Subwords.from_counts(
        10_000 // np.arange(1.0, 50_001), np.arange(50_000), AttentionShape()
    )
    assert len(set(subwords.symbol.tolist()) - {PADDING}) == 50_000


def test_gradients_match_finite_differences_with_large_attention_logits(network):
    network.weights["query"] *= 60
    windows, _ = split_into_windows(
        np.random.default_rng(0).integers(1, 10, 30), np.array([0, 9, 30]), SHAPE
    )
    gradients = network.gradients(windows)
    assert_gradients_match(
        lambda: -network.log_probabilities(windows).sum() / 30,
        network.weights,
        gradients,
    )


def test_context_distinguishes_equally_frequent_subwords_in_same_class(spark):
    natural_text = "red cat blue car "
    swapped_text = "red car blue cat "
    docs = make_documents(
        spark, [natural_text * 500] * 100 + [natural_text * 10, swapped_text * 10]
    )
    scored_df = score_documents(
        docs, F.col("doc_id") < 100, ScoringOptions(AttentionShape(classes=1))
    )
    natural_row, swapped_row = (
        scored_df.where("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert natural_row.base_score == pytest.approx(swapped_row.base_score)
    assert swapped_row.score < natural_row.base_score < 3 * natural_row.score


def test_baseline_matches_unigram_reference_on_sample(spark, sample_dir, sample_texts):
    rows = language_model_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert_baseline(
        rows, sample_texts.items(), lambda doc_id: doc_id not in held_out_ids
    )


def test_learns_word_order_across_shards_regardless_of_partitioning_and_held_out_rows(
    spark,
):
    phrase = "red fox jumps over lazy dog and runs far away "
    texts = [phrase * (150 + n) for n in range(150)] + [
        phrase * 5,
        " ".join(reversed(phrase.split() * 5)),
    ]

    def collect_scores(docs, **options):
        scored_df = score_documents(
            docs, F.col("doc_id") < 150, ScoringOptions(shard_words=150_000, **options)
        )
        return (
            scored_df.where("doc_id IN (150, 151)")
            .orderBy("doc_id")
            .select("base_score", "score")
            .collect()
        )

    natural_row, reversed_row = collect_scores(make_documents(spark, texts))
    assert natural_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < natural_row.base_score < 2 * natural_row.score
    rescored_rows = collect_scores(
        make_documents(spark, [*texts, generate_text(0, 500)]).repartition(3),
        broadcast_words=0,
    )
    assert list(map(tuple, rescored_rows)) == [
        pytest.approx(tuple(row), rel=1e-5) for row in (natural_row, reversed_row)
    ]


@pytest.mark.parametrize("trained", [{1, 5, 6}, set()])
def test_handles_edge_case_rows_with_rare_word_join(spark, trained):
    rows = score_documents(
        make_edge_case_documents(spark),
        F.col("doc_id").isin(trained),
        ScoringOptions(broadcast_words=80),
    )
    rows = rows.collect()
    assert_baseline(rows, EDGE_CASE_ROWS, trained.__contains__)
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in rows
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents(spark, []), F.lit(True)).collect() == []
