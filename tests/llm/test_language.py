"""Tests for language identification, covering GRU gradients and held-out accuracy."""

import numpy as np
import pytest

from changeloom.llm import gru
from changeloom.llm.language import fit_language_model, identify_language
from changeloom.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.gradients import assert_gradients_match

GREEK_TRANSLATION = str.maketrans("aeioubdgklmnprst", "αειουβδγκλμνπρστ")


@pytest.fixture(scope="module")
def two_scripts(spark):
    texts = [
        (
            generate_text(n, 40).translate(GREEK_TRANSLATION)
            if n % 4 == 0
            else generate_text(n, 40)
        )
        for n in range(40)
    ]
    return make_documents(
        spark, texts, lang=["el" if n % 4 == 0 else "la" for n in range(40)]
    )


@pytest.fixture(scope="module")
def model(two_scripts):
    return fit_language_model(two_scripts, max_rows=16, steps=40)


def test_backpropagation_through_time_matches_finite_differences():
    weights = {
        name: value.astype(float)
        for name, value in gru.init_weights(units=3, labels=3).items()
    }
    windows, labels = gru.split_into_windows(
        np.frombuffer(generate_text(0, 50).encode(), np.uint8),
        np.array([0, 70, 75, 150]),
    )

    def loss():
        label_probs = gru.predict_position_probabilities(weights, windows)[
            :, labels, np.arange(len(windows))
        ]
        return -np.log(label_probs[windows.T != gru.PADDING]).mean()

    assert_gradients_match(loss, weights, gru.gradients(weights, windows, labels))


def test_prediction_uses_bidirectional_context():
    windows, _ = gru.split_into_windows(
        np.frombuffer(b"abcxbcabx", np.uint8), np.array([0, 3, 6, 9])
    )
    assert (
        len(
            set(
                gru.predict_position_probabilities(gru.init_weights(4, 2), windows)[
                    1, 0
                ]
            )
        )
        == 3
    )


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_documents):
    rows = predicted_languages(spark, sample_dir).collect()
    assert len(rows) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_documents[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_predictions_are_pooled_over_full_text(spark, model):
    (row,) = identify_language(
        make_documents(
            spark,
            [
                generate_text(1, 3000)
                + generate_text(2, 5000).translate(GREEK_TRANSLATION)
            ],
        ),
        model,
    ).collect()
    assert row.lang_pred == "el" and row.byte_share == pytest.approx(0.75, abs=0.03)


def test_model_is_independent_of_partitioning(two_scripts, model):
    repartitioned_model = fit_language_model(
        two_scripts.repartition(3), max_rows=16, steps=40
    )
    assert all(
        np.array_equal(repartitioned_model.weights[name], value)
        for name, value in model.weights.items()
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = identify_language(docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    has_no_letters = [
        not any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS
    ]
    assert (
        [row.lang_pred == "und" for row in rows]
        == [row.score == 0 for row in rows]
        == has_no_letters
    )
    assert collect_multiset(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == {("und",): len(EDGE_CASE_ROWS)}
    assert (
        identify_language(docs.limit(0), fit_language_model(docs.limit(0))).collect()
        == []
    )
