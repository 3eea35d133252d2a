"""Tests for the quality rule ensemble, covering fitting, compilation to Spark expressions and accuracy."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeloom.llm.quality import (
    filter_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from changeloom.llm.queries import quality_scores
from changeloom.llm.rule_fit import evaluate_rule, fit_rules, lasso_logistic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_probabilities(ensemble, features):
    logits = ensemble.intercept + sum(
        weight * evaluate_rule(rule, features)
        for rule, weight in ensemble.weights.items()
    )
    return 1 / (1 + np.exp(-logits))


@pytest.fixture(scope="module")
def labelled(spark):
    # Deliberately corrupt every third text to create low-quality examples.
    texts = [
        (
            generate_text(n, 30 + n)
            if n % 3
            else generate_text(n, 30 + n).replace(" ", "$$$ ")
        )
        for n in range(90)
    ]
    return make_documents(spark, texts), make_labels(
        spark, [(n, int(n % 3 > 0)) for n in range(60)]
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_learns_conjunction_with_few_rules():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) & (features[:, 2] <= 0.6)).astype(float)
    ensemble = fit_rules(features[:2000], labels[:2000], trees=40, depth=3, penalty=1.0)
    assert (
        np.mean(
            (reference_probabilities(ensemble, features[2000:]) > 0.5) == labels[2000:]
        )
        > 0.99
    )
    assert len(ensemble.weights) < 20


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design_matrix = rng.random((500, 12)) < 0.4
    labels = (
        rng.random(500)
        < 1 / (1 + np.exp(-(2 * design_matrix[:, 0] - 3 * design_matrix[:, 1])))
    ).astype(float)
    intercept, weights = lasso_logistic(
        [np.flatnonzero(column) for column in design_matrix.T], labels, 0.0, penalty=8.0
    )
    gradients = design_matrix.T @ (
        labels - 1 / (1 + np.exp(-intercept - design_matrix @ weights))
    )
    assert 2 <= np.count_nonzero(weights) < 6
    assert gradients[weights != 0] == pytest.approx(
        8 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert np.abs(gradients).max() < 8.05


def test_compiled_rules_match_fitted_rules_and_compute_statistics_once(
    labelled, capsys
):
    docs, labels = labelled
    model = fit_quality_model(docs, labels)
    rows = (
        score_quality(docs, model)
        .withColumn("statistics", text_statistics(F.col("text")))
        .collect()
    )
    expected = reference_probabilities(
        model.ensemble, np.array([row.statistics for row in rows])
    )
    assert [row.score for row in rows] == pytest.approx(expected)
    assert len(model.describe()) == len(model.ensemble.weights)

    filtered_df = filter_quality(docs, model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(90) if n % 3
    ]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count(r"\p{Lu}") == 1 and "Python" not in plan and "Exchange" not in plan
    )


def test_bounded_training_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    model = fit_quality_model(docs, labels, max_rows=30)
    assert model == fit_quality_model(
        docs.repartition(3), labels.repartition(2), max_rows=30
    )
    assert model != fit_quality_model(docs, labels)


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 1),
        ([(1, 1), (2, 1), (None, 0), (3, None), (77, 0)], 1),
        ([(6, 0), (6, 1)], 0),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels, predicted):
    docs = make_edge_case_documents(spark).withColumn("score", F.lit("stale"))
    model = fit_quality_model(docs, make_labels(spark, labels))
    assert collect_multiset(score_quality(docs, model), "predicted", "key") == {
        (predicted, "key"): len(EDGE_CASE_ROWS)
    }
    assert collect_multiset(filter_quality(docs, model)) == (
        collect_multiset(docs) if predicted else {}
    )


def test_scores_edge_case_rows_and_handles_empty_input(spark, labelled):
    docs = make_edge_case_documents(spark)
    assert all(
        0 < row.score < 1
        for row in score_quality(docs, fit_quality_model(*labelled)).collect()
    )
    assert (
        score_quality(
            docs.limit(0), fit_quality_model(docs.limit(0), labelled[1])
        ).collect()
        == []
    )
