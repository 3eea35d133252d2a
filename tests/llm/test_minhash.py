"""Tests comparing one-permutation MinHash estimates with exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.llm.minhash import MinHashConfig, as_hex, with_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def jaccard(*texts: str) -> float:
    left, right = (
        {
            tuple(text.split()[start : start + 5])
            for start in range(max(text.count(" ") - 3, 1))
        }
        for text in texts
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, config: MinHashConfig, pairs) -> np.ndarray:
    docs = make_documents(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    similarity = config.likeness(
        config.fingerprint(F.col("text")), config.fingerprint(F.col("other"))
    )
    return np.array([row[0] for row in docs.select(similarity).collect()])


@pytest.mark.parametrize(
    ("bits", "words"), [(8, 12), (8, 60), (8, 600), (1, 12), (2, 200), (16, 30)]
)
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits, words):
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * 3 // 4)} {generate_text(1000 + n, words // 4)}",
        )
        for n in range(150)
    ]
    errors = estimate_similarities(spark, MinHashConfig(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < (0.1 if bits < 8 else 0.06)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHashConfig(bits=2), [(f"a{n}", f"b{n}") for n in range(100)]
        ).max()
        < 0.25
    )


def test_fingerprint_normalizes_case_and_whitespace_and_covers_full_text(spark):
    long_text = generate_text(0, 8000)
    normalized_similarity, prefix_similarity = estimate_similarities(
        spark,
        MinHashConfig(),
        [("Él  b\nC ", "él B c"), (long_text, f"{long_text} {generate_text(1, 8000)}")],
    )
    assert normalized_similarity == 1 and prefix_similarity == pytest.approx(
        0.5, abs=0.12
    )


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark, capsys):
    docs = with_fingerprints(
        make_edge_case_documents(spark)
        .withColumnRenamed("key", "fingerprint")
        .coalesce(1)
    )
    rows = docs.select("text", as_hex(F.col("fingerprint"))).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(fingerprint) for _, fingerprint in rows
    } == {256}
    texts = {(text or "").strip() for text, _ in rows}
    assert (
        len({((text or "").strip(), fingerprint) for text, fingerprint in rows})
        == len({row[1] for row in rows})
        == len(texts)
    )
    assert (
        docs.select(
            MinHashConfig().likeness(
                F.col("fingerprint"), F.lit(None).cast("array<long>")
            )
        ).first()[0]
        is None
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []
    docs.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
