"""Tests comparing exact top-k search with brute-force pairwise scoring."""

import math
import operator
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from changeloom.llm.top_k import BlockSizes, quantize, segment_statistics, top_k
from tests.llm.corpora import collect_multiset


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("vector", F.lit("stale"))


def brute_force_top_k(rows, k: int) -> Counter:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    result = Counter()
    for query_id, query in dict(vectors).items():
        scores = (
            (sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        top_matches = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        result.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        )
    return result


def test_matches_reference_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = Counter(connection.sql(NEAREST_VECTORS_SQL).fetchall())
    assert expected and collect_multiset(nearest_vectors(spark, sample_dir)) == expected


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(0).integers(-99, 99, (60, 32))
    coarse, medium, fine = (
        segment_statistics(vectors, n) @ segment_statistics(vectors, n).T
        for n in (16, 4, 2)
    )
    assert (
        (coarse + 1e-6 >= medium).all()
        and (medium + 1e-6 >= fine).all()
        and (fine >= vectors @ vectors.T).all()
    )


@pytest.mark.parametrize("blocks", [BlockSizes(), BlockSizes(queries=200, rows=300)])
def test_ties_and_duplicate_vectors_match_brute_force_across_block_sizes(spark, blocks):
    vectors = np.random.default_rng(1).integers(-2, 3, (700, 7)) / 256
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    quantized_df = quantize(make_embeddings(spark, rows))
    assert collect_multiset(
        top_k(quantized_df, quantized_df, 5, blocks=blocks)
    ) == brute_force_top_k(rows, 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, []),
        (2, [0.5]),
        (2, [0.5]),
        (3, [0.0] * 3000),
        (4, [1e15, 1.0]),
        (5, [-1e15, 3.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
    ]
    quantized_df = quantize(make_embeddings(spark, valid_rows + invalid_rows))
    assert collect_multiset(top_k(quantized_df, quantized_df, 10)) == brute_force_top_k(
        valid_rows, 10
    )
    assert (
        top_k(quantized_df, quantized_df.limit(0), 5).collect()
        == top_k(quantized_df.limit(0), quantized_df, 5).collect()
        == []
    )
