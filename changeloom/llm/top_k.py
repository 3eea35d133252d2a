"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of n components, with means m, m' and standard deviations s, s'. Their squared distance
is at least the sum of n * ((m - m') ** 2 + (s - s') ** 2) (Hwang, Han and Ahn, 2012). The statistics preserve the
vectors' norms, so equivalently the sum of n * (m * m' + s * s') is an upper bound on the inner product. Finer
segments give a tighter bound, and only the pairs that pass every level are scored exactly.

Queries and rows are cogrouped in blocks of bounded size, so neither side is broadcast and either may be large.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.batches import enumerate_rows, to_ragged

_TILE_ROWS = 256
_PAIR_COMPONENTS = 2**18
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

# Bounds are widened by this fraction of the product of the norms, which far exceeds floating-point error.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of queries and rows that a task processes at a time."""

    queries: int = 2048
    rows: int = 16384


def quantize(
    vectors: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id, vector`` with each component x quantized to the long ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    components = F.col(column).cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (16, 4, 2),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` inner products, breaking ties by smaller id.

    Both inputs must be in the format returned by :func:`quantize`. A query never matches a row with its own id, and
    gets fewer than ``k`` results if there are too few candidates. Shorter vectors are zero-padded. Duplicate rows are
    separate candidates, while queries are deduplicated by id, keeping the minimum vector. Scores saturate at 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_query_blocks = max(1, ceil(queries.count() / blocks.queries))
    num_row_blocks = max(1, ceil(rows.count() / blocks.rows))

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block, row_block.sort_by("vec_id"), k, segment_lengths
        )

    def group_by_block(df: DataFrame, query_block: Column, row_block: Column):
        blocked_df = df.select(
            "vec_id",
            "vector",
            query_block.alias("query_block"),
            row_block.alias("row_block"),
        )
        return blocked_df.groupBy("query_block", "row_block")

    cogrouped = group_by_block(
        queries, _assign_block(num_query_blocks), _replicate_to_blocks(num_row_blocks)
    ).cogroup(
        group_by_block(
            rows, _replicate_to_blocks(num_query_blocks), _assign_block(num_row_blocks)
        )
    )
    block_top_k = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation.

    Values are scaled so that the dot product of two output rows is an upper bound on that of their input vectors.
    """
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    slack = np.linalg.norm(padded, axis=1, keepdims=True) * _TOLERANCE**0.5
    return np.hstack(
        [segments.mean(axis=2) * length**0.5, segments.std(axis=2) * length**0.5, slack]
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_blocks))


def _replicate_to_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_block(
    query_block: pa.Table, row_block: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    """Find each query's top ``k`` in a block. Rows are scanned in id order, so later rows must beat the k-th score."""
    query_ids = query_block["vec_id"].to_numpy()
    row_ids = row_block["vec_id"].to_numpy()
    queries, rows = _to_padded_matrices(query_block, row_block)
    levels = [
        (segment_statistics(queries, length), segment_statistics(rows, length))
        for length in segment_lengths
    ]
    thresholds = np.full(len(queries), -np.inf)
    top_matches = np.empty((3, 0), np.int64)
    for start in range(0, len(rows), _TILE_ROWS):
        tile = slice(start, start + _TILE_ROWS)
        active_queries = np.arange(len(queries))
        is_candidate = query_ids[:, None] != row_ids[tile]
        for query_statistics, row_statistics in levels:
            is_candidate &= (
                query_statistics[active_queries] @ row_statistics[tile].T
                >= thresholds[active_queries, None]
            )
            has_candidates = is_candidate.any(axis=1)
            active_queries = active_queries[has_candidates]
            is_candidate = is_candidate[has_candidates]
        query_idx, row_idx = np.nonzero(is_candidate)
        query_idx = active_queries[query_idx]
        row_idx = row_idx + start
        scored = np.stack(
            [query_idx, row_idx, _inner_products(queries, rows, query_idx, row_idx)]
        )
        top_matches = _keep_top_k(
            np.hstack([top_matches, scored[:, scored[2] >= thresholds[query_idx]]]),
            k,
            thresholds,
        )
    return pa.table(
        {
            "query_id": query_ids[top_matches[0]],
            "vec_id": row_ids[top_matches[1]],
            "score": top_matches[2],
        }
    )


def _keep_top_k(candidates: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep each query's top ``k`` (query, row, score) columns.

    Updates ``thresholds`` in place to the k-th score for queries that have ``k`` results.
    """
    candidates = candidates[
        :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
    ]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    query_idx, _, kth_score = candidates[:, ranks == k - 1]
    thresholds[query_idx] = kth_score
    return candidates[:, ranks < k]


def _to_padded_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert each block's vectors to a matrix, zero-padded to a common width."""
    vectors = [to_ragged(block["vector"].combine_chunks()) for block in blocks]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in vectors)
    matrices = [np.zeros((len(block), width), np.int64) for block in blocks]
    for matrix, (values, offsets) in zip(matrices, vectors):
        matrix[enumerate_rows(np.diff(offsets))] = values
    return matrices


def _inner_products(
    queries: np.ndarray, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute exact scores for the given pairs. Integer sums wrap around, so a floating-point sum detects overflow."""
    scores = np.empty(len(query_idx), np.int64)
    step = max(1, _PAIR_COMPONENTS // queries.shape[1])
    for start in range(0, len(query_idx), step):
        left = queries[query_idx[start : start + step]]
        right = rows[row_idx[start : start + step]]
        exact = np.einsum("ij,ij->i", left, right)
        approx = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        overflowed = np.abs(approx - exact) > 2.0**63
        scores[start : start + step] = np.where(
            overflowed, np.where(approx > 0, _HIGHEST, _LOWEST), exact
        )
    return scores
