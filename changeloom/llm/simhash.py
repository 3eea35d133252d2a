"""Near-duplicate detection with SimHash, using pivot distance tables to prune candidate pairs.

Each distinct fingerprint is mapped to its Hamming distances from 64 pivot fingerprints. By the triangle inequality,
the difference between two fingerprints' distances to any pivot is a lower bound on their distance from each other.
Pairs with a large difference are pruned, and the exact Hamming distance is computed only for the rest.

Pivot distances cluster around 32, so they cannot serve as partition keys. Fingerprints are instead partitioned into
cells, using the fact that near-duplicates match on whole blocks of bits. Oversized cells are split recursively on
their remaining bits until all are within the size limit. No step loses a matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from changeloom.llm.components import find_connected_components
from changeloom.llm.frames import (
    doc_id,
    row_key,
    with_salt,
    text_or_empty,
    row_struct,
    with_group_min,
)
from changeloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 4096

_SEED = 42
_BITS = np.arange(64, dtype=np.uint64)

# The rows of a Hadamard matrix, each 32 bits from all others. By Parseval's identity, fingerprints that are d bits
# apart differ by at least the square root of d in their distance to one of them.
PIVOTS = (
    (np.bitwise_count(_BITS[:, None] & _BITS) & 1).astype(np.uint64) << _BITS
).sum(axis=1)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text as the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is treated as
    one shingle, a text with no words has fingerprint zero, and tied bits resolve to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return F.arrow_udf(compute_fingerprints, LongType())(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labeling each connected component with its minimum id.

    Null text is treated as empty, and the zero fingerprint is matched like any other. Duplicate rows are preserved.
    Rows with a null id are grouped but never supply the label, so a group of only such rows has a null ``component_id``.
    """
    fingerprints = docs.select(
        doc_id(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    groups = with_group_min(
        group_fingerprints(fingerprints, max_distance, cell_size),
        "root",
        "doc_id",
        "component_id",
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    fingerprints = docs.select(
        doc_id(),
        row_key(),
        simhash(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    min_key = F.min(F.struct(F.isnull("doc_id"), "key"))["key"].alias("key")
    keys_to_keep = (
        group_fingerprints(fingerprints, max_distance, cell_size)
        .groupBy("root")
        .agg(min_key)
        .select("key.*")
    )
    # Flatten the key so that the join and the deduplication share one shuffle.
    rows = docs.select(row_key(), row_struct(docs).alias("row")).select("key.*", "row")
    return (
        rows.join(keys_to_keep, keys_to_keep.columns, "left_semi")
        .dropDuplicates(keys_to_keep.columns)
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Add a ``root`` column holding the minimum ``fingerprint`` in each row's connected component."""
    salted = with_salt(materialize(fingerprints), *fingerprints.columns)
    roots = find_connected_components(
        link_fingerprints(salted, max_distance, cell_size)
    ).withColumnRenamed("node", "fingerprint")
    # Duplicates share a fingerprint. To avoid skew, look up its root once per salt and join that back to the rows.
    lookup = (
        salted.select("fingerprint", "salt")
        .distinct()
        .join(roots, "fingerprint", "left")
    )
    return (
        salted.join(lookup, ["fingerprint", "salt"])
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .drop("salt")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges ``node > root`` with the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= 6 or cell_size < 2 ** (max_distance + 1):
        raise ValueError(
            "max_distance must be 0 to 6, and cell_size at least 2 ** (max_distance + 1)"
        )
    cells = _partition_into_cells(
        fingerprints.select("fingerprint").distinct(), max_distance, cell_size
    )
    grouped_cells = cells.groupBy("mask", "cell").agg(
        F.collect_list("fingerprint").alias("members")
    )
    # Sort so that a retried task merges the same cells and emits the same edges.
    sorted_cells = grouped_cells.sortWithinPartitions("mask", "cell").select("members")
    return sorted_cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "node long, root long"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Partition fingerprints into cells of 2 to ``cell_size`` members that match under a ``mask``.

    Every near-duplicate pair shares at least one cell. A cell with f unmasked bits holds at most 2 ** f distinct
    fingerprints, so splitting terminates after a few levels. Counts and joins use salted keys, so no single task
    processes all the members of an oversized cell.
    """
    salted_key = ["mask", "cell", "salt"]
    cell_window = Window.partitionBy("mask", "cell")
    to_split, masks, levels = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
        [],
    )
    while masks:
        refined = {mask: _refine_mask(mask, max_distance) for mask in masks}
        mask_map = F.map_from_arrays(
            F.lit(list(refined)).cast("array<long>"), F.lit(list(refined.values()))
        )
        members = to_split.select(
            "fingerprint",
            F.explode(mask_map[F.col("mask")].cast("array<long>")).alias("mask"),
        )
        # Deduplicate, because two parent masks can produce the same refined mask.
        members = with_salt(
            members.distinct().withColumn("cell", F.expr("fingerprint & mask")),
            "fingerprint",
        )
        sizes = (
            members.groupBy(salted_key)
            .count()
            .select(*salted_key, F.sum("count").over(cell_window).alias("size"))
        )
        sizes = materialize(sizes.where("size > 1"))
        oversized = sizes.where(F.col("size") > cell_size)
        levels.append(
            members.join(
                sizes.where(F.col("size") <= cell_size), salted_key, "left_semi"
            )
        )
        if masks := {
            row["mask"] for row in oversized.select("mask").distinct().collect()
        }:
            to_split = materialize(members.join(oversized, salted_key, "left_semi"))
    return reduce(DataFrame.unionByName, levels).drop("salt")


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into ``max_distance + 2`` blocks and return ``mask`` extended by each pair of blocks.

    A near-duplicate pair that matches under ``mask`` also matches under at least one of the returned masks.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [
        sum(free_bits[start :: max_distance + 2]) for start in range(max_distance + 2)
    ]
    return [
        ((mask | first | second) + 2**63) % 2**64 - 2**63
        for first, second in combinations(blocks, 2)
    ]


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 128):
            members = batch["members"].slice(start, 128)
            fingerprints = members.flatten().to_numpy()
            roots = _find_component_roots(
                fingerprints, members.value_parent_indices().to_numpy(), max_distance
            )
            yield pa.record_batch(
                {
                    "node": fingerprints[fingerprints != roots],
                    "root": roots[fingerprints != roots],
                }
            )


def _find_component_roots(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each fingerprint's component minimum, using union-find to merge pairs without accumulating them."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_close_pairs(
        fingerprints.view(np.uint64), cell_ids, max_distance
    ):
        left = roots[node_indices[left]]
        right = roots[node_indices[right]]
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
            left, right = roots[left], roots[right]
    return nodes[roots[node_indices]]


def _find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a cell and are within ``max_distance`` bits.

    Each cell is scanned in order of distance to the first pivot. Candidate pairs are pruned with the other pivots,
    then verified by exact Hamming distance.
    """
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], axis=1
    ).astype(np.int8)
    sort_keys = cell_ids * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    window_sizes = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, "right"
    ) - np.arange(len(order))
    for offset in range(1, window_sizes.max()):
        positions = np.flatnonzero(window_sizes > offset)
        left = order[positions]
        right = order[positions + offset]
        for pivot_distances in (distances[:, 1:8], distances[:, 8:]):
            is_candidate = (
                np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
                <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
