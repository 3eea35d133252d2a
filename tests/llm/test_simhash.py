"""Tests comparing SimHash near-duplicate groups with a brute-force pairwise reference."""

import random
from collections import Counter

import pytest
import xxhash

from changeloom.llm.components import find_connected_components
from changeloom.llm.queries import near_duplicate_groups
from changeloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance: int) -> dict:
    """Map each unsigned fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= max_distance and right not in components[
                left
            ]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def test_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = reference_components(min_doc_ids, 2)
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_multiset(near_duplicate_groups(spark, sample_dir)) == Counter(
        expected
    )


@pytest.mark.parametrize(("max_distance", "cell_size"), [(0, 2), (2, 8), (3, 4096)])
def test_matches_brute_force_on_dense_clusters(spark, max_distance, cell_size):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for center, num_variable_bits in zip(fingerprints[:3], (10, 24, 64)):
        bit_positions = rng.sample(range(64), num_variable_bits)
        fingerprints += [
            center
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4)))
            for _ in range(150)
        ]
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    components = reference_components(fingerprints, max_distance)
    expected = Counter(
        (signed(value), min(map(signed, components[value]))) for value in fingerprints
    )
    assert (
        collect_multiset(
            group_fingerprints(fingerprints_df, max_distance, cell_size),
            "fingerprint",
            "root",
        )
        == expected
    )


def test_long_randomly_ordered_chain_converges_to_single_root(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *(sorted(pair, reverse=True) for pair in zip(chain, chain[1:])),
        [501, 500],
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 100)),
        (501, 500),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    fingerprints = [
        (doc_id, signed(fingerprint(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    canonical_ids = {
        value: doc_id for doc_id, value in reversed(fingerprints) if doc_id is not None
    }
    assert collect_multiset(find_near_duplicates(docs)) == Counter(
        (*entry, canonical_ids.get(entry[1])) for entry in fingerprints
    )

    duplicates = {(2, ""), (3, " \t\n"), (None, None), (None, generate_text(6, 70))}
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        make_edge_case_documents(spark, list(set(EDGE_CASE_ROWS) - duplicates))
    )
    assert find_near_duplicates(docs.limit(0)).collect() == []
