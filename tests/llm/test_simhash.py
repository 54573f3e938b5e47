"""Tests that SimHash fingerprints, the trie join and connected components match an all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tablewright.llm.components import component_roots
from tablewright.llm.hamming import hamming_links
from tablewright.llm.reports import simhash_groups
from tablewright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_pandas


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    keys = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(keys[:, None] ^ keys) <= max_distance
    clusters = np.arange(len(keys))
    while not np.array_equal(
        clusters, merged := np.where(adjacency, clusters, len(keys)).min(axis=1)
    ):
        clusters = merged
    return clusters.tolist()


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = reference_clusters(fingerprints, 3)
    ids = [doc_id for doc_id, _ in rows]
    members = sorted(
        (
            (doc_id, cluster)
            for doc_id, cluster in zip(ids, clusters)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_cluster = {cluster: doc_id for doc_id, cluster in members}
    return list(zip(ids, fingerprints, map(min_id_by_cluster.get, clusters)))


@pytest.mark.parametrize("distance, node_size", [(3, 2048), (3, 6), (4, 40), (0, 2048)])
def test_trie_join_components_match_all_pairs_reference(table, distance, node_size):
    rng, keys = random.Random(distance), {0, 2**64 - 1, 2**63}
    for base_key in [*keys, *(rng.getrandbits(64) for _ in range(40))]:
        variants = [base_key]
        for _ in range(rng.choice([1, 5, 40])):
            flipped_bits = rng.sample(range(rng.choice([8, 64])), rng.randrange(1, 7))
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in flipped_bits)
            )
        keys.update(variants)
    keys = sorted(keys, key=signed)
    edges = hamming_links(
        table([(signed(key),) for key in keys], "fingerprint long"), distance, node_size
    )
    roots = zip(keys, (keys[cluster] for cluster in reference_clusters(keys, distance)))
    assert dict(component_roots(edges).collect()) == {
        signed(key): signed(root) for key, root in roots if key != root
    }


def test_finds_components_of_chain_and_star_graphs(table):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (1001, 2000),
    ]
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert dict(component_roots(table(edges, "a long, b long")).collect()) == expected


def test_handles_edge_cases(spark):
    rows = [
        *make_edge_case_documents(),
        (20, generate_text(1, 900)),
        (19, generate_text(1, 900).replace("a", "A") + " tail"),
        (None, "no name"),
    ]
    expected = [
        (doc_id, signed(value), component)
        for doc_id, value, component in reference_components(rows)
    ]
    docs = documents(spark, rows)
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip([1, 4, 5, 6, 6, 7, -8, 19, None])
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_reference(spark, data):
    rows = read_pandas(data, "documents")[["doc_id", "text"]].values.tolist()
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_components(rows)
    ]
    assert sort_rows(simhash_groups(spark, data).collect()) == sort_rows(expected)
