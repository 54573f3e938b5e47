"""Tests for fuzzy name matching and nearest-neighbour search against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.operators.exact_neighbours import exact_neighbours
from tablewright.operators.neighbours import approximate_neighbours
from tablewright.operators.similar_names import (
    common_subsequence_length,
    find_similar_pairs,
)
from tablewright.plans.embeddings.neighbours import (
    embedding_knn_vote,
    embedding_neighbours_approximate,
)
from tests.support import read_pandas, collect_sorted_rows, write_tables


def brute_force_similar_pairs(names, threshold: int) -> dict[tuple[str, str], float]:
    pairs = combinations(sorted(set(names) - {""}), 2)
    similarities = {
        (a, b): 200 * common_subsequence_length(a, b) / (len(a) + len(b))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


@given(st.text("abc😀", max_size=12), st.text("abc😀", max_size=12))
def test_common_subsequence_length(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lengths[i + 1, j + 1] = (
                lengths[i, j] + 1
                if a == b
                else max(lengths[i, j + 1], lengths[i + 1, j])
            )
    assert common_subsequence_length(first, second) == lengths[-1, -1]


@pytest.mark.parametrize("threshold", [95, 85])
def test_similar_pairs_match_brute_force(table, threshold):
    rng, names = random.Random(threshold), []
    for length in [*range(1, 45), 60, 64, 65, 90, 200, 1500]:
        chars = rng.choices("abcdя😀 ", k=length)
        for _ in range(5):
            names.append("".join(chars))
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices("abz", k=rng.randrange(2))
    actual = {
        (a, b): score
        for a, b, score in find_similar_pairs(
            table(zip(names), "x string"), "x", threshold
        ).collect()
    }
    assert actual == brute_force_similar_pairs(names, threshold)


def pairwise_cosine_distances(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return np.where(
        np.eye(len(unit_vectors), dtype=bool),
        np.inf,
        (1 - unit_vectors @ unit_vectors.T).round(12),
    )


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Return vectors drawn from six clusters, with a third of the vectors identical."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6, 8))[rng.integers(6, size=360)] + rng.normal(
        0, 0.3, (360, 8)
    )
    vectors[::3] = vectors[0]
    return vectors.astype("float32")


def test_exact_neighbours_across_many_blocks(table, clustered):
    vectors_df = table(enumerate(clustered.tolist()), "id bigint, vector array<float>")
    actual = (
        exact_neighbours(vectors_df, k=5, block_rows=32)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    expected = np.argsort(pairwise_cosine_distances(clustered), axis=1, kind="stable")[
        :, :5
    ]
    assert list(actual.neighbour_id) == list(expected.ravel())


def test_exact_neighbours_of_unclustered_vectors_in_large_blocks(table):
    vectors = np.random.default_rng(8).normal(size=(3000, 24)).astype("float32")
    vectors_df = table(enumerate(vectors.tolist()), "id bigint, vector array<float>")
    actual = (
        exact_neighbours(vectors_df, k=4, block_rows=2500)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    assert list(actual.neighbour_id) == list(
        np.argsort(pairwise_cosine_distances(vectors), axis=1)[:, :4].ravel()
    )


def test_approximate_neighbours_with_duplicates_or_fewer_than_k_vectors(
    table, clustered
):
    vectors_df = table(enumerate(clustered.tolist()), "id bigint, vector array<float>")
    actual = approximate_neighbours(vectors_df, k=5, tile_rows=32).toPandas()
    assert set(actual.groupby("id").neighbour_id.nunique()) == {
        5
    } and actual.id.nunique() == len(clustered)
    assert approximate_neighbours(vectors_df.where("id < 3"), k=5).count() == 6


def test_approximate_neighbour_distances_are_close_to_exact(spark, data):
    embeddings = read_pandas(data, "embeddings").set_index("vec_id")
    distances = pairwise_cosine_distances(np.stack(embeddings.embedding))
    actual = (
        embedding_neighbours_approximate(spark, data)
        .toPandas()
        .sort_values(["vec_id", "rank"])
    )
    indices = [
        embeddings.index.get_indexer(actual[column])
        for column in ("vec_id", "neighbour_id")
    ]
    assert list(actual["rank"]) == list(range(1, 16)) * len(embeddings)
    assert np.allclose(actual.distance, distances[tuple(indices)])
    assert (actual.groupby("vec_id").distance.diff().dropna() >= 0).all()
    assert actual.distance.mean() <= 1.1 * np.sort(distances, axis=1)[:, :15].mean()


@pytest.mark.parametrize("usable", [0, 1])
def test_knn_vote_makes_no_prediction_without_neighbours(spark, tmp_path, usable):
    rows = [
        {"vec_id": 1, "embedding": [0.0] * 64, "label": 2},
        {"vec_id": 2, "embedding": [1.0] * 64, "label": 3},
    ]
    data_dir = write_tables(tmp_path, embeddings=rows[: usable + 1])
    assert (
        collect_sorted_rows(embedding_knn_vote(spark, data_dir))
        == [(2, 3, [], None, None)][:usable]
    )
    assert embedding_neighbours_approximate(spark, data_dir).isEmpty()
