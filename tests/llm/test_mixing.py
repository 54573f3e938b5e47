"""Tests that source mixing meets its targets, samples without bias and is independent of partitioning."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablewright.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tablewright.llm.reports import source_mix
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_documents,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_by_weight(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sources_meet_capped_targets(table):
    rng = random.Random(1)
    counts = {"B": 600, "a": 2, "b": 25, "z": 40, "é": 200, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = table(
        [(n, "w " * rng.randrange(1, 40), source) for n, source in enumerate(sources)],
        SCHEMA,
    )
    weights = cyclic_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == dict(zip(counts, (1, 2, 3, 1, 2, 3)))

    plan = plan_mix(docs, weights, fan_in=6).collect()
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in counts
    }
    targets = allocate_by_weight(sizes, dict(weights.collect()))
    assert targets["z"] == 3 * sizes["z"] and targets["é"] < 3 * sizes["é"]
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 20
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    assert sort_rows(
        plan_mix(docs.repartition(5), weights, fan_in=6).collect()
    ) == sort_rows(plan)


def test_sampling_rate_is_independent_of_document_length(table):
    docs = table([(n, "w " * (50 if n % 2 else 1), "web") for n in range(6000)], SCHEMA)
    plan = plan_mix(docs, table([("web", 1.0)], WEIGHTS_SCHEMA), share=0.3).toPandas()
    assert list(plan.groupby("size").copies.mean()) == pytest.approx(
        [0.3, 0.3], abs=0.03
    )
    assert abs((plan["size"] * plan.copies).sum() - 0.3 * plan["size"].sum()) <= 25


def test_mix_follows_plan_on_edge_cases(table):
    rows = [
        (doc_id, text, (None, "a")[bool(doc_id and doc_id % 2)])
        for doc_id, text in make_edge_case_documents()
    ]
    docs = add_conflicting_columns(
        table([*rows, (9, "not weighted", "b"), (10, "", "wordless")], SCHEMA)
    )
    weights = table(
        [(None, 1.0), ("a", 1.0), ("wordless", 5.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs, weights).collect()
    assert len(plan) == docs.count()
    assert {row.copies for row in plan if row.size == 0 or row.source == "b"} == {0}
    assert {row.copies for row in plan if row.size and row.source is None} == {3}
    assert len({row.copies for row in plan if row.doc_id == 5}) == 1

    mixed_df = mix_sources(docs, weights)
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_handles_empty_input(table):
    docs = table([], SCHEMA)
    assert (
        plan_mix(docs, cyclic_weights(docs, (1, 2))).count()
        == mix_sources(docs, table([], WEIGHTS_SCHEMA)).count()
        == 0
    )


def test_report_preserves_corpus_size(spark, data):
    mix = source_mix(spark, data).toPandas()
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.02)
    assert (mix.taken <= 3 * mix["size"]).all()
