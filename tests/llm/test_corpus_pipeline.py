"""End-to-end tests that each pipeline stage feeds the next, including on edge-case and empty inputs."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tablewright.sources.store import VersionedStore
from tests.llm.corpora import make_edge_case_documents, add_conflicting_columns
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_components
from tests.support import read_pandas

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, data, tmp_path):
    packed = corpus_pipeline.run(spark, data, str(tmp_path)).toPandas()
    store = VersionedStore(spark, str(tmp_path))
    docs = read_pandas(data, "documents")
    filtered, deduped, trimmed, mixed = (
        store.read_table(name).toPandas() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(output.columns) == list(docs.columns)
        for output in (filtered, deduped, trimmed, mixed)
    )

    labels = read_pandas(data, "labels")
    retention_by_label = (
        labels.doc_id.isin(filtered.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.97 and retention_by_label[1] < 0.25
    components = reference_components(filtered[["doc_id", "text"]].values.tolist())
    assert sorted(deduped.doc_id) == sorted({component for *_, component in components})

    expected = {
        doc_id: rest
        for doc_id, *rest in reference_remove_repeats(
            deduped[["doc_id", "text"]].values, 200
        )
    }
    assert any(spans for _, spans in expected.values())
    assert set(trimmed.doc_id) == {
        doc_id for doc_id, (retained_bytes, _) in expected.items() if retained_bytes
    }
    for doc_id, text, n_chars in trimmed[["doc_id", "text", "n_chars"]].values:
        retained_bytes, spans = expected[doc_id]
        assert n_chars == len(text) and 0 <= len(retained_bytes) - len(
            text.encode()
        ) <= 2 * len(spans)

    assert (
        set(mixed.text) <= set(trimmed.text)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert Counter(packed.doc_id[packed.start == 0]) == Counter(mixed.doc_id)

    reported_counts = [
        tuple(store.read_report(name)[0].values())
        for name in corpus_pipeline.STAGE_NAMES
    ]
    assert reported_counts == list(
        pairwise(map(len, (docs, filtered, deduped, trimmed, mixed, packed)))
    )


def test_resume_reads_persisted_output_of_previous_stage(spark, table, store, tmp_path):
    store.write_table(
        "mixing", table([(3, "left from before", None, None, 16)], SCHEMA)
    )
    packed = corpus_pipeline.run(
        spark, f"{tmp_path}/absent", store.root, resume_at="packing"
    )
    assert [row.doc_id for row in packed.collect()] == [3]
    with pytest.raises(FileNotFoundError, match="suffix_array_dedup"):
        corpus_pipeline.run(spark, f"{tmp_path}/absent", store.root, resume_at="mixing")


@pytest.mark.parametrize(
    "rows, survivors",
    [(make_edge_case_documents(), {4, 6, 7}), ([], set())],
    ids=["odd", "empty"],
)
def test_handles_edge_case_and_empty_inputs(spark, table, tmp_path, rows, survivors):
    docs = add_conflicting_columns(
        table([(doc_id, text, None, None, None) for doc_id, text in rows], SCHEMA)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table([(None, 1), (4, None), (5, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert {row.doc_id for row in packed.collect()} == survivors
    assert (
        VersionedStore(spark, f"{tmp_path}/out").read_table("mixing").columns
        == docs.columns
    )
