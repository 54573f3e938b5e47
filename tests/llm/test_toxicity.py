"""Tests for the toxicity classifier's gradients and its detection of toxic passages in unseen text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tablewright.llm.recurrent import forward, initial_weights
from tablewright.llm.reports import toxicity_scores, read_training_labels
from tablewright.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tablewright.llm.window_classifier import EncodedTexts
from tablewright.sources.tables import literal_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import f1_score, read_pandas, roc_auc

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms for testing.
INSULTS = ("grumblewort", "snarkfang", "muckwallow")


@pytest.fixture(scope="module")
def model(spark):
    rows = make_edge_case_documents()
    labels = [(None, 1), (1, 0), (2, None), (4, 7), (5, 0), (5, 0)]
    for doc_id in range(100, 500):
        insult = INSULTS[doc_id % 3] if doc_id % 5 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 70 + 1, 300)} {insult} {generate_text(-doc_id, doc_id % 41 + 1, 300)}",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    return fit_toxicity(
        documents(spark, rows),
        add_conflicting_columns(literal_table(spark, labels, LABELS_SCHEMA)),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = rng.random((5, 4)) < 0.8
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = forward(weights, inputs, mask)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [0, 1, 31, 32, 33, 56, 57, 500])
def test_windows_cover_every_nine_word_span(n_words):
    windows = [
        set(window)
        for window in EncodedTexts(
            [" ".join(map(str, range(n_words))).encode()]
        ).windows.T
    ]
    spans = [
        set(range(start, min(start + 9, n_words + 1)))
        for start in range(1, n_words + 1)
    ]
    assert windows and all(any(span <= window for window in windows) for span in spans)


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    long_text = generate_text(9, 30_000, 300)
    toxic_texts = [
        f"{long_text} Snarkfang!",
        f"GRUMBLEWORT, {long_text}",
        f"{long_text} muckwallow {long_text}",
    ]
    docs = documents(
        spark,
        [*make_edge_case_documents(), (99, long_text), *enumerate(toxic_texts, 100)],
    )
    scored = docs.select("doc_id", "text", toxicity_score(spark, model)).collect()
    assert {doc_id for doc_id, _, score in scored if score >= 0.5} == {100, 101, 102}
    assert all(
        0 < score < 1 if (text or "").split() else score == 0
        for _, text, score in scored
    )
    filtered_df = drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns and filtered_df.count() == len(scored) - 3
    )


@pytest.mark.parametrize(
    "labels, bounds",
    [([], {}), ([(5, 1), (6, 1)], {}), ([(5, 1), (4, 0)], {"sample_rows": 1})],
)
def test_skips_training_and_filtering_without_both_classes(
    spark, table, labels, bounds
):
    docs = documents(spark, make_edge_case_documents())
    assert fit_toxicity(docs, table(labels, LABELS_SCHEMA), **bounds) is None
    assert drop_toxic(docs, None).count() == docs.count()


def test_handles_empty_input(spark, table, model):
    assert (
        fit_toxicity(documents(spark, []), table([(1, 1), (2, 0)], LABELS_SCHEMA))
        is None
    )
    assert drop_toxic(documents(spark, []), model).count() == 0


def test_held_out_accuracy(spark, large_data):
    scores = toxicity_scores(spark, large_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    test_set = scores[scores.held_out].merge(read_pandas(large_data, "labels"))
    assert set(test_set.doc_id).isdisjoint(
        read_training_labels(spark, large_data).toPandas().doc_id
    )
    assert (
        roc_auc(test_set.toxic, test_set.score) > 0.97
        and f1_score(test_set.toxic, test_set.predicted) > 0.93
    )
