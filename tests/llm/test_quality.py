"""Tests that quality metrics match a pure-Python reference and line filters remove boilerplate and spam."""

from __future__ import annotations

import random
from collections import Counter

from tablewright.llm.quality import assess_quality
from tablewright.llm.reports import quality_verdicts
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_pandas

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n"], [9, 9, 1, 1], k=size))
        for size in range(0, 200, 5)
    ]
    threshold_text = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    rows = [
        *make_edge_case_documents(),
        *enumerate([*texts, "x " * 8, "x " * 9, "x " * 100_000, threshold_text], 100),
    ]
    result_df = assess_quality(documents(spark, rows))
    assert sort_rows(result_df.select(*METRIC_COLUMNS).collect()) == sort_rows(
        reference_metrics(*row) for row in rows
    )
    assert result_df.where("kept AND base_failed OR kept IS NULL").count() == 0
    assert (
        result_df.where("kept AND n_repeat_words = 30 AND n_words = 100").count() == 1
    )


def test_filters_lines_then_rejects_heavily_filtered_documents(spark):
    bad_lines = [
        "Home | News | Shop | Help.",
        "This site uses cookies.",
        "cheap best top deals",
        "win$$$ now*** ok.###",
    ]
    body = generate_text(1, 120)
    mostly_good = "\n".join(
        [bad_lines[0], body, "", *bad_lines[1:], body.split("\n")[0]]
    )
    mostly_bad = "\n".join([*bad_lines, generate_text(2, 12)])
    first, second = (
        assess_quality(documents(spark, enumerate([mostly_good, mostly_bad])))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.n_failed_lines, first.n_dup_lines, first.kept) == (
        body,
        4,
        1,
        True,
    )
    assert (second.text, second.base_failed, second.kept) == (
        generate_text(2, 12),
        False,
        False,
    )


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_report_retains_high_quality_documents(spark, data):
    report = quality_verdicts(spark, data).toPandas()
    expected = [
        reference_metrics(*row)
        for row in read_pandas(data, "documents")[["doc_id", "text"]].values
    ]
    assert sort_rows(report[list(METRIC_COLUMNS)].values.tolist()) == sort_rows(
        expected
    )
    retention_rates = (
        report[~report.base_failed]
        .merge(read_pandas(data, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.2
