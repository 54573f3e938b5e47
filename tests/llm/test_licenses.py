"""Tests for exact license name matching and fuzzy license notice matching."""

from __future__ import annotations

import random
import re

from tablewright.llm.license_templates import LICENSE_NOTICES
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.reports import license_findings
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_pandas, write_tables

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = dict(LICENSE_NOTICES)


def reference_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_name_counts_match_reference(spark, small_data, tmp_path):
    edge_cases = [
        "MIT license, mit_LICENSE mit\nlicense",
        "the Apache-License",
        "émit license; mit licenses; MİT License",
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [
                *edge_cases,
                edge_cases[0],
                generate_text(3, 40_000) + " General Public License",
            ],
            50,
        ),
    ]
    rows += read_pandas(small_data, "documents")[["doc_id", "text"]].values.tolist()
    data_dir = write_tables(
        tmp_path, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    findings = license_findings(spark, data_dir).collect()
    assert sort_rows(row[:6] for row in findings) == sort_rows(
        reference_license_matches(*row) for row in rows
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_edited_notices_match_and_scrambled_ones_do_not(spark):
    words = NOTICES["mit"].split()
    edited = [
        *words[:12],
        "gladly",
        "and",
        "freely",
        *words[12:30],
        *words[32:45],
        "whomever",
        *words[46:],
    ]
    blocks = [" ".join(words[start : start + 5]) for start in range(0, len(words), 5)]
    swapped = [blocks[i ^ 1] for i in range(len(blocks) // 2 * 2)]
    texts = [
        f"{generate_text(1, 100)} {NOTICES['bsd']} {NOTICES['bsd']}",
        f"{generate_text(2, 10)} {' '.join(edited)} {generate_text(3, 10)}",
        " ".join(swapped),
        " ".join(random.Random(1).sample(words, len(words))),
        " ".join(words[:20]),
        "Licensed under CC BY-NC 4.0.",
    ]
    matches = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, enumerate(texts))).collect()
    }
    assert [(match.label, match.start, match.score) for match in matches[0]] == [
        ("bsd", 100, 1),
        ("bsd", 139, 1),
    ]
    (match,) = matches[1]
    assert (match.label, match.start, match.end) == (
        "mit",
        10,
        11 + len(edited),
    ) and 0.9 < match.score < 1
    assert matches[2] == matches[3] == matches[4] == []
    assert [match.label for match in matches[5]] == ["cc-by-nc"]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
