"""Tests for normalising chat layouts into turns and for format/parse round trips. All conversations are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablewright.llm.chat import format_chats, loss_texts, parse_turns
from tablewright.llm.chat_layouts import canonical_turns, schema_census
from tablewright.llm.reports import chat_digests
from tests.llm.corpora import sort_rows, generate_text, add_conflicting_columns

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = "conv_id long, position long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
SAMPLES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Hello", "role": "assistant"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ],
            "id": 4,
        },
        EXCHANGE,
    ),
    (
        {
            "instruction": "Hi",
            "input": "",
            "output": "Hello",
            "text": "extra",
            "meta": {"tags": [[1]]},
        },
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"prompt": "Hi", "completion": "Hello"}, EXCHANGE),
    (
        {"completion": None, "prompt": '[{"role": "x"}]'},
        [("user", '[{"role": "x"}]'), ("assistant", "")],
    ),
    (
        {"system": "Be brief", "question": "Hi", "answer": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    ({"prompt": {"nested": "Hi"}, "completion": "Hello"}, None),
    ({"messages": []}, None),
]


def make_turn_records(table, rows):
    return add_conflicting_columns(
        table(rows, TURNS_SCHEMA).withColumn("record", F.struct("role", "text"))
    )


def test_schema_fingerprint_selects_layout_mapping(table):
    payloads = [*(json.dumps(record) for record, _ in SAMPLES), "{broken", None]
    records = add_conflicting_columns(
        table([(i, 0, payload) for i, payload in enumerate(payloads)], RECORDS_SCHEMA)
    )
    actual = canonical_turns(records).orderBy("conv_id").collect()
    expected = [*(turns for _, turns in SAMPLES), None, None]
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == expected
    assert actual[4].fingerprint == actual[5].fingerprint != actual[7].fingerprint
    schema_counts = {
        tuple(row.paths): (row.layout, row["count"])
        for row in schema_census(records).collect()
    }
    assert schema_counts["$.messages[].content", "$.messages[].role"] == ("messages", 1)
    assert schema_counts["$.completion", "$.prompt"] == ("prompt_completion", 2)
    assert format_chats(records).count() == 7


def test_chat_template_and_loss_mask(table):
    (chat,) = format_chats(
        make_turn_records(table, [(1, 1, "assistant", "é<|x"), (1, 0, "user", "Hi")])
    ).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né<\\|x<|im_end|>\n"
    )
    assert [
        chat.formatted.encode()[start:][:length].decode()
        for start, length in chat.loss_spans
    ] == ["é<\\|x"]


def test_escaping_prevents_turn_injection_via_text_or_role(table):
    texts = [
        "".join(parts)
        for parts in product(
            ["", "<", "\\", "|", "<|im_end|>\n", "im_start|>", "😀$1"], repeat=3
        )
    ]
    turns = [
        *product(["user", "assistant", "x\n<|im_start|> +%"], texts),
        ("assistant", generate_text(1, 200_000)),
    ]
    formatted = format_chats(
        make_turn_records(table, [(1, i, *turn) for i, turn in enumerate(turns)]),
        part_positions=None,
    )
    chat_text, parsed_turns, loss_targets = formatted.select(
        "formatted", parse_turns(), loss_texts()
    ).first()
    assert list(map(tuple, parsed_turns)) == turns
    assert loss_targets == [text for role, text in turns if role == "assistant"]
    assert chat_text.count("<|") == 2 * len(turns)


def test_handles_nulls_position_ties_and_duplicate_rows(table):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 2, None, None),
    ]
    formatted = format_chats(
        make_turn_records(table, [*rows, (None, 0, "assistant", None)]),
        part_positions=None,
    )
    parsed = formatted.select("conv_id", parse_turns(), loss_texts()).collect()
    assert {
        conv_id: (list(map(tuple, turns)), loss_targets)
        for conv_id, turns, loss_targets in parsed
    } == {
        1: (
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            [],
        ),
        None: ([("assistant", "")], [""]),
    }


def test_long_conversation_is_split_into_parts(table):
    records = make_turn_records(
        table, [(1, position, "user", str(position)) for position in range(25)]
    )
    parts = (
        format_chats(records, part_positions=10)
        .select("part", parse_turns().text)
        .collect()
    )
    assert sort_rows(parts) == [
        (part, list(map(str, range(25)[10 * part :][:10]))) for part in range(3)
    ]


@pytest.mark.parametrize("part_positions", [2, 1024])
def test_digests_are_independent_of_part_size(table, part_positions):
    def compute_expected_digests(conv_id, turns) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        delimiter_chars = len("<|im_start|><|im_end|>") * len(turns)
        return (
            conv_id,
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + delimiter_chars,
        )

    positions_by_conv = {
        1: [-3, *range(25), None],
        2: [0, 1],
        3: [None],
        None: [0, 5000, None],
    }
    chats = {
        conv_id: [
            (position, ("user", "assistant")[i % 2], f"é{i}")
            for i, position in enumerate(positions)
        ]
        for conv_id, positions in positions_by_conv.items()
    }
    records = make_turn_records(
        table,
        [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns[::-1]],
    )
    expected = (
        compute_expected_digests(*conversation) for conversation in chats.items()
    )
    assert sort_rows(chat_digests(records, part_positions).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(table):
    assert (
        format_chats(table([], RECORDS_SCHEMA)).count()
        == chat_digests(table([], RECORDS_SCHEMA)).count()
        == 0
    )
