r"""Format conversations as ChatML with a loss mask, and parse them back into turns.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by inserting a backslash into every ``<|``,
including those that already contain backslashes. This prevents control token injection and is reversible.
Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, let_binding
from tablewright.llm.chat_layouts import LAYOUTS, Layouts, canonical_turns
from tablewright.llm.texts import utf8

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_POSITIONS = 1024


def escape(text: ColumnOrName) -> Column:
    """Escape ``text`` so that it contains no ChatML control tokens."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def part_number(part_positions: int | None = PART_POSITIONS) -> Column:
    """Compute a record's conversation part number from its ``position``."""
    return (
        F.floor(F.col("position") / part_positions)
        if part_positions
        else F.lit(0).cast("long")
    )


def format_chats(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
    part_positions: int | None = PART_POSITIONS,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with the ``formatted`` ChatML text and its ``loss_spans``.

    Records are parsed by :func:`canonical_turns`; those without turns are skipped. A span is the ``start`` and
    ``length``, in UTF-8 bytes, of a message from one of the ``loss_roles``. Each part covers ``part_positions``
    consecutive positions, which distributes very long conversations across tasks; None disables splitting.

    Records are ordered by ``position``, nulls last, with ties broken by turn index, role and text. Duplicate rows
    are kept. Rows with a null ``conv_id`` form one conversation. Empty input produces an empty result.
    """
    turns = canonical_turns(records, layouts).select(
        "conv_id",
        part_number(part_positions).alias("part"),
        "position",
        F.posexplode_outer("turns").alias("index", "turn"),
    )
    turns = turns.filter(F.col("index").isNotNull())
    header = F.concat(F.lit(TURN_START), F.url_encode("turn.role"), F.lit("\n"))
    body = escape("turn.text")
    formatted_turn = F.concat(header, body, F.lit(TURN_END))
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("position"), "index", "turn"
    )
    end_offset = F.sum(F.octet_length(formatted_turn)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.octet_length(body)
    span = F.struct(
        (F.col("end") - len(TURN_END) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", formatted_turn.alias("written")))
    )
    spans = F.sort_array(
        F.collect_list(F.when(F.col("turn.role").isin(*loss_roles), span))
    )
    conversations = turns.withColumn("end", end_offset).groupBy("conv_id", "part")
    return conversations.agg(
        F.array_join(sorted_turns.written, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse a ChatML conversation back into its original (``role``, ``text``) turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_START) + 1)), "\n", 2
        )
        return let_binding(
            role_and_text,
            lambda pair: F.struct(
                F.url_decode(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def loss_texts(
    formatted: ColumnOrName = "formatted", spans: ColumnOrName = "loss_spans"
) -> Column:
    """Extract the unescaped text of each loss span, in order."""

    def extract_spans(content: Column) -> Column:
        return F.transform(
            spans,
            lambda span: unescape(
                content.substr(span.start + 1, span.length).cast("string")
            ),
        )

    return let_binding(utf8(formatted), extract_spans)
