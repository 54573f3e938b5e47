"""Normalise prompt, instruction and message records with different layouts into a canonical list of turns.

A record's schema fingerprint is the hash of its nested field paths. The few distinct fingerprints in a corpus
are matched to layouts once, and each record is then converted using its layout's declarative mapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import recode
from tablewright.operators.joins import broadcast_if_small

PATH_DEPTH = 4


def _get_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        fill_null(role, "").alias("role"), fill_null(text, "").alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """Maps the ``text`` field to a fixed-role turn, appending a non-empty ``more`` field after a blank line."""

    role: str
    text: str
    more: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [] if self.optional else [self.text]

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a record."""
        text = _get_field(record, self.text)
        if self.more:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_get_field(record, self.more), F.lit(""))
            )
        turns = F.array(_turn(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """Maps each element of the ``within`` array, or the record itself, to a turn. ``roles`` remaps role names."""

    role: str
    text: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [
            f"{self.within}[].{name}" if self.within else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a record."""

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role)
            return _turn(
                recode(role, self.roles) if self.roles else role,
                _get_field(message, self.text),
            )

        return F.transform(
            (
                _get_field(record, self.within, "array<variant>")
                if self.within
                else F.array(record)
            ),
            to_turn,
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | Messages]]

SYSTEM = FixedRoleTurn("system", "system", optional=True)
# Order matters: a record uses the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "messages": [SYSTEM, Messages("role", "content", within="messages")],
    "speakers": [
        SYSTEM,
        Messages(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        SYSTEM,
        FixedRoleTurn("user", "instruction", more="input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "instruction_context": [
        SYSTEM,
        FixedRoleTurn("user", "instruction", more="context"),
        FixedRoleTurn("assistant", "response"),
    ],
    "prompt_completion": [
        SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "prompt_response": [
        SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question_answer": [
        SYSTEM,
        FixedRoleTurn("user", "question"),
        FixedRoleTurn("assistant", "answer"),
    ],
    "single_turn": [Messages("role", "text")],
}


def field_paths(value: Column, prefix: Column, depth: int = PATH_DEPTH) -> Column:
    """The distinct paths from ``prefix`` to the leaves of a variant, such as ``$.messages[].role``."""
    if depth == 0:
        return F.array(prefix)
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    items = F.try_variant_get(value, "$", "array<variant>")
    child_paths = F.coalesce(
        F.transform(
            fields,
            lambda entry: field_paths(
                entry.value, F.concat_ws(".", prefix, entry.key), depth - 1
            ),
        ),
        F.transform(
            items,
            lambda item: field_paths(item, F.concat(prefix, F.lit("[]")), depth - 1),
        ),
    )
    return F.coalesce(F.array_distinct(F.flatten(child_paths)), F.array(prefix))


def _with_fingerprint(records: DataFrame) -> DataFrame:
    data_type = records.select("record").dtypes[0][1]
    record = F.col("record")
    if data_type != "variant":
        record = (
            F.try_parse_json(record)
            if data_type == "string"
            else F.to_variant_object(record)
        )
    parsed = records.withColumn("record", record)
    with_paths = parsed.withColumn(
        "paths", F.sort_array(field_paths(F.col("record"), F.lit("$")))
    )
    return with_paths.withColumn("fingerprint", F.xxhash64("paths"))


def schema_census(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each schema ``fingerprint`` with its ``paths``, record ``count`` and ``layout`` (null if unmatched)."""

    def matches_layout(mappings: Sequence[FixedRoleTurn | Messages]) -> Column:
        required_paths = F.lit(
            [f"$.{path}" for mapping in mappings for path in mapping.paths()]
        ).cast("array<string>")
        return F.size(F.array_except(required_paths, "paths")) == 0

    schemas = (
        _with_fingerprint(records.select("record"))
        .groupBy("fingerprint", "paths")
        .count()
    )
    return schemas.withColumn(
        "layout",
        F.coalesce(
            *(
                F.when(matches_layout(mappings), name)
                for name, mappings in layouts.items()
            )
        ),
    )


def canonical_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Convert each row to ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    ``record`` is a JSON string, variant or struct holding a whole conversation or the segment at ``position``.
    Null roles and texts become empty strings. Null, malformed and unmatched records are kept with null layout
    and turns. Fields and columns not referenced by the layout are ignored.
    """
    layout_lookup = broadcast_if_small(
        schema_census(records, layouts).select("fingerprint", "layout")
    )
    with_layout = _with_fingerprint(
        records.select("conv_id", "position", "record")
    ).join(layout_lookup, "fingerprint", "left")
    turn_exprs = (
        F.when(
            F.col("layout") == name,
            F.concat(*(mapping.turns(F.col("record")) for mapping in mappings)),
        )
        for name, mappings in layouts.items()
    )
    return with_layout.select(
        "conv_id",
        "position",
        "fingerprint",
        "layout",
        F.coalesce(*turn_exprs).alias("turns"),
    )
