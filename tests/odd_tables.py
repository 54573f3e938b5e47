"""Generate dirty copies of the sample tables with schema-valid edge cases that jobs might not expect."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.schemas import TABLES

NON_NULLABLE_COLUMNS = {
    "messages": (
        "channel",
        "client_id",
        "created_at",
        "event",
        "event_date",
        "message_id",
    ),
    "purchases": ("client_id", "price", "purchase_date", "quantity"),
    "patients": ("upload_file",),
    "borrowers": ("children", "debt", "family_status_id"),
    "listings": ("first_day_exposition", "floor", "last_price", "rooms", "total_area"),
    "films": ("pu_number", "show_start_date", "title"),
    "wells": ("region_no", "well_id"),
    "car_ads": ("date_crawled", "kilometer", "power", "price", "registration_year"),
    "collisions": ("collision_date",),
    "parties": ("at_fault", "case_id", "party_number"),
    "ladle_log": ("heat_key", "source"),
    "taxi_orders": ("stand_id", "ts"),
}
KEYLESS_TABLES = (
    "messages",
    "purchases",
    "borrowers",
    "car_ads",
    "ladle_log",
    "taxi_orders",
)
# To simulate data skew, about a third of each table's rows get the same value in this column.
SKEWED_COLUMNS = {
    "messages": "client_id",
    "purchases": "client_id",
    "patients": "upload_file",
    "films": "pu_number",
    "wells": "well_id",
    "parties": "case_id",
    "ladle_log": "heat_key",
    "taxi_orders": "stand_id",
    "embeddings": "embedding",
}
# Synthetic templates for deliberately corrupted text; {} is replaced with the original value.
CORRUPTIONS = (
    "",
    " ",
    "  {} ",
    "\t{}\n",
    "{} ",
    "{}\r\nsecond line",
    '"{}", quoted\\',
    "#{} 😀",
    "{} www.example.org/x @Someone #tag GOOD idiot",
    "null",
    "other",
    "unknown",
)
FILES_PER_TABLE = 3


def write_dirty_tables(
    source_dir: str, output_dir: Path, seed: int = 0, fraction: float = 0.03
) -> str:
    """Copy each table as multiple Parquet files, corrupting about ``fraction`` of values and nulling about as many."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(f"{seed} {name}")
        rows = table.to_pylist()
        non_key_columns = (
            table.column_names if name in KEYLESS_TABLES else table.column_names[1:]
        )
        for row in rows[1:]:
            if name in SKEWED_COLUMNS and rng.random() < 1 / 3:
                row[SKEWED_COLUMNS[name]] = rows[0][SKEWED_COLUMNS[name]]
            for column in non_key_columns:
                if rng.random() < fraction:
                    row[column] = _corrupt_value(row[column], rng)
                elif rng.random() < fraction and column not in NON_NULLABLE_COLUMNS.get(
                    name, ()
                ):
                    row[column] = (
                        rng.choice([None, math.nan])
                        if isinstance(row[column], float)
                        else None
                    )
        if name in KEYLESS_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema), path
            )
    return str(output_dir)


def _corrupt_value(value: object, rng: random.Random) -> object:
    if isinstance(value, str):
        return rng.choice(
            [value.upper(), *(template.format(value) for template in CORRUPTIONS)]
        )
    if isinstance(value, float):
        return rng.choice([0.0, -1.0 - abs(value), value * 100])
    if isinstance(value, list):
        return rng.choice([[], value[:3], [*value[1:], None], [*value, *value[:1]]])
    return value
