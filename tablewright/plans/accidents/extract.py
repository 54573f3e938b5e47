"""Extraction of the accident database tables to files, with row count and checksum reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import number_rows
from tablewright.session import run_concurrently
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_raw_table

CHUNK_ROWS = 300_000
PREVIEW_ROWS = 5


def copy_in_chunks(
    tables: Mapping[str, DataFrame], store: VersionedStore, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Write each table to its own directory in chunks ordered by its first column, which must be unique.

    Returns one summary row per table and chunk, computed from the written data. Raises ``RuntimeError`` if
    a copy's row count or checksum differs from its source.
    """

    def copy_table(name: str) -> DataFrame:
        source_df = tables[name]
        key = tables[name].columns[0]
        store.report(f"{name}_preview", source_df.orderBy(key).limit(PREVIEW_ROWS))
        chunk_no = F.ceil(F.col("position") / chunk_rows).cast("int").alias("chunk_no")
        target_df = store.write_table(
            name,
            number_rows(source_df, [key]).select(*source_df.columns, chunk_no),
            ["chunk_no"],
        )
        fingerprint = F.count("*").alias("rows"), F.bit_xor(
            F.xxhash64(*source_df.columns)
        ).alias("checksum")
        expected, actual = (
            df.agg(*fingerprint).first() for df in (source_df, target_df)
        )
        if actual != expected:
            raise RuntimeError(
                f"The copy of {name} has {actual.asDict()}, its source {expected.asDict()}"
            )
        return target_df.groupBy(F.lit(name).alias("table_name"), "chunk_no").agg(
            F.min(key).cast("string").alias("first_key"),
            F.max(key).cast("string").alias("last_key"),
            F.count("*").alias("n_rows"),
            F.lit(expected.rows).cast("bigint").alias("table_rows"),
        )

    store.report(
        "source_tables",
        [{"table": name, "columns": dict(df.dtypes)} for name, df in tables.items()],
    )
    return union_all(run_concurrently(store.spark, copy_table, tables))


@job
def database_chunked_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = ("collisions", "parties"),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Extract the accident tables in chunks of at most ``chunk_rows`` rows and reconcile each with its source."""
    sources = {name: read_raw_table(spark, data_dir, name) for name in tables}
    return copy_in_chunks(sources, VersionedStore(spark, out_dir), chunk_rows)
