"""Helpers for reading and deduplicating file streams and running them with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.session import prepare_session
from tablewright.sources.schemas import TABLES, to_ddl
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import replace_nan_with_null

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession, directory: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory with the table's declared schema, limiting the files per micro-batch."""
    prepare_session(spark)
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return replace_nan_with_null(reader.parquet(str(directory)))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task. Deduplicating map-side first
    prevents a heavily duplicated row from causing skew and delaying the micro-batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def run_available_now(
    writer: DataStreamWriter, store: VersionedStore, name: str
) -> None:
    """Process all available data. Offsets and state are checkpointed in the store so that the next run can resume."""
    writer = writer.option("checkpointLocation", f"{store.root}/progress/{name}")
    writer.trigger(availableNow=True).start().awaitTermination()
