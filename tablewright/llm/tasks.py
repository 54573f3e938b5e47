"""Helpers for running NumPy kernels on Arrow batches and checkpointing between job phases."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import checkpoint, prepare_session

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Sequence]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def map_stream(
    df: DataFrame, kernel: Callable[[Iterator[Columns]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` per partition. It takes batches as one list per column and yields batches of ``schema``."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            [column.to_pylist() for column in batch.columns] for batch in batches
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, kernel: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``kernel`` with the columns of each batch. The columns it returns may have any number of rows."""
    return map_stream(
        df, lambda batches: (kernel(*columns) for columns in batches), schema
    )


def ensure_deterministic_order(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Order ``df`` so that a retried task gets the same batches. Rows that tie on ``sort_cols`` must be identical.

    Stored rows are always read in the same order, so the sort is applied only if the plan contains a shuffle.
    """
    is_shuffled = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(*sort_cols) if is_shuffled else df


def make_batch_udf(
    kernel: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on each batch and returns a struct of ``schema`` per row."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns):
        return _to_record_batch(
            kernel(*(column.to_pylist() for column in columns)), arrow_schema
        ).to_struct_array()

    return F.arrow_udf(process_batch, return_type)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, limiting disk usage to one phase at a time."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)
