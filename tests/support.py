"""Shared test helpers for building small tables, overriding Spark configuration and comparing results."""

from __future__ import annotations

import datetime
import math
import struct
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.joins import MAX_BROADCAST_BYTES
from tablewright.session import MAX_GROUP_ROWS_KEY
from tablewright.sources.schemas import TABLES, to_ddl

# Force small tables through the code paths intended for large datasets.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_KEY: "5",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's ``jobs``, ``tasks``, ``rows_read`` and ``shuffle_bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    metrics["jobs"] = len(jobs)
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            tasks=stage.numCompleteTasks(), shuffle_bytes=stage.shuffleWriteBytes()
        )
        metrics.update(rows_read=stage.inputRecords())


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write rows to Parquet using the schemas in ``TABLES``, filling missing columns with null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas for computing reference results."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""

    def strip_timezone(value: object) -> object:
        return (
            value.replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(
        (tuple(map(strip_timezone, row.values())) for row in df.toArrow().to_pylist()),
        key=sort_key,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    scalar_fields = [field for field in schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.combine_chunks().diff(expected_col.combine_chunks())[:500]}"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from the rank sum of the positive class."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def f1_score(labels: pd.Series, predictions: pd.Series) -> float:
    """Compute the harmonic mean of precision and recall."""
    return 2 * (labels * predictions).sum() / (labels.sum() + predictions.sum())


def root_mean_square(errors: pd.Series | np.ndarray) -> float:
    """Compute the root mean square of the errors (RMSE)."""
    return math.sqrt(np.mean(errors**2))


def assert_sample_fraction(is_sampled: pd.Series, fraction: float) -> None:
    """Assert that the proportion of sampled rows matches ``fraction`` within sampling error."""
    assert abs(is_sampled.mean() - fraction) <= 2 / math.sqrt(len(is_sampled))


def write_png(path: Path, pixels: np.ndarray) -> None:
    """Write an array of RGB pixels with values from 0 to 255 as a PNG file."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, 2, 0, 0, 0)
    image_data = zlib.compress(
        b"".join(b"\0" + row.astype("uint8").tobytes() for row in pixels)
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", image_data)
        + encode_chunk(b"IEND", b"")
    )
