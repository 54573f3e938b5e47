"""Read Parquet tables from a data directory and create small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.numbers import nan_to_null
from tablewright.session import prepare_session
from tablewright.sources.filesystem import find_first_existing_path
from tablewright.sources.schemas import TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a business table with its declared schema, replacing NaN with null."""
    prepare_session(spark)
    return replace_nan_with_null(
        spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))
    )


def read_non_empty_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but raise if the table is missing or empty."""
    find_first_existing_path(spark, [table_path(data_dir, name)])
    df = read_table(spark, data_dir, name)
    if df.isEmpty():
        raise ValueError(f"The table {name} has no rows")
    return df


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema and values unchanged, for jobs that validate or copy it."""
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all ``double`` and ``array<double>`` columns."""
    double_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    array_cols = {
        name: F.transform(name, nan_to_null)
        for name, dtype in df.dtypes
        if dtype == "array<double>"
    }
    return df.withColumns(double_cols | array_cols) if double_cols or array_cols else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
