"""Initial profiling of a new data delivery: size, completeness and duplicates per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.operators.joins import tagged_union
from tablewright.operators.profile import table_summary
from tablewright.sources.tables import read_table

# Tables without a primary key, which can contain fully duplicated rows.
LOG_TABLES = ("messages", "purchases", "borrowers", "car_ads", "taxi_orders")


@job
def tables_overview(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOG_TABLES
) -> DataFrame:
    """Count the rows, duplicate rows, incomplete rows and missing values in each table."""
    return tagged_union(
        {name: table_summary(read_table(spark, data_dir, name)) for name in tables},
        "table_name",
    )
