"""Streaming aggregation of taxi order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import total
from tablewright.jobs import job
from tablewright.sources.store import VersionedStore
from tablewright.streaming.arrivals import FILES_PER_BATCH, read_file_stream
from tablewright.streaming.keyed_table import upsert_aggregates


@job
def update_hourly_orders(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update hourly order totals per taxi stand, revising past hours when late data arrives."""
    orders = read_file_stream(spark, in_dir, "taxi_orders", files_per_batch)
    by_stand_hour = orders.groupBy(
        "stand_id", F.date_trunc("hour", "ts").alias("hour_start")
    )
    totals = by_stand_hour.agg(
        total("num_orders").alias("num_orders"), F.count("*").alias("n_rows")
    )
    return upsert_aggregates(
        totals,
        ["stand_id", "hour_start"],
        VersionedStore(spark, out_dir),
        "hourly_orders",
    )
