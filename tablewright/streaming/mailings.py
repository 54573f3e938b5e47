"""Streaming jobs for the mailing event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import total
from tablewright.jobs import job
from tablewright.operators.joins import union_all
from tablewright.operators.reshape import conditional_pivot
from tablewright.plans.marketing.mailings import channel_event_flags
from tablewright.sources.store import VersionedStore
from tablewright.streaming.arrivals import (
    FILES_PER_BATCH,
    read_file_stream,
    run_available_now,
    deduplicate_stream,
)
from tablewright.streaming.keyed_table import upsert_aggregates

COUNTED_EVENTS = {
    "sends": "send",
    "opens": "open",
    "clicks": "click",
    "purchases": "purchase",
}
APPROX_DISTINCT_COLUMNS = {
    "approx_messages": "message_id",
    "approx_campaigns": "bulk_campaign_id",
}
# An HLL sketch is exact and takes a few bytes at low cardinality, and up to 2 KB with 1.6% error at high cardinality.
SKETCH_BITS = 12


@job
def update_campaign_channels(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each campaign's daily row counts and exact distinct client counts by event and channel.

    Structured Streaming does not support distinct aggregations, so the events are unioned with a deduplicated
    copy flagged by ``mark``. Summing that flag gives the distinct client counts alongside the row counts.
    """
    group_keys = ["event_date", "bulk_campaign_id"]
    events = read_file_stream(spark, in_dir, "messages", files_per_batch).dropna(
        subset="bulk_campaign_id"
    )
    events = events.select(*group_keys, "channel", "event", "client_id")
    flagged = union_all(
        [
            events.withColumn("row", F.lit(1)),
            deduplicate_stream(events).withColumn("mark", F.lit(1)),
        ]
    )
    conditions = channel_event_flags("{event}_{channel}")
    daily_counts = flagged.groupBy(*group_keys).agg(
        *conditional_pivot(conditions, total, "row", "count_"),
        *conditional_pivot(conditions, total, "mark", "nunique_"),
    )
    return upsert_aggregates(
        daily_counts, group_keys, VersionedStore(spark, out_dir), "campaign_channels"
    )


@job
def deduplicate_messages(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each mailing event to a table exactly once, dropping duplicates no matter how late they arrive."""
    store = VersionedStore(spark, out_dir)
    messages = read_file_stream(spark, in_dir, "messages", files_per_batch)
    table_path = f"{store.root}/distinct_messages"
    writer = (
        deduplicate_stream(messages)
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    run_available_now(writer, store, "distinct_messages")
    return spark.read.schema(messages.schema).parquet(table_path)


@job
def update_client_counters(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each client's running event counts and approximate distinct message and campaign counts."""
    by_client = read_file_stream(spark, in_dir, "messages", files_per_batch).groupBy(
        "client_id"
    )
    counters = by_client.agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("event") == event).alias(name)
            for name, event in COUNTED_EVENTS.items()
        ),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)).alias(name)
            for name, col in APPROX_DISTINCT_COLUMNS.items()
        ),
    )
    return upsert_aggregates(
        counters, ["client_id"], VersionedStore(spark, out_dir), "client_counters"
    )
