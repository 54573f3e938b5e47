"""Ingest the mailing log and aggregate it by client and by campaign.

The log is heavily skewed towards one guest account. Every summary therefore pre-aggregates at a finer grain
than ``client_id``, so that no single task receives all of a client's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import total
from tablewright.functions.strings import empty_to_null, squeeze
from tablewright.jobs import job
from tablewright.operators.aggregates import max_date
from tablewright.operators.columns import map_text_columns
from tablewright.operators.reshape import conditional_pivot
from tablewright.sources.delimited import read_csv
from tablewright.sources.schemas import MESSAGES
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

# Event types that are pivoted into columns, overall and per channel.
EVENTS = (
    "send",
    "open",
    "click",
    "purchase",
    "unsubscribe",
    "hbq_spam",
    "hard_bounce",
    "soft_bounce",
    "subscribe",
    "complain",
    "close",
)
CHANNEL_EVENTS = {
    "email": (
        "click",
        "complain",
        "hard_bounce",
        "hbq_spam",
        "open",
        "purchase",
        "send",
        "soft_bounce",
        "subscribe",
        "unsubscribe",
    ),
    "mobile_push": (
        "click",
        "close",
        "hard_bounce",
        "open",
        "purchase",
        "send",
        "soft_bounce",
    ),
}
RESPONSE_EVENTS = ("open", "click", "purchase", "unsubscribe")
# Clients with at least this many duplicate rows are flagged as spammed.
SPAM_REPEATS = 2


def channel_event_flags(name_template: str) -> dict[str, Column]:
    """Return a flag per known channel/event pair, named from a template with ``{channel}`` and ``{event}``."""
    return {
        name_template.format(channel=channel, event=event): (
            F.col("channel") == channel
        )
        & (F.col("event") == event)
        for channel, events in CHANNEL_EVENTS.items()
        for event in events
    }


@job
def ingest_messages(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load raw mailing CSV files into a typed table and summarise the stored rows by date, channel and event.

    Reads from the first existing path in ``paths``. Rerunning the job overwrites the table.
    """
    raw = read_csv(spark, paths, MESSAGES, multiline=multiline)
    cleaned = map_text_columns(raw, lambda text: empty_to_null(squeeze(text)))
    stored = VersionedStore(spark, out_dir).write_table("messages", cleaned)
    return stored.groupBy("event_date", "channel", "event").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count_if(F.isnull("bulk_campaign_id")).alias("n_without_campaign"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def message_features(
    messages: DataFrame, count_conditions: dict[str, Column]
) -> DataFrame:
    """Compute each client's campaign and message counts, date range, most frequent event and duplicate count.

    ``count_conditions`` maps output column names to predicates on ``channel`` and ``event`` to count rows by.
    """
    # Both aggregations share this input so that the log is scanned only once.
    distinct_rows = messages.groupBy(*messages.columns).count()
    reach = distinct_rows.groupBy("client_id").agg(
        F.count_distinct("bulk_campaign_id").alias("bulk_campaigns"),
        F.count_distinct("message_id").alias("messages"),
        F.sum(F.col("count") - 1).alias("dup_count"),
    )
    event_stats = distinct_rows.groupBy("client_id", "channel", "event").agg(
        F.sum("count").alias("n_rows"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    # Each client now has one row per channel and event, so these windows are not affected by skew.
    client_window = Window.partitionBy("client_id")
    event_count = F.sum("n_rows").over(Window.partitionBy("client_id", "event"))
    ranked = event_stats.repartition("client_id").select(
        "*",
        *(
            F.dense_rank().over(client_window.orderBy(name)).alias(f"{name}_no")
            for name in ("event", "channel")
        ),
        event_count.alias("event_rows"),
    )
    most_frequent_event = F.first("event").over(
        client_window.orderBy(F.desc("event_rows"), "event")
    )
    activity = (
        ranked.withColumn("pop_event", most_frequent_event)
        .groupBy("client_id", "pop_event")
        .agg(
            F.max("event_no").cast("bigint").alias("events"),
            F.max("channel_no").cast("bigint").alias("channels"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *conditional_pivot(count_conditions, total, "n_rows"),
        )
        .select(
            "client_id",
            "events",
            "channels",
            "first_date",
            "last_date",
            "pop_event",
            *count_conditions,
        )
    )
    return reach.join(activity, "client_id").select(
        *reach.columns[:-1], *activity.columns[1:], "dup_count"
    )


@job
def client_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mailing log to one row per client, with event counts by channel and a duplicate-based spam flag."""
    clients = message_features(
        read_table(spark, data_dir, "messages"),
        channel_event_flags("actions_{channel}_{event}"),
    )
    return clients.withColumn(
        "spam_factor", (F.col("dup_count") >= SPAM_REPEATS).cast("int")
    )


def engagement_features(messages: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each client's open and click counts and rates for sent messages, and days since the last open."""
    is_send, is_open, is_click = (
        F.col("event") == event for event in ("send", "open", "click")
    )
    per_message = messages.groupBy("client_id", "message_id").agg(
        F.bool_or(is_send).alias("sent"),
        (F.bool_or(is_send) & F.bool_or(is_open)).alias("opened"),
        (F.bool_or(is_send) & F.bool_or(is_click)).alias("clicked"),
        F.max(F.when(is_open, F.col("event_date"))).alias("last_open"),
    )
    return per_message.groupBy("client_id").agg(
        *(F.count_if(name).alias(name) for name in ("sent", "opened", "clicked")),
        F.try_divide(F.count_if("opened"), F.count_if("sent")).alias("open_rate"),
        F.try_divide(F.count_if("clicked"), F.count_if("sent")).alias("click_rate"),
        F.datediff(as_of_date, F.max("last_open")).alias("days_since_open"),
    )


@job
def client_mail_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate, click rate and days since the last open for each client."""
    messages = read_table(spark, data_dir, "messages")
    return engagement_features(messages, max_date(messages, "event_date"))


@job
def campaign_daily_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily campaign table, with row counts and distinct client counts pivoted by event type."""
    group_keys = ["event_date", "bulk_campaign_id"]
    messages = read_table(spark, data_dir, "messages").dropna(subset="bulk_campaign_id")
    # Counting before the pivot needs one distinct aggregate; wide format needs eleven, each duplicating every row.
    per_event = messages.groupBy(*group_keys, "event").agg(
        F.count("*").alias("n_rows"), F.count_distinct("client_id").alias("clients")
    )
    flags = {event: F.col("event") == event for event in EVENTS}
    daily_counts = per_event.groupBy(*group_keys).agg(
        *conditional_pivot(flags, total, "n_rows", "count_"),
        *conditional_pivot(flags, total, "clients", "nunique_"),
    )
    return VersionedStore(spark, out_dir).write_table(
        "campaign_daily_events", daily_counts
    )


@job
def campaign_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's open, click, purchase and unsubscribe rates as a fraction of sent messages."""
    messages = read_table(spark, data_dir, "messages").dropna(subset="bulk_campaign_id")
    event_flags = [
        F.bool_or(F.col("event") == event).alias(event)
        for event in ("send", *RESPONSE_EVENTS)
    ]
    sent_messages = (
        messages.groupBy("bulk_campaign_id", "client_id", "message_id")
        .agg(*event_flags)
        .filter("send")
    )
    rates = [
        (F.count_if(event) / F.count("*")).alias(f"{event}_rate")
        for event in RESPONSE_EVENTS
    ]
    return sent_messages.groupBy("bulk_campaign_id").agg(
        F.count("*").alias("sent"), *rates
    )
