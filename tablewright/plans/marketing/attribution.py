"""Attribute purchases to marketing messages.

Both sides are aggregated to one row per join key first, so duplicate keys cannot cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null, total
from tablewright.functions.rules import first_match
from tablewright.jobs import job
from tablewright.operators.aggregates import share_of_total
from tablewright.operators.joins import join_lookup, union_all
from tablewright.plans.marketing.purchases import cost, with_categories
from tablewright.sources.tables import read_table

MESSAGE_KEY = ["client_id", "message_id"]
ATTRIBUTION_WINDOW_DAYS = 30


@job
def purchases_after_message(
    spark: SparkSession, data_dir: str, days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """For each sent message, aggregate the client's purchases from the send date through ``days`` days later.

    Dates are bucketed by the length of the attribution window. A client's daily totals for each bucket and the
    next are collected into a small array, so each message needs a single equi-join lookup instead of a range join.
    """

    def date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (days + 1))

    sends = (
        read_table(spark, data_dir, "messages")
        .filter(F.col("event") == "send")
        .groupBy(*MESSAGE_KEY)
    )
    sends = sends.agg(F.min("event_date").alias("send_date")).withColumn(
        "stretch", date_bucket("send_date")
    )
    purchase_buckets = (
        read_table(spark, data_dir, "purchases")
        .groupBy("client_id", F.col("purchase_date").alias("day"))
        .agg(F.sum("quantity").alias("items"), F.sum(cost()).alias("revenue"))
        .withColumn(
            "stretch", F.explode(F.array(date_bucket("day") - 1, date_bucket("day")))
        )
        .groupBy("client_id", "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "items", "revenue"))).alias(
                "nearby"
            )
        )
    )
    window_purchases = F.filter(
        "nearby",
        lambda purchase: F.datediff(purchase["day"], "send_date").between(0, days),
    )
    joined = join_lookup(sends, purchase_buckets, ["client_id", "stretch"])
    return joined.withColumn("bought", F.coalesce(window_purchases, F.array())).select(
        *MESSAGE_KEY,
        "send_date",
        F.size("bought").cast("bigint").alias("purchase_days"),
        F.aggregate(
            "bought.items", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("items"),
        F.aggregate("bought.revenue", F.lit(0.0), lambda acc, x: acc + x).alias(
            "revenue"
        ),
        F.datediff(F.get("bought.day", 0), "send_date").alias("days_to_first"),
    )


@job
def channel_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by attributed mailing channel ('none' if unknown) and top-level category."""
    channels = (
        read_table(spark, data_dir, "messages")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("channel").alias("via"))
    )
    orders = with_categories(read_table(spark, data_dir, "purchases")).groupBy(
        *MESSAGE_KEY, "top_category"
    )
    orders = orders.agg(
        F.sum("quantity").alias("items"), F.sum(cost()).alias("revenue")
    )
    attributed = orders.join(channels, MESSAGE_KEY, "left").withColumn(
        "channel", fill_null("via", "none")
    )
    summary = attributed.groupBy("channel", "top_category").agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"),
    )
    return summary.withColumn("channel_share", share_of_total("revenue", ["channel"]))


@job
def purchase_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events in the mailing log with recorded orders, keeping unmatched keys from both sides.

    A union followed by one aggregation produces the full outer join in a single shuffle.
    """
    events = read_table(spark, data_dir, "messages").filter(
        F.col("event") == "purchase"
    )
    orders = read_table(spark, data_dir, "purchases")
    tagged_sources = [
        events.select(*MESSAGE_KEY, F.lit(True).alias("is_event")),
        orders.select(
            *MESSAGE_KEY, F.lit(False).alias("is_event"), cost().alias("revenue")
        ),
    ]
    reconciled = union_all(tagged_sources).groupBy(*MESSAGE_KEY)
    reconciled = reconciled.agg(
        F.count_if("is_event").alias("events"),
        F.count_if(~F.col("is_event")).alias("purchase_rows"),
        total("revenue").alias("revenue"),
    )
    status_rules = [
        (F.col("events") == 0, "order_only"),
        (F.col("purchase_rows") == 0, "event_only"),
    ]
    return reconciled.withColumn("status", first_match(status_rules, "both"))
