"""Per-client purchase features. An order is the set of a client's rows that share a ``message_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.lists import last_id, first_id, parse_list_literal
from tablewright.functions.numbers import fill_null, total
from tablewright.jobs import job
from tablewright.operators.aggregates import max_date, mean_gap_days, most_frequent
from tablewright.sources.tables import read_table

WINDOW_DAYS = (30, 60, 90, 180, 360)
ORDER_VALUE_DAYS = (7, 30, 90, 180)
CHURN_DAYS = 360
NO_CATEGORY = -1
NO_INTERVAL = -1.0


def cost() -> Column:
    """Return the cost of a purchase row: quantity times price."""
    return F.col("quantity") * F.col("price")


def with_categories(purchases: DataFrame) -> DataFrame:
    """Add ``top_category`` and ``last_category``, the root and leaf of the category path."""
    path = parse_list_literal("category_ids")
    category_cols = {"top_category": first_id("path"), "last_category": last_id("path")}
    filled_cols = {
        name: fill_null(category, NO_CATEGORY)
        for name, category in category_cols.items()
    }
    return purchases.withColumn("path", path).withColumns(filled_cols).drop("path")


def aggregate_activity_windows(
    purchases: DataFrame, as_of_date: Column, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Aggregate orders, items and cost per client for each lookback window from ``as_of_date`` and for all time.

    An order is in a window if and only if its latest row is, so all distinct counts share one aggregation.
    """
    windows = {
        f"{n}d": F.col("purchase_date") >= F.date_sub(as_of_date, n)
        for n in window_days
    } | {"all": F.lit(True)}
    order_aggs, client_aggs = [], []
    for window, in_window in windows.items():
        client_aggs.append(
            F.count_if(in_window & F.isnotnull("message_id")).alias(
                f"purchases_{window}"
            )
        )
        for name, amount in (
            (f"items_{window}", F.col("quantity")),
            (f"cost_{window}", cost()),
        ):
            order_aggs.append(F.sum(F.when(in_window, amount)).alias(name))
            client_aggs.append(total(name).alias(name))
    orders = purchases.groupBy("client_id", "message_id")
    orders = orders.agg(F.max("purchase_date").alias("purchase_date"), *order_aggs)
    return orders.groupBy("client_id").agg(*client_aggs)


def purchase_behaviour_aggregates(
    as_of_date: Column, condition: Column | bool = True
) -> list[Column]:
    """Return recency, spend, mean item price and mean purchase-day gap aggregates for rows matching ``condition``."""
    values = F.col("purchase_date"), cost(), F.col("quantity")
    purchase_date, spend, quantity = (
        F.when(F.lit(condition), value) for value in values
    )
    return [
        F.datediff(as_of_date, F.max(purchase_date)).alias("days_from_last_purchase"),
        F.sum(spend).alias("lifetime_value"),
        F.try_divide(F.sum(spend), F.sum(quantity)).alias("avg_item_price"),
        fill_null(mean_gap_days(purchase_date), NO_INTERVAL).alias("avg_interval_days"),
    ]


def aggregate_order_sizes(purchases: DataFrame) -> DataFrame:
    """Compute the median item count and mean cost of each client's orders."""
    orders = purchases.dropna(subset="message_id").groupBy("client_id", "message_id")
    orders = orders.agg(F.sum("quantity").alias("items"), F.sum(cost()).alias("cost"))
    # The exact median keeps one counter per distinct order size. Sizes are integers, so the buffer stays small:
    # a client would have to buy about n * n / 2 items to need n counters.
    return orders.groupBy("client_id").agg(
        F.median("items").alias("avg_items_per_order"),
        F.avg("cost").alias("avg_order_sum"),
    )


def favourite_categories(purchases: DataFrame) -> DataFrame:
    """Return each client's most frequently purchased top-level and leaf category."""
    favourites = most_frequent(
        with_categories(purchases), ["top_category", "last_category"], ["client_id"]
    )
    return favourites.select(
        "client_id",
        F.col("top_category").alias("fav_category_top"),
        F.col("last_category").alias("fav_category_last"),
        "top_category_share",
    )


@job
def client_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, items and spend per client over the last 30, 60, 90, 180 and 360 days and all time."""
    purchases = read_table(spark, data_dir, "purchases")
    return aggregate_activity_windows(purchases, max_date(purchases, "purchase_date"))


@job
def client_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, churn, order size, lifetime value and cadence as of the latest message date."""
    purchases = read_table(spark, data_dir, "purchases")
    as_of_date = max_date(read_table(spark, data_dir, "messages"), "event_date")
    behaviour_features = purchases.groupBy("client_id").agg(
        *purchase_behaviour_aggregates(as_of_date)
    )
    clients = behaviour_features.join(
        aggregate_order_sizes(purchases), "client_id", "left"
    )
    return clients.select(
        "client_id",
        "days_from_last_purchase",
        F.when(F.col("days_from_last_purchase") > CHURN_DAYS, 1)
        .otherwise(0)
        .alias("churn_flag"),
        "avg_items_per_order",
        "avg_order_sum",
        "lifetime_value",
        "avg_item_price",
        "avg_interval_days",
    )


@job
def client_favourite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's favourite top-level and leaf category; -1 marks an unparseable category path."""
    return favourite_categories(read_table(spark, data_dir, "purchases"))


@job
def client_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's average order value over the last 7, 30, 90 and 180 days and all time."""
    purchases = read_table(spark, data_dir, "purchases")
    order_lines = purchases.filter(F.isnotnull("message_id"))
    activity = aggregate_activity_windows(
        order_lines, max_date(purchases, "purchase_date"), ORDER_VALUE_DAYS
    )
    windows = [*(f"{days}d" for days in ORDER_VALUE_DAYS), "all"]
    averages = [
        F.try_divide(f"cost_{name}", f"purchases_{name}").alias(f"per_order_{name}")
        for name in windows
    ]
    return activity.select("client_id", *averages)
