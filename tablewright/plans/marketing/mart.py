"""Feature mart for the client models: features as of a cutoff date and labels from the period after it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.aggregates import max_date
from tablewright.operators.columns import fill_nulls_by_kind
from tablewright.operators.joins import join_all
from tablewright.operators.profile import missing_values
from tablewright.plans.marketing.mailings import message_features
from tablewright.plans.marketing.purchases import (
    WINDOW_DAYS,
    aggregate_activity_windows,
    purchase_behaviour_aggregates,
    cost,
)
from tablewright.session import checkpoint
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

HORIZON_DAYS = 90
MART_COLUMNS = (
    "client_id",
    "target",
    "days_from_last_purchase",
    *(
        f"{name}_{window}"
        for window in ("30d", "180d", "all")
        for name in ("purchases", "items", "cost")
    ),
    "avg_interval_days",
    "messages",
    "opens",
    "clicks",
    "pop_event",
    "dup_count",
)


@dataclass(frozen=True)
class PointInTimeHistory:
    """Purchase and message history split at a cutoff date to prevent future data from leaking into features."""

    cutoff: Column
    purchases: DataFrame
    messages: DataFrame
    purchases_to_horizon: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, horizons_back: int = 1
    ) -> PointInTimeHistory:
        """Split the tables ``horizons_back`` 90-day horizons before the last purchase, with one horizon for labels."""
        purchases = read_table(spark, data_dir, "purchases")
        purchase_date = F.col("purchase_date")
        cutoff = F.date_sub(
            max_date(purchases, "purchase_date"), horizons_back * HORIZON_DAYS
        )
        messages = read_table(spark, data_dir, "messages").filter(
            F.col("event_date") <= cutoff
        )
        purchases_to_horizon = purchases.filter(
            purchase_date <= F.date_add(cutoff, HORIZON_DAYS)
        )
        return cls(
            cutoff,
            purchases.filter(purchase_date <= cutoff),
            messages,
            purchases_to_horizon,
        )

    def clients(self, days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
        """Return features and labels for each client with a purchase on or before the cutoff.

        ``target`` is 1 if the client purchased again within the horizon, and ``later_cost`` is the amount spent.
        All inputs are grouped by client, so joining them adds no shuffle. Message features are null for clients
        with no messages.
        """
        response_flags = {
            "opens": F.col("event") == "open",
            "clicks": F.col("event") == "click",
        }
        is_future = F.col("purchase_date") > self.cutoff
        labels = F.bool_or(is_future).cast("int").alias("target"), F.sum(
            F.when(is_future, cost())
        ).alias("later_cost")
        buyers = self.purchases_to_horizon.groupBy("client_id").agg(
            *purchase_behaviour_aggregates(self.cutoff, ~is_future), *labels
        )
        feature_dfs = [
            buyers.filter(F.isnotnull("days_from_last_purchase")),
            aggregate_activity_windows(self.purchases, self.cutoff, days),
            message_features(self.messages, response_flags),
        ]
        return join_all(feature_dfs, ["client_id"], "left").fillna(
            0, ["target", "later_cost"]
        )


@job
def client_feature_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store per-client purchase and mailing features with a 90-day repeat purchase label."""
    store = VersionedStore(spark, out_dir)
    clients = checkpoint(
        PointInTimeHistory.read(spark, data_dir)
        .clients(days=(30, 180))
        .select(*MART_COLUMNS)
    )
    store.report("client_feature_mart_missing", missing_values(clients))
    return store.write_table(
        "client_feature_mart", fill_nulls_by_kind(clients, number=0)
    )
