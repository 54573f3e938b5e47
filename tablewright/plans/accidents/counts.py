"""Accident counts by time period, and at-fault counts by contributing factor."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.times import WEEKDAYS, on_weekdays, time_slot
from tablewright.jobs import job
from tablewright.operators.aggregates import pool_rare_values, share_of_total
from tablewright.operators.reshape import melt, conditional_pivot
from tablewright.sources.tables import read_table

UNKNOWN = "unknown"
# The source data is incomplete from this date onwards.
COMPLETE_BEFORE = "2012-05-01"
CASE_CATEGORIES = ("county_location", "pcf_violation_category", "type_of_collision")
# Scaling a mean over one to seven weekdays by this factor gives an integer, so means can be compared exactly.
WEEKDAY_COUNT_LCM = math.lcm(*range(1, len(WEEKDAYS) + 1))


@job
def accidents_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-fault and not-at-fault parties with a vehicle, by weather and by vehicle age."""
    collisions = read_table(spark, data_dir, "collisions").filter(
        F.col("collision_date") < COMPLETE_BEFORE
    )
    parties = (
        read_table(spark, data_dir, "parties")
        .filter(F.isnotnull("vehicle"))
        .join(collisions, "case_id")
    )
    counts = parties.groupBy("weather_1", "vehicle.vehicle_age", "at_fault").count()
    melted_df = melt(
        counts,
        ["weather_1", "vehicle_age"],
        ["at_fault", "count"],
        "factor",
        "level",
        "string",
    )
    level_counts = (
        melted_df.fillna(UNKNOWN)
        .groupBy("factor", "level", "at_fault")
        .agg(F.sum("count").alias("parties"))
    )
    return level_counts.withColumn(
        "share", share_of_total("parties", ["factor", "level"])
    )


@job
def accidents_time_counts(
    spark: SparkSession, data_dir: str, slot_minutes: int = 10
) -> DataFrame:
    """Count accidents per calendar month and per time-of-day slot (ten minutes by default)."""
    grains = {
        "month": F.date_format("collision_date", "yyyy-MM"),
        "time_slot": fill_null(time_slot("collision_time", slot_minutes), UNKNOWN),
    }
    periods = melt(
        read_table(spark, data_dir, "collisions"),
        grains,
        [],
        "grain",
        "period",
        "string",
    )
    return periods.groupBy("grain", "period").agg(F.count("*").alias("collisions"))


@job
def accidents_weekday_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot accident counts by month and weekday across all years, flagging months at or above average as busy."""
    date_parts = F.month("collision_date").alias("month"), F.weekday(
        "collision_date"
    ).alias("weekday")
    counts = read_table(spark, data_dir, "collisions").groupBy(*date_parts).count()
    monthly_stats = counts.groupBy("month").agg(
        *conditional_pivot(on_weekdays("weekday"), F.sum, "count"),
        F.avg("count").alias("month_mean"),
        (F.sum("count") * WEEKDAY_COUNT_LCM / F.count("*")).alias("whole_mean"),
    )
    global_window = Window.partitionBy()
    summary_columns = {
        "mean_of_means": F.avg("month_mean").over(global_window),
        "busy": F.col("whole_mean") * F.count("*").over(global_window)
        >= F.sum("whole_mean").over(global_window),
    }
    return monthly_stats.withColumns(summary_columns).drop("whole_mean")


@job
def top_categories_by_target(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Count parties by fault status for the top counties, violations and collision types, pooling the rest."""
    cases = read_table(spark, data_dir, "parties").groupBy("case_id")
    cases = cases.agg(
        F.count_if(F.col("at_fault") == 0).alias("not_at_fault"),
        F.count_if(F.col("at_fault") == 1).alias("at_fault"),
        F.count("*").alias("parties"),
    )
    count_columns = ["not_at_fault", "at_fault", "parties"]
    enriched_df = cases.join(read_table(spark, data_dir, "collisions"), "case_id")
    melted_df = melt(
        enriched_df, CASE_CATEGORIES, count_columns, value="category", kind="string"
    ).fillna(UNKNOWN)
    counts = melted_df.groupBy("column_name", "category").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    pooled_df = pool_rare_values(counts, "category", "parties", top, ["column_name"])
    total_parties = F.sum("parties").over(Window.partitionBy("column_name"))
    return pooled_df.withColumn(
        "share", (F.col("not_at_fault") + F.col("at_fault")) / total_parties
    ).drop("parties")
