"""Expected drilling profit and risk of loss by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null, total
from tablewright.jobs import DEFAULT_SEED, job
from tablewright.operators.bootstrap import (
    bootstrap_top_k_sums,
    percentile_interval,
    deterministic_sum,
)
from tablewright.operators.ordering import report_rank
from tablewright.plans.wells.reserves import (
    REGION_KEY,
    deduplicate_wells,
    filter_complete_wells,
    predict_reserves,
)
from tablewright.session import checkpoint
from tablewright.sources.tables import read_table

# A region's budget covers drilling the best 200 of 500 explored wells. One unit is 1,000 barrels.
BUDGET = 10e9
UNIT_REVENUE = 450_000
EXPLORED_WELLS, DRILLED_WELLS = 500, 200
BREAK_EVEN_VOLUME = BUDGET / DRILLED_WELLS / UNIT_REVENUE
TRIALS = 1000
MAX_LOSS_RISK = 0.025
MIN_REGION_WELLS = 20


def profit(reserves: Column) -> Column:
    """Return the revenue from ``reserves`` minus the regional budget."""
    return UNIT_REVENUE * reserves - BUDGET


def bootstrap_profits(
    wells: DataFrame, ranking: str, group_cols: list[str], seed: int
) -> DataFrame:
    """Bootstrap profit per group over 1,000 trials, each sampling 500 wells and keeping the top 200 by ``ranking``."""
    order_by = [F.desc(ranking), "row_no"]
    params = {"trials": TRIALS, "draws": EXPLORED_WELLS, "keep": DRILLED_WELLS}
    trials = bootstrap_top_k_sums(
        wells.select(*group_cols, "row_no", ranking, "product"),
        group_cols,
        order_by,
        "product",
        **params,
        seed=seed,
    )
    return (
        trials.withColumn("profit", profit(F.col("total")))
        .groupBy(*group_cols, "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("trial", "profit")))["profit"].alias(
                "profits"
            ),
            (deterministic_sum("profit") / TRIALS).alias("mean_profit"),
            *percentile_interval("profit"),
            (F.count_if(F.col("profit") < 0) / TRIALS).alias("loss_risk"),
        )
    )


@job
def wells_bootstrap_profit(
    spark: SparkSession, data_dir: str, ranking: str = "f2", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate mean profit, a 95% interval and the risk of loss per region, ranking wells by a single feature."""
    wells = filter_complete_wells(
        deduplicate_wells(read_table(spark, data_dir, "wells"))
    )
    return (
        bootstrap_profits(wells, ranking, REGION_KEY, seed)
        .withColumnRenamed("size", "wells")
        .drop("profits")
    )


@job
def wells_region_choice(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict reserves, bootstrap profit on the test set, and flag the most profitable region with acceptable risk."""
    wells = checkpoint(
        filter_complete_wells(deduplicate_wells(read_table(spark, data_dir, "wells")))
    )
    test_predictions = predict_reserves(wells, seed).filter(
        F.col("is_test") & (F.col("wells") >= MIN_REGION_WELLS)
    )
    regions = bootstrap_profits(
        test_predictions, "predicted", [*REGION_KEY, "wells"], seed
    ).drop("size")
    has_acceptable_risk = F.col("loss_risk") < MAX_LOSS_RISK
    rank = report_rank(has_acceptable_risk.desc(), F.desc("mean_profit"), *REGION_KEY)
    return regions.withColumn("chosen", has_acceptable_risk & (rank == 1))


@job
def wells_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate wells and compare each region's reserves with the per-well break-even volume."""
    regions = deduplicate_wells(read_table(spark, data_dir, "wells")).groupBy(
        *REGION_KEY
    )
    regions = regions.agg(
        F.count("*").alias("wells"),
        F.sum(F.col("copies") - 1).alias("removed"),
        F.avg("product").alias("mean_product"),
        total("product").alias("total_product"),
        F.lit(BREAK_EVEN_VOLUME).alias("break_even"),
        F.count_if(F.col("product") >= BREAK_EVEN_VOLUME).alias("wells_above"),
        fill_null(F.avg("product") >= BREAK_EVEN_VOLUME, False).alias(
            "pays_on_average"
        ),
        profit(total("product")).alias("total_profit"),
    )
    return regions.withColumn(
        "best", report_rank(F.desc("total_profit"), *REGION_KEY) == 1
    )
