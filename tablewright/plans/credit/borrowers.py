"""Clean raw borrower data and compute default rates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.rules import classify_by_substring, cut
from tablewright.jobs import job
from tablewright.operators.duplicates import summarize_duplicates
from tablewright.operators.impute import fill_with_median
from tablewright.operators.profile import missing_values
from tablewright.operators.reshape import melt
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.schemas import BORROWERS
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

# Child counts that are known data entry errors.
INVALID_CHILD_COUNTS = (-1, 20)
# Monthly income categories and their bin edges.
INCOME_CATEGORIES = ("E", "D", "C", "B", "A")
INCOME_BOUNDS = (0, 30_000, 50_000, 200_000, 1_000_000, math.inf)
# Russian word stems mapped to loan purpose categories. The first match takes precedence.
PURPOSE_STEMS = {
    "автом": "car",
    "жил": "property",
    "недвиж": "property",
    "свад": "wedding",
    "образов": "education",
}


def clean_borrowers(borrowers: DataFrame) -> DataFrame:
    """Drop invalid rows and impute income and days employed with the median per income type.

    Income is imputed first, so rows with an invalid child count still contribute to the income medians.
    """

    def impute_median(df: DataFrame, column: str) -> DataFrame:
        return fill_with_median(
            df, [column], ["income_type"], donors=df.dropna(subset="income_type")
        )

    df = impute_median(borrowers, "total_income").filter(
        ~F.col("children").isin(*INVALID_CHILD_COUNTS)
    )
    df = impute_median(
        df.withColumn("days_employed", F.abs("days_employed")), "days_employed"
    )
    integer_income = F.col("total_income").try_cast("bigint")
    return df.withColumns(
        {"total_income": integer_income, "education": F.lower("education")}
    )


def categorise_borrowers(borrowers: DataFrame) -> DataFrame:
    """Add ``income_category`` and ``purpose_category``, null where no rule applies."""
    income = cut("total_income", INCOME_BOUNDS, INCOME_CATEGORIES, include_lowest=True)
    purpose = classify_by_substring(
        "purpose", PURPOSE_STEMS, F.when(F.isnull("purpose"), "uncategorised")
    )
    return borrowers.withColumns(
        {"income_category": income, "purpose_category": purpose}
    )


@job
def clean_borrower_files(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Clean the borrower CSV files at the first path that exists, and add income and purpose categories."""
    store = VersionedStore(spark, out_dir)
    raw = checkpoint(read_csv(spark, paths, BORROWERS, multiline=multiline))
    store.report("borrowers_missing", missing_values(raw))
    deduplicated = checkpoint(clean_borrowers(raw).groupBy(*BORROWERS).count())
    store.report("borrowers_repeats", summarize_duplicates(deduplicated, "count"))
    return categorise_borrowers(deduplicated.drop("count"))


@job
def credit_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by number of children, family status, income category and loan purpose."""
    borrowers = categorise_borrowers(
        clean_borrowers(read_table(spark, data_dir, "borrowers")).distinct()
    )
    factors = {
        "children": F.col("children"),
        "family_status_id": F.col("family_status_id"),
        "income": F.col("income_category"),
        "purpose": F.col("purpose_category"),
    }
    factor_levels = melt(
        borrowers, factors, ["debt"], "factor", "level", "string"
    ).dropna(subset="level")
    return factor_levels.groupBy("factor", "level").agg(
        F.count("*").alias("borrowers"),
        F.sum("debt").alias("debtors"),
        F.bround(100 * F.sum("debt") / F.count("*"), 1).alias("debt_percent"),
    )
