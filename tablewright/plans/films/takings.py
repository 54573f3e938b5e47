"""Aggregate box office revenue and state support for films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null, total
from tablewright.functions.rules import cut, first_match
from tablewright.functions.strings import first_item, first_number
from tablewright.jobs import job
from tablewright.operators.distributions import (
    aggregate_by_bin,
    equal_frequency_edges,
    equal_width_edges,
)
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.operators.reshape import melt, conditional_pivot
from tablewright.plans.films.register import (
    CREDIT_LIST_COLUMNS,
    is_overfunded,
    rating,
    support,
)
from tablewright.sources.tables import read_table

# Support levels and their bin edges, as percentages of the budget.
SUPPORT_LEVELS = ("minimal", "weak", "medium", "strong")
SUPPORT_PERCENTS = (0, 20, 40, 60, 80)
# Thresholds on median rating and box office. The epsilon stops a rating of 8 passing due to rounding error.
HIGH_RATING = 8 + 1e-9
HIGH_BOX_OFFICE = {"director": 500e6, "producer": 500e6, "studio": 400e6, "genre": 10e6}


@job
def films_yearly_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly counts of licensed films, the share never shown in cinemas, and box office statistics."""
    films = read_table(spark, data_dir, "films").withColumn(
        "year", F.year("show_start_date")
    )
    not_shown_count = F.count_if(F.isnull("box_office"))
    aggregations = {
        "films": F.count("*"),
        "not_shown": not_shown_count,
        "not_shown_share": not_shown_count / F.count("*"),
        "total": total("box_office"),
        "mean": F.avg("box_office"),
        "median": Quantile("box_office"),
        "min": F.min("box_office"),
        "max": F.max("box_office"),
    }
    return aggregate(films, ["year"], aggregations)


@job
def films_age_rating_trend(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2019
) -> DataFrame:
    """Pivot box office revenue by age rating and year, and fit a linear trend for each age rating."""
    films = read_table(spark, data_dir, "films").select(
        first_number("age_restriction").alias("age"),
        F.year("show_start_date").alias("year"),
        "box_office",
    )
    released_films = films.filter(
        F.col("year").between(first_year, last_year) & F.isnotnull("box_office")
    )
    yearly_revenue = (
        released_films.groupBy("age", "year")
        .agg(F.sum("box_office").alias("takings"))
        .dropna(subset="age")
    )
    year_conditions = {
        f"y{year}": F.col("year") == year for year in range(first_year, last_year + 1)
    }
    return yearly_revenue.groupBy("age").agg(
        *conditional_pivot(year_conditions, F.sum, "takings"),
        F.regr_slope("takings", "year").alias("slope"),
        F.regr_intercept("takings", "year").alias("intercept"),
    )


def _load_supported_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state-supported films with a valid budget and add their support ``level``."""
    films = read_table(spark, data_dir, "films")
    films = films.filter(
        F.isnotnull("financing_source") & (F.col("budget") > 0) & ~is_overfunded()
    )
    level = cut(100 * support() / F.col("budget"), SUPPORT_PERCENTS, SUPPORT_LEVELS)
    return films.withColumn("level", fill_null(level, "outside"))


@job
def films_support_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly state support by level in whole millions, with the count and mean of distinct grant sizes.

    Grants come in standard sizes, so aggregating distinct sizes shows how the grant scale changes over time.
    """
    millions_by_level = conditional_pivot(
        {level: F.col("level") == level for level in SUPPORT_LEVELS},
        lambda amount: F.floor(F.sum(amount) / 1e6),
        support(),
        "millions_",
    )
    by_year = _load_supported_films(spark, data_dir).groupBy(
        F.year("show_start_date").alias("year")
    )
    size_count = F.count_distinct(support())
    mean_size = (F.sum_distinct(support()) / size_count).alias("mean_grant_size")
    return by_year.agg(
        F.count("*").alias("films"),
        size_count.alias("grant_sizes"),
        mean_size,
        *millions_by_level,
    )


@job
def films_state_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state-funded share of supported films' budgets, per support level and overall."""
    films = _load_supported_films(spark, data_dir)
    level = F.col("level")
    aggregations = {
        "films": F.count("*"),
        "total_support": F.sum(support()),
        "total_budget": F.sum("budget"),
        "support_share": F.sum(support()) / F.sum("budget"),
        "median_box_office": Quantile("box_office"),
    }
    return aggregate(
        films.withColumn("level", F.explode(F.array(level, F.lit("all")))),
        ["level"],
        aggregations,
    )


@job
def films_top_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directors, producers, studios and genres whose supported films have a high median rating or revenue."""
    films = read_table(spark, data_dir, "films").filter(
        F.isnotnull("financing_source") & (support() > 0)
    )
    primary_credits = {
        role: first_item(column) for role, column in CREDIT_LIST_COLUMNS.items()
    }
    unpivoted = melt(
        films.withColumn("rating", rating()),
        primary_credits,
        ["rating", "box_office"],
        "role",
        "name",
        "string",
    )
    aggregations = {
        "films": F.count("*"),
        "median_rating": Quantile("rating"),
        "median_box_office": Quantile("box_office"),
    }
    credit_stats = aggregate(
        unpivoted.dropna(subset="name"), ["role", "name"], aggregations
    )
    box_office_threshold = first_match(
        (F.col("role") == role, threshold)
        for role, threshold in HIGH_BOX_OFFICE.items()
    )
    flags = {
        "high_rating": fill_null(F.col("median_rating") > HIGH_RATING, False),
        "high_box_office": fill_null(
            F.col("median_box_office") > box_office_threshold, False
        ),
    }
    return credit_stats.withColumns(flags).filter("high_rating OR high_box_office")


@job
def binned_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box office and state support over ten equal-width and five equal-frequency budget bins."""
    films = read_table(spark, data_dir, "films").filter("budget > 0")
    films = films.select("budget", "box_office", support().alias("support"))
    edges = {
        "width": equal_width_edges(films, "budget", bins=10),
        "quantile": equal_frequency_edges(films, "budget", bins=5),
    }
    aggregations = {
        "films": F.count("*"),
        "total_support": F.sum("support"),
        "mean_box_office": F.avg("box_office"),
        "median_box_office": Quantile("box_office"),
    }
    return aggregate_by_bin(films, "budget", edges, aggregations).fillna(
        0, ["films", "total_support"]
    )
