"""Analysis of the factors that drive apartment prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import first_match, unit_bin
from tablewright.jobs import job
from tablewright.operators.aggregates import share_of_total
from tablewright.operators.correlation import strength, target_correlations
from tablewright.operators.distributions import grid_counts
from tablewright.operators.encoding import OrdinalEncoder
from tablewright.operators.ordering import report_rank, top_per_group
from tablewright.operators.outliers import trim_together
from tablewright.operators.profile import upper_whisker
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.operators.reshape import melt
from tablewright.plans.listings.cleaning import (
    floor_type,
    price_per_m2,
    publication_date_parts,
    with_locality,
)
from tablewright.sources.tables import read_table

MIN_USEFUL_CORRELATION = 0.3
# Distances are taken to the nearest 10 m, so each bin extends this far past its kilometre boundary.
RING_MARGIN_METRES = 5
TYPICAL_FRACTION = 0.95
GRID_BINS = 30


def get_top_localities(listings: DataFrame, count: int) -> list[str]:
    """Return the top ``count`` localities by descending listing count, breaking ties by ascending name."""
    listing_counts = listings.groupBy("locality").count()
    top_localities = top_per_group(
        listing_counts, [F.desc("count"), "locality"], count
    ).select("rank", "locality")
    return [locality for _, locality in sorted(top_localities.collect())]


@job
def listings_top_locality_prices(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Compute the median price per square metre for the ``top`` localities by listing count."""
    listings = with_locality(read_table(spark, data_dir, "listings"))
    top_localities = F.lit(get_top_localities(listings, top)).cast("array<string>")
    rank = F.array_position(top_localities, F.col("locality")).cast("int")
    prices = listings.select(
        "locality", rank.alias("rank"), price_per_m2().alias("price")
    ).filter("rank > 0")
    aggregations = {"listings": F.count("*"), "median_price_per_m2": Quantile("price")}
    return aggregate(prices, ["locality", "rank"], aggregations)


@job
def listings_price_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and its change per kilometre from the centre, for the city with the most listings."""
    listings = with_locality(read_table(spark, data_dir, "listings"))
    distance = F.col("citycenters_nearest")
    city_listings = listings.filter(
        (distance >= 0) & F.col("locality").isin(get_top_localities(listings, 1))
    )
    distance_bins = city_listings.groupBy(
        unit_bin((distance - RING_MARGIN_METRES) / 1000).alias("km")
    )
    distance_bins = distance_bins.agg(
        F.count("*").alias("listings"), F.avg("last_price").alias("mean_price")
    )
    # An unpartitioned window is safe here: there is only one row per kilometre for a single city.
    previous_price = F.lag("mean_price").over(Window.orderBy("km"))
    return distance_bins.withColumn(
        "change_percent", 100 * (F.try_divide("mean_price", previous_price) - 1)
    )


@job
def listings_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listing features by absolute correlation with price and label the strength of each correlation."""
    listings = read_table(spark, data_dir, "listings")
    encoded = OrdinalEncoder.fit(listings, ["locality_name"]).ordinal(
        listings, {"locality_name": "locality_name"}
    )
    features = encoded.withColumns(publication_date_parts()).drop(
        "row_no", "first_day_exposition"
    )
    correlations = target_correlations(
        features, features.drop("last_price").columns, "last_price"
    )
    return correlations.select(
        "*",
        strength("r").alias("strength"),
        fill_null(F.abs("r") >= MIN_USEFUL_CORRELATION, False).alias("kept"),
        report_rank(F.abs("r").desc_nulls_last(), "feature").alias("rank"),
    )


@job
def listings_price_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and area by room count, floor type, and publication weekday, month and year."""
    factors = {
        "rooms": F.col("rooms"),
        "floor_type": floor_type(),
        **publication_date_parts(),
    }
    listings = read_table(spark, data_dir, "listings")
    unpivoted = melt(
        listings, factors, ["last_price", "total_area"], "factor", "level", "string"
    )
    return unpivoted.groupBy("factor", "level").agg(
        F.count("*").alias("listings"),
        F.avg("last_price").alias("mean_price"),
        F.avg("total_area").alias("mean_area"),
        F.avg(price_per_m2()).alias("mean_price_per_m2"),
    )


@job
def listings_sale_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completed sales as fast, usual, slow or abnormal, using box plot thresholds for days on market."""
    sold = read_table(spark, data_dir, "listings").dropna(subset="days_exposition")
    days = F.col("days_exposition")
    quartiles = {
        "lower": Quantile("days_exposition", 0.25),
        "upper": Quantile("days_exposition", 0.75),
    }
    q1, q3 = (
        F.lit(quartile).cast("double")
        for quartile in aggregate(sold, [], quartiles).first()
    )
    speed_rules = [
        (days < q1, "fast"),
        (days <= q3, "usual"),
        (days <= upper_whisker(q1, q3), "slow"),
    ]
    speed_stats = sold.groupBy(first_match(speed_rules, "abnormal").alias("speed")).agg(
        F.count("*").alias("listings"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        F.avg(price_per_m2()).alias("mean_price_per_m2"),
    )
    return speed_stats.withColumn("share", share_of_total("listings"))


@job
def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of area against price, excluding listings in the top 5% by price or any size column."""
    trim_cols = ["total_area", "living_area", "kitchen_area", "rooms", "last_price"]
    trimmed = trim_together(
        read_table(spark, data_dir, "listings"), trim_cols, TYPICAL_FRACTION
    )
    grid = grid_counts(trimmed, "total_area", "last_price", GRID_BINS)
    return grid.withColumnsRenamed({"mean_x": "mean_area", "mean_y": "mean_price"})
