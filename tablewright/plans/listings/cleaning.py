"""Impute missing values and correct invalid values in apartment listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.functions.rules import classify_by_prefix, first_match, replace_where
from tablewright.functions.strings import before_first_capital, from_first_capital
from tablewright.jobs import job
from tablewright.operators.columns import lower_case
from tablewright.operators.impute import fill_with_median, fill_with_statistic
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.profile import missing_values
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.schemas import LISTINGS
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

UNKNOWN = "неизвестно"
CITY = "город"
SETTLEMENT = "поселок"
# Maps Russian locality type prefixes to the normalised locality type.
LOCALITY_TYPES = {
    "город": CITY,
    "поселок": SETTLEMENT,
    "посёлок": SETTLEMENT,
    "деревня": "деревня",
    "село": "село",
    "садов": "сад",
}
ROOM_SIZE_COLUMNS = ("ceiling_height", "living_area", "kitchen_area")
DISTANCE_COLUMNS = (
    "airports_nearest",
    "citycenters_nearest",
    "parks_nearest",
    "ponds_nearest",
)
NEARBY_COUNT_COLUMNS = ("parks_around3000", "ponds_around3000")
MAP_COLUMNS = (*DISTANCE_COLUMNS, *NEARBY_COUNT_COLUMNS)
# Ceiling heights outside this range (in metres) are treated as data entry errors.
LOWEST_CEILING, HIGHEST_CEILING = 2, 9


def with_locality(listings: DataFrame) -> DataFrame:
    """Split ``locality_name`` into ``locality`` and ``locality_type`` columns.

    In the source data, the type is a lowercase prefix of the name and is omitted for cities.
    """
    prefix = before_first_capital("locality_name")
    locality_type = classify_by_prefix(
        prefix, LOCALITY_TYPES, F.when(prefix == "", CITY).otherwise(UNKNOWN)
    )
    locality = fill_null(from_first_capital("locality_name"), UNKNOWN)
    return listings.withColumns({"locality": locality, "locality_type": locality_type})


def price_per_m2() -> Column:
    """Return the price per square metre, or null if the area is 0."""
    return F.try_divide("last_price", "total_area")


def publication_date_parts() -> dict[str, Column]:
    """Return the weekday (Monday = 0), month and year of the publication date."""
    published = F.col("first_day_exposition")
    return {
        "weekday": F.weekday(published),
        "month": F.month(published),
        "year": F.year(published),
    }


def floor_type() -> Column:
    """Classify an apartment's floor as 'first', 'last' or 'other'."""
    return first_match(
        [
            (F.col("floor") == 1, "first"),
            (F.col("floor") == F.col("floors_total"), "last"),
        ],
        "other",
    )


def impute_missing_values(listings: DataFrame) -> DataFrame:
    """Impute missing values with group medians or defaults. Requires the columns added by :func:`with_locality`.

    Distances missing for an entire locality are assumed to be large, and listings without ``days_exposition``
    are assumed to be the longest running. Both are filled with the column maximum.
    """
    imputed = fill_with_median(listings, ROOM_SIZE_COLUMNS, ["locality_type"])
    imputed = fill_with_median(
        imputed, ["floors_total"], ["locality_type", "locality"], donors=listings
    )
    imputed = fill_with_median(imputed, MAP_COLUMNS, ["locality"], donors=listings)
    max_exprs = {name: F.max(name) for name in (*DISTANCE_COLUMNS, "days_exposition")}
    imputed = fill_with_statistic(imputed, max_exprs, donors=listings)
    is_urban = F.col("locality_type").isin(CITY, SETTLEMENT)
    imputed = imputed.withColumn(
        "balcony", F.coalesce("balcony", is_urban.cast("double"))
    )
    return imputed.fillna(
        {**dict.fromkeys(NEARBY_COUNT_COLUMNS, 0.0), "is_apartment": False}
    )


@job
def clean_listing_files(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read tab-separated listings, parse the locality name and type, and impute missing values."""
    store = VersionedStore(spark, out_dir)
    raw = read_csv(
        spark, paths, LISTINGS, separator="\t", rename=lower_case, multiline=multiline
    )
    raw = checkpoint(with_locality(raw))
    store.report("listings_missing_before", missing_values(raw))
    imputed_cols = [
        *ROOM_SIZE_COLUMNS,
        "floors_total",
        "balcony",
        *MAP_COLUMNS,
        "days_exposition",
        "is_apartment",
    ]
    cleaned = impute_missing_values(raw).select(
        "row_no", "locality", "locality_type", *imputed_cols
    )
    cleaned = store.write_table("listings_clean", cleaned)
    store.report("listings_missing_after", missing_values(cleaned))
    return cleaned


@job
def listings_repair_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct invalid values and add price per square metre, publication date parts and floor type."""
    listings = with_locality(read_table(spark, data_dir, "listings"))
    aggregations = {
        "listings": F.count("*"),
        "usual_ceiling": Quantile("ceiling_height"),
        "usual_airport": Quantile("airports_nearest"),
    }
    locality_stats = broadcast_if_small(aggregate(listings, ["locality"], aggregations))
    fallback_dist = locality_stats.agg(
        F.min_by("usual_airport", F.struct(-F.col("listings"), "locality"))
    ).first()[0]

    ceiling = F.col("ceiling_height")
    median_ceiling = F.col("usual_ceiling")
    ceiling = replace_where(ceiling, ceiling < LOWEST_CEILING, median_ceiling)
    # Heights were often entered without a decimal point. 100 is a placeholder, not ten metres.
    ceiling = replace_where(ceiling, ceiling > HIGHEST_CEILING, ceiling / 10)
    ceiling = replace_where(ceiling, ceiling == 10, median_ceiling)
    total, living, kitchen = map(F.col, ("total_area", "living_area", "kitchen_area"))
    airport_dist = F.col("airports_nearest")
    return join_lookup(listings, locality_stats, ["locality"]).select(
        "row_no",
        ceiling.alias("ceiling_height"),
        replace_where("rooms", F.col("rooms") == 0, 1).alias("rooms"),
        replace_where(kitchen, living + kitchen > total, total - living).alias(
            "kitchen_area"
        ),
        replace_where(airport_dist, airport_dist == 0, fallback_dist).alias(
            "airports_nearest"
        ),
        price_per_m2().alias("price_per_m2"),
        *(expr.alias(name) for name, expr in publication_date_parts().items()),
        floor_type().alias("floor_type"),
    )
