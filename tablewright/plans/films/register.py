"""Parse the raw film register, impute missing values and report data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null, ratio_or_zero
from tablewright.functions.strings import (
    SIGNED_DECIMAL,
    UNSIGNED_DECIMAL,
    UNSIGNED_INTEGER,
    first_item,
    first_number,
    matches,
    squeeze,
    strip,
)
from tablewright.jobs import job
from tablewright.operators.duplicates import find_duplicate_key_rows
from tablewright.operators.impute import fill_from_coarser_groups
from tablewright.operators.profile import unparsable_values
from tablewright.session import checkpoint
from tablewright.sources.delimited import read_csv
from tablewright.sources.schemas import FILMS
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

UNKNOWN = "Неизвестно"
NO_LICENCE = -1
LICENCE_NUMBER_PATTERN = "[0-9]{1,18}"
# Maps each role to its column of comma-separated credits. The primary credit is listed first.
CREDIT_LIST_COLUMNS = {
    "director": "director",
    "producer": "producer",
    "genre": "genres",
    "studio": "film_studio",
}
NUMBER_FORMATS = {"pu_number": UNSIGNED_INTEGER, "ratings": SIGNED_DECIMAL}
# Columns used to group similar films, from coarsest to finest.
SIMILARITY_COLUMNS = (
    "film_type",
    "genres",
    "age_restriction",
    "production_country",
    "director",
)


def rating() -> Column:
    """Parse a string such as ``7.2`` or ``62%`` into a rating out of ten; null for any other format."""
    text = strip("ratings")
    number = F.regexp_extract(text, rf"\A({UNSIGNED_DECIMAL})%?\z", 1).try_cast(
        "double"
    )
    return number / F.when(text.endswith("%"), 10).otherwise(1)


def support() -> Column:
    """Return the sum of a film's refundable and non-refundable state support."""
    return fill_null("refundable_support", 0.0) + fill_null(
        "nonrefundable_support", 0.0
    )


def is_overfunded() -> Column:
    """Return whether support exceeds the budget. The budget includes support, so such a record is invalid."""
    return fill_null(support() > F.col("budget"), False)


def parse_register(films: DataFrame) -> DataFrame:
    """Drop overfunded records and parse numeric fields and primary credits from their string columns."""
    licence_text = strip("pu_number")
    licence = F.when(matches(licence_text, LICENCE_NUMBER_PATTERN), licence_text).cast(
        "bigint"
    )
    is_supported = F.isnotnull("budget") & F.isnotnull("financing_source")
    return films.filter(~is_overfunded()).select(
        "row_no",
        fill_null(licence, NO_LICENCE).alias("licence"),
        F.year("show_start_date").alias("year"),
        rating().alias("rating"),
        first_number("age_restriction").alias("age"),
        *(
            fill_null(first_item(column), UNKNOWN).alias(f"main_{role}")
            for role, column in CREDIT_LIST_COLUMNS.items()
        ),
        support().alias("support"),
        F.when(is_supported, ratio_or_zero(support(), "budget")).alias("support_share"),
        F.isnotnull("box_office").alias("shown"),
    )


@job
def clean_film_files(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Parse the register's CSV files into typed columns, reporting non-numeric values and dropped rows."""
    store = VersionedStore(spark, out_dir)
    films = checkpoint(read_csv(spark, paths, FILMS, multiline=multiline))
    store.write_table(
        "films_non_numeric", unparsable_values(films, NUMBER_FORMATS, "row_no")
    )
    dropped = films.filter(is_overfunded()).select(
        "row_no", "title", "budget", support().alias("support")
    )
    store.write_table("films_dropped", dropped)
    return parse_register(films)


@job
def films_hierarchical_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing budgets, then ratings, from progressively coarser groups of similar films."""
    films = read_table(spark, data_dir, "films").select(
        "row_no",
        "budget",
        rating().alias("rating"),
        *(squeeze(name).alias(name) for name in SIMILARITY_COLUMNS),
    )
    films = fill_from_coarser_groups(films, "budget", SIMILARITY_COLUMNS)
    films = fill_from_coarser_groups(films, "rating", ["budget", *SIMILARITY_COLUMNS])
    return films.select("row_no", "budget", "rating")


@job
def non_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence number and rating values that cannot be parsed as numbers."""
    return unparsable_values(
        read_table(spark, data_dir, "films"), NUMBER_FORMATS, "row_no"
    )


@job
def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate licence number, distinguishing exact duplicates from conflicts."""
    films = read_table(spark, data_dir, "films").withColumn(
        "licence", strip("pu_number")
    )
    return find_duplicate_key_rows(films, "licence", "row_no")
