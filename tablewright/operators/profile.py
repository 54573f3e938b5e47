"""Data profiling: missing values, value distributions and unparsable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    StringType,
    StructField,
)

from tablewright.functions.numbers import sum_columns, fill_null, total
from tablewright.functions.rules import first_match
from tablewright.functions.strings import matches, strip
from tablewright.operators.columns import kind_of
from tablewright.operators.joins import join_lookup
from tablewright.operators.ordering import running_totals
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.operators.reshape import melt
from tablewright.sources.tables import literal_table

MAX_MISSING_FRACTION = 0.4
MAX_DISCRETE_VALUES = 20
QUARTILES = (25, 50, 75)
# An HLL sketch with 2^14 registers has about 0.8% error; a quantile accuracy of 2000 gives 0.05% rank error.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000


def _is_missing(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return value.isNull() | (value == "")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def missing_values(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` and ``missing_share`` for each column containing nulls, NaNs or empty strings."""
    counts = F.array(*(F.count_if(_is_missing(field)) for field in df.schema))
    wide_df = df.agg(
        F.count("*").alias("n_rows"),
        F.map_from_arrays(F.lit(df.columns), counts).alias("counts"),
    )
    long_df = wide_df.select(
        F.explode("counts").alias("column_name", "n_missing"), "n_rows"
    )
    return long_df.filter("n_missing > 0").withColumn(
        "missing_share", F.col("n_missing") / F.col("n_rows")
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row with the counts of columns, rows, duplicate rows, incomplete rows and missing values."""
    n_missing = sum_columns(_is_missing(field).cast("int") for field in df.schema)
    row_count = F.col("_copies")
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return distinct.agg(
        F.lit(len(df.columns)).alias("n_columns"),
        total(row_count).alias("n_rows"),
        total(row_count - 1).alias("repeated_rows"),
        total(F.when(n_missing > 0, row_count)).alias("incomplete_rows"),
        total(n_missing * row_count).alias("missing_cells"),
    )


def missing_per_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count missing values, non-missing values and all-missing rows in ``columns`` for each incomplete group."""
    n_missing = sum_columns(
        _is_missing(df.schema[name]).cast("int") for name in columns
    )
    group_counts = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.sum(n_missing).alias("missing"),
        F.sum(len(columns) - n_missing).alias("filled"),
        F.count_if(n_missing == len(columns)).alias("all_missing"),
    )
    return group_counts.filter("missing > 0")


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing count, exact distinct count, ``kind`` and ``sparse`` flag."""

    def normalize_value(field: StructField) -> Column:
        # Adding zero turns -0.0 into 0.0; otherwise they would be distinct values once cast to string.
        value = (
            F.col(field.name) + 0
            if isinstance(field.dataType, FractionalType)
            else F.col(field.name)
        )
        return F.when(~_is_missing(field), value)

    long_df = melt(
        df, {field.name: normalize_value(field) for field in df.schema}, kind="string"
    )
    value_counts = long_df.groupBy("column_name", "value").count()
    counts = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        total(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )
    types = [(field.name, kind_of(field.dataType)) for field in df.schema]
    types_df = literal_table(df.sparkSession, types, "column_name string, type string")
    is_numeric = F.col("type") == "number"
    is_text = F.col("type") == "text"
    n_distinct = F.col("n_distinct")
    kind_rules = [
        (is_numeric & (n_distinct > MAX_DISCRETE_VALUES), "continuous"),
        (is_numeric, "discrete"),
        (is_text & (n_distinct > 2), "multi"),
        (is_text & (n_distinct == 2), "binary"),
        (is_text, "constant"),
    ]
    missing_fraction = F.try_divide("n_missing", "n_rows")
    return (
        types_df.join(counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "n_rows",
            "n_missing",
            missing_fraction.alias("missing_share"),
            "n_distinct",
            first_match(kind_rules, F.col("type")).alias("kind"),
            fill_null(missing_fraction > MAX_MISSING_FRACTION, False).alias("sparse"),
        )
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per group and column."""
    measures = {
        "n": F.count("value"),
        "mean": F.avg("value"),
        "std": F.stddev("value"),
        "min": F.min("value"),
        **{
            f"p{percentile:02d}": Quantile("value", percentile / 100)
            for percentile in percentiles
        },
        "max": F.max("value"),
    }
    return aggregate(melt(df, columns, by), [*by, "column_name"], measures)


def upper_whisker(lower_quartile: Column, upper_quartile: Column) -> Column:
    """Return the upper outlier threshold of a box plot, Q3 + 1.5 * IQR."""
    return upper_quartile + 1.5 * (upper_quartile - lower_quartile)


def describe_with_whisker(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = QUARTILES,
) -> DataFrame:
    """Extend :func:`describe` with the upper whisker of a box plot and the number of values above it."""
    keys = [*by, "column_name"]
    whisker = upper_whisker(F.col("p25"), F.col("p75"))
    summary = describe(df, columns, by, sorted({*percentiles, 25, 75})).withColumn(
        "upper_whisker", whisker
    )
    value_counts = join_lookup(
        melt(df, columns, by).groupBy(*keys, "value").count(), summary, keys
    )
    n_outliers = total(F.when(F.col("value") > F.col("upper_whisker"), F.col("count")))
    return value_counts.groupBy(*summary.columns).agg(
        n_outliers.alias("n_above_whisker")
    )


def approximate_profile(
    df: DataFrame, numeric_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute each column's non-null count, approximate distinct count and approximate quartiles in one scan.

    ``numeric_exprs`` maps each column that needs quartiles to a numeric expression. Only fixed-size sketches
    are shuffled, one set per task.
    """

    def build_column_stats(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_exprs:
            probabilities = [percentile / 100 for percentile in QUARTILES]
            quartiles = F.percentile_approx(
                numeric_exprs[name].cast("double"), probabilities, QUANTILE_ACCURACY
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_filled"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
            *(
                F.get(quartiles, index).alias(f"p{percentile}")
                for index, percentile in enumerate(QUARTILES)
            ),
        )

    return df.agg(F.array(*map(build_column_stats, df.columns)).alias("lines")).select(
        F.inline("lines")
    )


def unparsable_values(
    df: DataFrame, patterns: Mapping[str, str], order_col: str
) -> DataFrame:
    """Return the count and first occurrence of each stripped value that does not match its column's pattern."""
    long_df = melt(
        df, {name: strip(name) for name in patterns}, [order_col], kind="string"
    )
    is_valid = first_match(
        (F.col("column_name") == name, matches("value", patterns[name]))
        for name in patterns
    )
    invalid_values = long_df.filter(~is_valid).groupBy("column_name", "value")
    return invalid_values.agg(
        F.count("*").alias("n_rows"), F.min(order_col).alias(f"first_{order_col}")
    )


def domain_value_counts(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Return value counts for every integer in [``low``, ``high``], even if absent, and for out-of-range values."""
    observed = df.select(
        F.col(column).alias("value"), F.lit(1).alias("n_rows")
    ).dropna()
    expected = df.sparkSession.range(low, high + 1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    counts = (
        observed.union(expected).groupBy("value").agg(F.sum("n_rows").alias("n_rows"))
    )
    status_rules = [
        (~F.col("value").between(low, high), "unexpected"),
        (F.col("n_rows") > 0, "present"),
    ]
    return running_totals(counts, ["value"], {"so_far": F.col("n_rows")}).select(
        "value",
        "n_rows",
        first_match(status_rules, "absent").alias("status"),
        F.try_divide("so_far", "so_far_total").alias("cumulative_share"),
    )
