"""Pearson correlations and univariate feature selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.functions.numbers import clip, nan_to_null, fill_null, total, varies
from tablewright.functions.rules import first_match
from tablewright.operators.moments import co_moments
from tablewright.operators.ordering import report_rank
from tablewright.operators.reshape import melt
from tablewright.sources.tables import literal_table

STRONG_CORRELATION = 0.9
# Minimum absolute correlation for each strength label.
STRENGTH_THRESHOLDS = {
    "very strong": 0.8,
    "strong": 0.6,
    "moderate": 0.4,
    "weak": 0.2,
    "very weak": 0.0,
}
# A fraction of unexplained variance below this is rounding error, so the fit is treated as perfect.
PERFECT_FIT_TOLERANCE = 1e-14


def _pearson(sp: Column, ss_a: Column, ss_b: Column) -> Column:
    return clip(nan_to_null(F.try_divide(sp, F.sqrt(ss_a) * F.sqrt(ss_b))), -1.0, 1.0)


def strength(r: ColumnOrName) -> Column:
    """Return the strength label for a correlation, or null if ``r`` is null."""
    return first_match(
        (F.abs(r) >= threshold, name) for name, threshold in STRENGTH_THRESHOLDS.items()
    )


def pair_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair over the ``n`` rows where both are non-null.

    ``r`` is null if either column is constant. ``strong`` flags pairs whose absolute correlation exceeds
    ``threshold``.
    """
    names = sorted(columns)
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pairs_df = literal_table(
        df.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )
    r = _pearson(F.col("sp"), F.col("ss_a"), F.col("ss_b"))
    return pairs_df.join(co_moments(df, names), ["a", "b"], "left").select(
        "feature_a",
        "feature_b",
        fill_null("n", 0).alias("n"),
        r.alias("r"),
        fill_null(F.abs(r) > threshold, False).alias("strong"),
    )


def target_correlations(
    df: DataFrame, features: Sequence[str] | Mapping[str, Column], target: str
) -> DataFrame:
    """Compute Pearson's ``r`` between each feature and the target over the ``n`` rows where both are non-null."""
    r = _pearson(
        F.regr_sxy(target, "value"),
        F.regr_sxx(target, "value"),
        F.regr_syy(target, "value"),
    )
    both_present = F.col("value").isNotNull() & F.col(target).isNotNull()
    both_vary = varies(F.when(both_present, F.col("value"))) & varies(
        F.when(both_present, F.col(target))
    )
    by_feature = melt(df, features, [target], "feature").groupBy("feature")
    return by_feature.agg(
        F.count_if(both_present).alias("n"), F.when(both_vary, r).alias("r")
    )


def regression_f_scores(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's univariate linear regression F-statistic, or null if undefined."""
    r_squared = F.col("r") * F.col("r")
    is_defined = (F.col("n") >= 3) & (1 - r_squared > PERFECT_FIT_TOLERANCE)
    score = F.when(
        is_defined, F.try_divide((F.col("n") - 2) * r_squared, 1 - r_squared)
    )
    return target_correlations(df, features, target).select(
        "feature", "n", score.alias("f_score")
    )


def class_f_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's one-way ANOVA F-statistic across classes, or null if undefined."""
    long_df = melt(df, features, [label], "feature")
    value = F.when(F.col(label).isNotNull(), F.col("value"))
    class_stats_df = long_df.groupBy("feature", label).agg(
        F.count(value).alias("size"),
        F.avg(value).alias("mean"),
        F.when(varies(value), F.var_pop(value)).alias("variance"),
    )
    size = F.col("size")
    window = Window.partitionBy("feature")
    grand_mean = F.try_divide(
        F.sum(size * F.col("mean")).over(window), F.sum(size).over(window)
    )
    class_stats_df = class_stats_df.withColumn("overall", grand_mean)
    n, k = total(size), F.count("mean")
    ms_between = F.try_divide(
        F.sum(size * (F.col("mean") - F.col("overall")) ** 2), k - 1
    )
    ms_within = F.try_divide(F.sum(size * F.col("variance")), n - k)
    score = nan_to_null(F.try_divide(ms_between, ms_within))
    return class_stats_df.groupBy("feature").agg(n.alias("n"), score.alias("f_score"))


def select_k_best(scores_df: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Add each feature's ``rank`` by descending ``f_score`` and flag the top ``k`` as ``selected``."""
    ranked_df = scores_df.withColumn(
        "rank", report_rank(F.desc_nulls_last("f_score"), "feature", by=by)
    )
    return ranked_df.withColumn(
        "selected", (F.col("rank") <= k) & F.col("f_score").isNotNull()
    )


def features_by_score(scores_df: DataFrame) -> list[str]:
    """Return feature names sorted by descending ``f_score``."""
    return [
        row.feature
        for row in sorted(
            scores_df.collect(), key=lambda row: (-(row.f_score or 0), row.feature)
        )
    ]
