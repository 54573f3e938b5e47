"""Exact model evaluation metrics. Labels are 0 and 1, and ratios with a zero denominator evaluate to 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import clip, fill_null, ratio_or_zero, total, varies
from tablewright.functions.rules import first_match
from tablewright.operators.joins import join_lookup, union_all
from tablewright.operators.ordering import report_rank, running_totals, top_per_group
from tablewright.sources.tables import literal_table

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
THRESHOLD_PERCENTS = range(10, 90)
DEFAULT_THRESHOLD_PERCENT = 50
# Metrics within this tolerance of each other are treated as equal.
ZERO_TOLERANCE = 1e-12


def rmse(actual: str, predicted: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((F.col(actual) - F.col(predicted)) ** 2))


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return aggregates for row count, MAE, MSE, RMSE, max error, R2 and SMAPE. Both columns must be non-null."""
    error = F.abs(F.col(actual) - F.col(predicted))
    mse = F.avg(error * error)
    return [
        F.count("*").alias("n"),
        F.avg(error).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.max(error).alias("max_error"),
        F.when(varies(actual), 1 - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
        (
            100 * F.avg(ratio_or_zero(error, (F.abs(actual) + F.abs(predicted)) / 2))
        ).alias("smape"),
    ]


def evaluate_regression(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`regression_metrics` for each group."""
    return (
        df.dropna(subset=[actual, predicted])
        .groupBy(*by)
        .agg(*regression_metrics(actual, predicted))
    )


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives for each group."""
    actual = F.col(label) == 1
    predicted = F.col(prediction) == 1
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return df.groupBy(*by).agg(
        *(
            F.count_if(cell).alias(n)
            for n, cell in zip(CONFUSION_COLUMNS, cells, strict=True)
        )
    )


def classification_metrics(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    """Return standard confusion matrix metrics. F2 weights false negatives four times as much as false positives."""
    recall = ratio_or_zero(tp, tp + fn)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": recall,
        "f1": ratio_or_zero(2 * tp, 2 * tp + fn + fp),
        "f2": ratio_or_zero(5 * tp, 5 * tp + 4 * fn + fp),
        "balanced_accuracy": (recall + ratio_or_zero(tn, tn + fp)) / 2,
    }


def evaluate_class_predictions(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and :func:`classification_metrics` for each group."""
    return confusion_counts(df, label, prediction, by).withColumns(
        classification_metrics(*map(F.col, CONFUSION_COLUMNS))
    )


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    neg_metrics = classification_metrics(tn, fn, fp, tp)
    pos_metrics = classification_metrics(tp, fp, fn, tn)
    negatives, positives = tn + fp, tp + fn

    def build_row(
        name: str, neg_weight: Column, pos_weight: Column, support: Column
    ) -> Column:
        means = [
            ratio_or_zero(
                neg_weight * neg_metrics[m] + pos_weight * pos_metrics[m],
                neg_weight + pos_weight,
            ).alias(m)
            for m in ("precision", "recall", "f1")
        ]
        return F.struct(F.lit(name).alias("line"), *means, support.alias("support"))

    report_rows = F.array(
        build_row("0", F.lit(1), F.lit(0), negatives),
        build_row("1", F.lit(0), F.lit(1), positives),
        build_row("macro avg", F.lit(1), F.lit(1), negatives + positives),
        build_row("weighted avg", negatives, positives, negatives + positives),
    )
    return confusion_counts(df, label, prediction).select(
        F.inline(report_rows), pos_metrics["accuracy"].alias("accuracy")
    )


def compare_with_baselines(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Compare the model's metrics with those expected from most-frequent, stratified and uniform baselines."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    positives, negatives = tp + fn, fp + tn
    prevalence = ratio_or_zero(positives, positives + negatives)
    probabilities = {
        "most_frequent": (prevalence > 0.5).cast("double"),
        "stratified": prevalence,
        "uniform": F.lit(0.5),
    }
    baselines = F.map_from_arrays(
        F.lit(list(probabilities)), F.array(*probabilities.values())
    )
    p_pos = F.col("chance")
    p_neg = 1 - F.col("chance")
    model_metrics = classification_metrics(tp, fp, fn, tn)
    baseline_metrics = classification_metrics(
        p_pos * positives, p_pos * negatives, p_neg * positives, p_neg * negatives
    )
    report_rows = [
        F.struct(
            F.lit(m).alias("metric"),
            model_metrics[m].alias("model_value"),
            baseline_metrics[m].alias("baseline_value"),
        )
        for m in ("accuracy", "precision", "recall", "f1")
    ]
    difference = F.col("model_value") - F.col("baseline_value")
    verdict_rules = [
        (difference > ZERO_TOLERANCE, "better"),
        (difference < -ZERO_TOLERANCE, "worse"),
    ]
    return (
        confusion_counts(df, label, prediction)
        .select("*", F.explode(baselines).alias("baseline", "chance"))
        .select("baseline", F.inline(F.array(*report_rows)))
        .withColumn("difference", difference)
        .withColumn(
            "improvement_percent", F.try_divide(100 * difference, "baseline_value")
        )
        .withColumn("verdict", first_match(verdict_rules, "same"))
    )


def evaluate_ranking(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC (ties count as half), average precision and Brier score for each group.

    Rows are aggregated by distinct score, and the counts are then accumulated in descending score order.
    """
    score_counts = df.dropna(subset=[label, score]).groupBy(*by, score)
    score_counts = score_counts.agg(
        F.count_if(F.col(label) == 1).alias("_hits"),
        F.count_if(F.col(label) != 1).alias("_misses"),
    )
    pos_count, neg_count, tp, fp = map(F.col, ("_hits", "_misses", "tp", "fp"))
    curve = running_totals(
        score_counts, [F.desc(score)], {"tp": pos_count, "fp": neg_count}, by
    )
    n = total(pos_count + neg_count)
    positives = total(pos_count)
    negatives = total(neg_count)
    squared_error = pos_count * (1 - clip(score)) ** 2 + neg_count * clip(score) ** 2
    return curve.groupBy(*by).agg(
        n.alias("n"),
        positives.alias("positives"),
        F.try_divide(
            F.sum(neg_count * (tp - pos_count / 2)),
            positives.cast("double") * negatives,
        ).alias("roc_auc"),
        F.try_divide(F.sum(pos_count * (tp / (tp + fp))), positives).alias(
            "average_precision"
        ),
        F.try_divide(F.sum(squared_error), n).alias("brier"),
    )


def evaluate_classifier(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-group ranking metrics from ``probability`` and classification metrics from ``prediction``."""
    return join_lookup(
        evaluate_class_predictions(df, label, "prediction", by),
        evaluate_ranking(df, label, "probability", by),
        by,
    )


def precision_at_k(
    df: DataFrame, label: str, score: str, k: int, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of positives among each group's top ``k`` scores; ties go to the smaller ``key``."""
    top_k = top_per_group(df.dropna(subset=[label, score]), [F.desc(score), key], k, by)
    return top_k.groupBy(*by).agg(
        F.avg((F.col(label) == 1).cast("int")).alias(f"precision_at_{k}")
    )


def sweep_thresholds(
    df: DataFrame,
    label: str,
    score: str,
    max_missed: int,
    min_precision: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and metrics at thresholds from 10% to 89%, marking one per group as ``chosen``.

    A threshold is ``eligible`` if it has at most ``max_missed`` false negatives and meets ``min_precision``.
    The eligible threshold with the fewest false positives is chosen, with ties broken by highest F2 and then
    lowest threshold. If none is eligible, 50% is chosen. Scores are first bucketed by whole percent, so the
    sweep needs only one aggregation over the input.
    """
    rounded = F.round(clip(score) * 100)
    # Compare with the threshold itself, since floating-point error makes ``floor(score * 100)`` misbucket some scores.
    percent = (rounded - (F.col(score) < rounded / 100).cast("int")).alias("_percent")
    buckets = df.groupBy(*by, percent, (F.col(label) == 1).alias("_actual")).count()
    if not by:
        # Add a zero-count bucket so that empty input still produces a row per threshold.
        buckets = union_all(
            [buckets, literal_table(df.sparkSession, [(0,)], "count bigint")]
        )
    buckets = buckets.withColumn(
        "threshold_percent", F.explode(F.lit(list(THRESHOLD_PERCENTS)))
    )
    actual = F.col("_actual")
    predicted = F.col("_percent") >= F.col("threshold_percent")
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    counts = [
        total(F.when(cell, F.col("count"))).alias(n)
        for n, cell in zip(CONFUSION_COLUMNS, cells, strict=True)
    ]
    sweep = buckets.groupBy(*by, "threshold_percent").agg(*counts)
    sweep = sweep.withColumns(classification_metrics(*map(F.col, CONFUSION_COLUMNS)))

    is_eligible = (F.col("fn") <= max_missed) & (F.col("precision") >= min_precision)
    is_default = F.col("threshold_percent") == DEFAULT_THRESHOLD_PERCENT
    priority = first_match([(is_eligible, 1), (is_default, 2)], 3)
    rank = report_rank(priority, "fp", F.desc("f2"), "threshold_percent", by=by)
    return sweep.withColumns({"eligible": is_eligible, "chosen": rank == 1})


def apply_threshold(score: str, threshold: Column | float = 0.5) -> Column:
    """Return 1 if the score is at least the threshold, and 0 if it is lower or null."""
    return fill_null(F.col(score) >= threshold, False).cast("int")
