"""Numeric column scaling with statistics that are fitted once and applied to any DataFrame."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import clip, nan_to_null, fill_null, varies
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.sources import filesystem

METHODS = ("standard", "robust", "minmax")
MAX_SKEWNESS = 1.0


def _scaling_statistics(column: str, method: str) -> tuple[Column | Quantile, ...]:
    """Return the ``(centre, low, high)`` aggregates for a column, where the scale is ``high - low``."""
    if method == "robust":
        return Quantile(column), Quantile(column, 0.25), Quantile(column, 0.75)
    if method == "minmax":
        return F.min(column), F.min(column), F.max(column)
    return (
        F.avg(column),
        F.lit(0.0),
        F.when(varies(column), F.stddev_pop(column)).otherwise(0.0),
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler that stores the centre and scale for each column and scaling method.

    'standard' uses the mean and population standard deviation, 'robust' the exact median and interquartile
    range, and 'minmax' the minimum and maximum, clipping scaled values to [0, 1].
    """

    parameters: Mapping[str, Mapping[str, Sequence[float]]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        methods: Sequence[str] = METHODS,
    ) -> Scaler:
        """Compute the scaling statistics from the non-null training values."""
        aggregations = {
            f"{column}_{method}_{index}": statistic
            for column, method in product(columns, methods)
            for index, statistic in enumerate(_scaling_statistics(column, method))
        }
        stats = aggregate(train_df, [], aggregations).first()
        parameters = defaultdict(dict)
        for column, method in product(columns, methods):
            centre, low, high = (
                stats[f"{column}_{method}_{index}"] for index in range(3)
            )
            if centre is not None:
                parameters[column][method] = (float(centre), float(high - low))
        return cls(dict(parameters))

    def scaled(self, column: str, method: str) -> Column:
        """Return the scaled column, or null if it had no training values. A scale of 0 is treated as 1."""
        if column not in self.parameters:
            return F.lit(None).cast("double")
        centre, scale = self.parameters[column][method]
        value = (F.col(column) - centre) / (scale or 1.0)
        return clip(value) if method == "minmax" else value

    def varies(self, column: str, method: str) -> bool:
        """Return whether the column has a non-zero fitted scale."""
        return column in self.parameters and self.parameters[column][method][1] != 0

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted statistics to a directory as JSON."""
        filesystem.write_text(
            spark, f"{directory}/scaler.json", json.dumps(self.parameters)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        return cls(json.loads(filesystem.read_text(spark, f"{directory}/scaler.json")))


def log_transform_skewed(
    df: DataFrame, columns: Sequence[str], threshold: float = MAX_SKEWNESS
) -> dict[str, Column]:
    """Return ``log_<column>`` = ln(1 + value) for columns whose absolute population skewness exceeds ``threshold``.

    Nulls and values at or below -1 map to 0.
    """
    skewness = df.agg(
        *(F.when(varies(name), nan_to_null(F.skewness(name))) for name in columns)
    ).first()
    skewed_columns = [
        name
        for name, value in zip(columns, skewness, strict=True)
        if abs(value or 0) > threshold
    ]
    return {f"log_{name}": fill_null(F.log1p(name), 0.0) for name in skewed_columns}
