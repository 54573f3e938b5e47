"""Ordinal and one-hot encodings that are fitted once and can be applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.ordering import number_rows
from tablewright.operators.reshape import melt


@dataclass(frozen=True)
class OrdinalEncoder:
    """Maps each column's sorted distinct training values to a zero-based ``code``.

    The mapping is stored as a DataFrame and applied with joins, so column cardinality is not limited.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], kind: str = "string"
    ) -> OrdinalEncoder:
        """Assign codes to each column's distinct non-null values, sorted as the data type ``kind``."""
        categories_df = melt(train_df, columns, kind=kind).dropna().distinct()
        numbered_df = number_rows(categories_df, ["value"], ["column_name"])
        code = (F.col("position") - 1).cast("int").alias("code")
        return cls(broadcast_if_small(numbered_df.select("column_name", "value", code)))

    def ordinal(
        self, df: DataFrame, output_cols: Mapping[str, str], unknown: int = -1
    ) -> DataFrame:
        """Ordinal-encode each column into its output column, using ``unknown`` for null and unseen values."""
        for input_col, output_col in output_cols.items():
            codes_df = self.table.filter(F.col("column_name") == input_col).select(
                "value", "code"
            )
            df = join_lookup(df, codes_df.toDF(input_col, "_code"), [input_col])
            df = df.withColumn(output_col, fill_null("_code", unknown)).drop("_code")
        return df

    def one_hot(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """One-hot encode each column as an array in its output column, dropping the first category.

        Dropping the first avoids collinearity with a model's intercept. Unseen values encode as all zeros.
        """
        cardinalities = dict(self.table.groupBy("column_name").count().collect())
        df = self.ordinal(df, output_cols)
        for input_col, output_col in output_cols.items():
            repeated_codes = F.array_repeat(
                output_col, max(cardinalities.get(input_col, 0) - 1, 0)
            )
            df = df.withColumn(
                output_col,
                F.transform(
                    repeated_codes, lambda code, i: (code == i + 1).cast("int")
                ),
            )
        return df

    def save(self, folder: str) -> None:
        """Save the category mapping to a folder."""
        self.table.write.parquet(f"{folder}/categories")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OrdinalEncoder:
        """Load an encoder written by :meth:`save`."""
        return cls(spark.read.parquet(f"{folder}/categories"))
