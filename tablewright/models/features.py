"""Build MLlib feature vectors and training tables from DataFrame columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import finite_or_null, fill_null, total
from tablewright.functions.rules import first_match
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.ordering import number_rows
from tablewright.operators.reshape import melt
from tablewright.operators.sampling import held_out
from tablewright.operators.scaling import Scaler
from tablewright.session import checkpoint

# Categorical columns are one-hot encoded for linear models and target encoded for trees.
FEATURES = "features"
TREE_FEATURES = "tree_features"
LABEL = "label"
WEIGHT = "weight"
# Marks the validation rows that iterative estimators use for early stopping.
VALIDATION = "is_validation"
VALIDATION_SHARE = 0.2

MISSING = "missing"
# Target encoding smoothing: the weight of the global mean label, in rows.
PRIOR_ROWS = 5
# Minimum number of rows that justifies the overhead of a training task.
MIN_TASK_ROWS = 20_000
# Each task sends a model-sized aggregate on every iteration, and a hyperparameter search runs many fits at once.
# Beyond FEW_TASKS, partitions therefore grow to MAX_TASK_ROWS before more are added.
FEW_TASKS, MAX_TASK_ROWS = 4, 250_000


def nominal(column: Column, name: str, num_values: int) -> Column:
    """Attach nominal metadata to a zero-based category index, so MLlib skips the pass to count its values."""
    return column.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_values}}
    )


def vector_columns(df: DataFrame) -> list[str]:
    """Return the names of the MLlib vector columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, VectorUDT)]


@dataclass(frozen=True)
class FeatureEncoder:
    """Standardises numeric columns and encodes categorical columns using training set statistics.

    All training categories are stored in a lookup table applied by joins. Missing numeric values are imputed with the
    training mean. Unseen categories get an all-zero one-hot vector and the global mean label, so any row can be scored.
    """

    numeric: Sequence[str]
    vectors: Sequence[str]
    scaler: Scaler
    categories: DataFrame | None
    sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        vectors: Sequence[str] = (FEATURES,),
    ) -> FeatureEncoder:
        """Fit an encoder for ``vectors`` on training data. Target encoding requires ``label`` and ``fold`` columns."""
        numeric_df = df.select(*(finite_or_null(name).alias(name) for name in numeric))
        scaler = Scaler.fit(numeric_df, numeric, ["standard"])
        if not categorical:
            return cls(numeric, vectors, scaler, None, {})
        id_cols, encodings = (
            ([LABEL, "fold"], _target_encodings(df))
            if TREE_FEATURES in vectors
            else ([], F.lit(None))
        )
        melted_df = melt(
            df, {name: _category(name) for name in categorical}, id_cols, kind="string"
        )
        categories_df = melted_df.groupBy("column_name", "value").agg(
            encodings.alias("effects")
        )
        if FEATURES not in vectors:
            return cls(
                numeric,
                vectors,
                scaler,
                broadcast_if_small(categories_df),
                dict.fromkeys(categorical, 0),
            )
        categories_df = broadcast_if_small(
            number_rows(categories_df, ["value"], ["column_name"])
        )
        sizes = dict.fromkeys(categorical, 0) | dict(
            categories_df.groupBy("column_name").count().collect()
        )
        return cls(numeric, vectors, scaler, categories_df, sizes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vectors. Rows with a ``fold`` get out-of-fold target encodings to avoid label leakage."""
        result_df = df
        for name in self.sizes:
            lookup_df = self.categories.filter(F.col("column_name") == name).select(
                F.struct("*").alias(f"_{name}")
            )
            result_df = result_df.join(
                lookup_df, _category(name) == F.col(f"_{name}.value"), "left"
            )
        numeric_exprs = [self._standardised(name) for name in self.numeric]
        if TREE_FEATURES in self.vectors:
            fold = fill_null("fold", 0) if "fold" in df.columns else 0
            encoded = [
                fill_null(F.get(f"_{name}.effects", fold), F.col(f"_{name}.effects")[0])
                for name in self.sizes
            ]
            values = F.array(
                *numeric_exprs, *(fill_null(expr, 0.0) for expr in encoded)
            )
            result_df = result_df.withColumn(TREE_FEATURES, array_to_vector(values))
        if FEATURES in self.vectors:
            result_df = self._with_flags(result_df, numeric_exprs)
        return result_df.select(*df.columns, *self.vectors)

    def _standardised(self, name: str) -> Column:
        # Cast to float to drop rounding noise in sums, which depends on row order and would affect tied tree splits.
        return fill_null(
            finite_or_null(self.scaler.scaled(name, "standard").cast("float")), 0.0
        )

    def _with_flags(self, df: DataFrame, numeric_exprs: Sequence[Column]) -> DataFrame:
        scaled_cols = [f"_{name}_scaled" for name in self.numeric]
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in self.sizes] for suffix in ("code", "flags")
        )
        # Unseen categories get the last index, which OneHotEncoder maps to all zeros.
        index_exprs = (
            nominal(
                fill_null(F.col(f"_{name}.position") - 1, size),
                f"_{name}_code",
                size + 1,
            )
            for name, size in self.sizes.items()
        )
        df = df.withColumns(dict(zip(scaled_cols, numeric_exprs, strict=True))).select(
            "*", *index_exprs
        )
        if index_cols:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        return VectorAssembler(
            inputCols=scaled_cols + one_hot_cols, outputCol=FEATURES
        ).transform(df)

    @property
    def width(self) -> int:
        """The size of the ``features`` vector."""
        return len(self.numeric) + sum(self.sizes.values())

    def names(self, vector_col: str, indices: Sequence[int]) -> list[str]:
        """Return the feature names at the given indices of a vector column."""
        names = dict(enumerate([*self.numeric, *self.sizes]))
        if vector_col == FEATURES and self.sizes:
            offset, offset_cases = len(self.numeric) - 1, []
            for name, size in self.sizes.items():
                offset_cases.append((F.col("column_name") == name, offset))
                offset += size
            idx = first_match(offset_cases) + F.col("position")
            names_df = self.categories.filter(idx.isin(*indices)).select(
                idx, F.concat_ws("=", "column_name", "value")
            )
            names |= dict(names_df.collect())
        return [names[idx] for idx in indices]


def _category(name: str) -> Column:
    return fill_null(F.col(name).cast("string"), MISSING)


def _target_encodings(train_df: DataFrame) -> Column:
    """Build an aggregate of smoothed, mean-centred target encodings: over all rows, then excluding each fold."""
    global_mean, num_folds = train_df.agg(
        F.avg(LABEL), fill_null(F.max("fold"), 0)
    ).first()
    residuals = (
        F.when(F.col("fold") != fold, F.col(LABEL) - global_mean)
        for fold in range(num_folds + 1)
    )
    return F.array(
        *(
            (total(residual) / (F.count(residual) + PRIOR_ROWS)).cast("float")
            for residual in residuals
        )
    )


def build_training_table(
    df: DataFrame,
    key: Sequence[str],
    min_task_rows: int = MIN_TASK_ROWS,
    max_task_rows: int = MAX_TASK_ROWS,
    few_tasks: int = FEW_TASKS,
) -> DataFrame:
    """Repartition, sort and checkpoint the data deterministically, based only on its row count and unique key.

    Estimators that sample rows then produce the same model on any cluster and after executor loss. Checkpointing
    truncates the lineage, so the hundreds of passes in a hyperparameter search do not each carry the upstream plan.
    If there is no ``is_validation`` column, a random 20% of rows are marked for validation.
    """
    row_count = df.count()
    if not row_count:
        raise ValueError("There are no rows to learn from")
    if VALIDATION not in df.columns:
        df = df.withColumn(VALIDATION, held_out(key, VALIDATION_SHARE, "stopping"))
    num_partitions = min(
        math.ceil(row_count / min_task_rows),
        max(math.ceil(row_count / max_task_rows), few_tasks),
    )
    return checkpoint(
        df.repartition(num_partitions, *key).sortWithinPartitions(
            F.xxhash64(*key), *key
        )
    )


def ensure_nonempty_splits(df: DataFrame) -> DataFrame:
    """Use every row for both training and validation if either split is empty, as can happen with tiny datasets."""
    if df.select(VALIDATION).distinct().count() == 2:
        return df
    return df.withColumn(VALIDATION, F.explode(F.lit([False, True])))
