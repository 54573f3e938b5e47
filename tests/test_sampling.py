"""Tests that sampling, splitting and class balancing give exact sizes and ignore row order and partitioning."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewright.operators.sampling import (
    add_resampling_counts,
    sample_rows,
    stratified_split,
)
from tablewright.plans.accidents.risk import stratified_split_folds
from tablewright.plans.heart.measures import class_rebalance
from tablewright.plans.marketing.inspection import random_sample
from tablewright.sources.tables import read_table
from tests.support import collect_sorted_rows, settings


def test_sample_is_subset_independent_of_row_order(spark, odd_data):
    messages = read_table(spark, odd_data, "messages")
    sample = collect_sorted_rows(random_sample(spark, odd_data))
    assert len(sample) == 5
    assert Counter(sample) <= Counter(collect_sorted_rows(messages))
    assert (
        collect_sorted_rows(sample_rows(messages.repartition(5, "event"), 5, seed=20))
        == sample
    )
    assert collect_sorted_rows(sample_rows(messages, 5, seed=21)) != sample


def test_duplicate_rows_are_sampled_independently(spark, table):
    df = spark.range(3000).select(F.when(F.col("id") >= 1000, F.col("id")).alias("x"))
    assert 70 < collect_sorted_rows(sample_rows(df, 300, seed=1)).count((None,)) < 130
    assert collect_sorted_rows(
        sample_rows(table(zip([7, 7, 8]), "x int"), 5, seed=1)
    ) == [(7,), (7,), (8,)]
    assert collect_sorted_rows(sample_rows(table([], "x int"), 5, seed=1)) == []


def test_split_sizes_folds_and_weights(spark, data):
    parties = stratified_split_folds(spark, data).toPandas()
    train_df = parties[parties.split == "train"]
    for _, group in parties.groupby("at_fault"):
        sizes = group.split.value_counts()
        folds = group.fold.value_counts()
        assert (sizes["test"], sizes["validation"]) == (
            len(group) // 20,
            (len(group) - len(group) // 20) // 4,
        )
        assert (
            sorted(folds.index) == [1, 2, 3, 4, 5]
            and np.ptp(folds) <= 1
            and folds.sum() == sizes["train"]
        )
        assert np.allclose(group.weight.dropna(), len(train_df) / (2 * sizes["train"]))
    assert parties.weight.count() == len(train_df)
    assert abs(parties.party_id.corr(parties.split == "train")) < 0.05


def test_rebalanced_classes_have_equal_sizes(spark, odd_data):
    patients = class_rebalance(spark, odd_data).toPandas()
    classes = patients.groupby("heart_attack_risk")
    assert set(classes.under_copies.sum()) == {classes.size().min()}
    assert set(classes.over_copies.sum()) == {classes.size().max()}
    assert (
        set(patients.under_copies) == {0, 1}
        and patients.over_copies.min() == 1
        and patients.over_copies.max() > 3
    )


def test_assignments_are_independent_of_partitioning(spark):
    def collect_assignments(num_partitions: int) -> tuple:
        df = spark.range(0, 300, 1, num_partitions).withColumn(
            "label", (F.col("id") % 4 == 0).cast("int")
        )
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            split_df = stratified_split(
                df, ["id"], "label", seed=1, test=0.1, validation=0.2
            )
            return collect_sorted_rows(split_df), collect_sorted_rows(
                add_resampling_counts(df, ["id"], "label", seed=1)
            )

    assert collect_assignments(2) == collect_assignments(7)
