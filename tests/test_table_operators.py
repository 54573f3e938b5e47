"""Tests for ordering, quantiles, joins, imputation and reshaping against pandas or hand-computed results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import (
    aggregates,
    columns,
    duplicates,
    impute,
    joins,
    ordering,
)
from tablewright.operators.encoding import OrdinalEncoder
from tablewright.operators.quantiles import MAX_LARGE_GROUPS, Quantile, aggregate
from tablewright.operators.scaling import Scaler, log_transform_skewed
from tablewright.operators.validation import ColumnRule, validate_files
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with about half of the rows in one group and many tied values."""
    rng = np.random.default_rng(0)
    groups = np.where(rng.random(600) < 0.5, 0, rng.integers(1, 40, 600))
    return pd.DataFrame(
        {"id": np.arange(600), "g": groups, "x": rng.integers(0, 90, 600) / 7}
    )


def test_row_numbers_and_running_totals_across_partitions(spark, skewed):
    df = spark.createDataFrame(skewed)
    order_by = [F.desc("x"), "id"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = (
            ordering.number_rows(df, order_by, ["g"]).toPandas().sort_values("id")
        )
        totals = (
            ordering.running_totals(df, order_by, {"so_far": F.col("id")}, ["g"])
            .toPandas()
            .sort_values("id")
        )
    groups = skewed.sort_values(["x", "id"], ascending=[False, True]).groupby("g")["id"]
    assert list(numbered.position) == list(groups.cumcount().sort_index() + 1)
    assert list(numbered.position_total) == list(groups.transform("size").sort_index())
    assert list(totals.so_far) == list(groups.cumsum().sort_index())


def test_top_per_group_is_consistent_across_window_limit_threshold(spark, skewed):
    df = spark.createDataFrame(skewed)
    expected = collect_sorted_rows(ordering.top_per_group(df, ["x", "id"], 7, ["g"]))
    with settings(spark, {ordering.WINDOW_LIMIT_THRESHOLD: "3"}):
        assert (
            collect_sorted_rows(ordering.top_per_group(df, ["x", "id"], 7, ["g"]))
            == expected
        )


def test_quantiles_are_exact(spark, skewed, any_size):
    probabilities = {"least": 0, "low": 0.13, "middle": 0.5, "most": 1}
    measures = {
        name: Quantile("x", probability) for name, probability in probabilities.items()
    }
    measures |= {"n": F.count("*"), "id": Quantile("id")}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = (
            aggregate(spark.createDataFrame(skewed), ["g"], measures)
            .toPandas()
            .set_index("g")
            .sort_index()
        )
    for name, probability in probabilities.items():
        assert np.allclose(actual[name], skewed.groupby("g").x.quantile(probability))
    assert list(actual.n) == list(skewed.groupby("g").size())
    assert list(actual.id) == list(skewed.groupby("g").id.median())


def test_quantiles_when_max_large_groups_is_exceeded(spark):
    num_groups = MAX_LARGE_GROUPS + 1
    df = spark.range(7 * num_groups).select(
        F.floor(F.col("id") / 7).alias("g"), F.col("id").alias("x")
    )
    with settings(spark, LARGE_DATA_CONF):
        medians = dict(aggregate(df, ["g"], {"median": Quantile("x")}).collect())
    assert medians == {group: 7 * group + 3 for group in range(num_groups)}


def test_quantiles_handle_null_keys_and_empty_input(table, any_size):
    df = table(
        [(None, float(n)) for n in range(8)] + [("empty", None), (None, None)],
        "g string, x double",
    )
    assert collect_sorted_rows(aggregate(df, ["g"], {"median": Quantile("x")})) == [
        ("empty", None),
        (None, 3.5),
    ]
    assert collect_sorted_rows(
        aggregate(df.where("x > 99"), [], {"median": Quantile("x")})
    ) == [(None,)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000000", True), ("100", False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, limit, is_broadcast):
    with settings(
        spark,
        {
            joins.MAX_BROADCAST_BYTES: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joins.join_lookup(
            spark.range(1000), joins.broadcast_if_small(spark.range(50)), ["id"]
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, capsys):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_joins_are_null_safe(table):
    left_df = table([(1, "a"), (None, "b")], "k int, l string")
    right_df = table([(None, 5), (2, 6)], "k int, r int")
    assert collect_sorted_rows(joins.join_lookup(left_df, right_df, ["k"], "full")) == [
        (1, "a", None),
        (2, None, 6),
        (None, "b", 5),
    ]
    assert collect_sorted_rows(joins.tagged_union({"x": left_df, "y": right_df})) == [
        ("x", 1),
        ("x", None),
        ("y", 2),
        ("y", None),
    ]


def test_coarser_group_imputation_includes_previously_imputed_values(table, any_size):
    observed_rows = [("a", "p", 1.0), ("a", "q", 9.0), ("b", None, 20.0)]
    keys_to_impute = [
        ("a", "p"),
        ("a", "p"),
        ("a", "p"),
        ("a", "r"),
        ("b", None),
        ("c", "p"),
    ]
    df = table(
        observed_rows + [(*keys, None) for keys in keys_to_impute],
        "broad string, narrow string, x double",
    )
    actual = set(
        collect_sorted_rows(
            impute.fill_from_coarser_groups(df, "x", ["broad", "narrow"])
        )
    )
    assert actual == {*observed_rows, ("a", "r", 1.0), ("c", "p", 1.0)}


def test_most_frequent_breaks_ties_by_smallest_value(table):
    df = table(
        [(1, "b", 7), (1, "a", 7), (1, None, 3), (1, None, 3), (1, None, 7)],
        "g int, word string, n int",
    )
    assert collect_sorted_rows(aggregates.most_frequent(df, ["word", "n"], ["g"])) == [
        (1, "a", 0.5, 7, 0.6)
    ]


def test_first_per_key_preserves_nulls(table):
    df = table(
        [("a", 2, 5.0), ("a", 1, None), ("b", 3, 1.0)], "key string, line int, x double"
    )
    deduplicated_df = duplicates.first_per_key(df, ["key"], "line")
    assert collect_sorted_rows(deduplicated_df) == [("a", 1, None, 2), ("b", 3, 1.0, 1)]
    assert collect_sorted_rows(
        duplicates.summarize_duplicates(deduplicated_df, "copies")
    ) == [(3, 1, pytest.approx(100 / 3))]


def test_columns_are_normalised_and_nulls_filled_by_type(table):
    df = table([(None, " x  y "), (1, None)], "FuelType int, `Star color` string")
    cleaned_df = columns.fill_nulls_by_kind(
        columns.map_text_columns(df.toDF(*map(columns.snake_case, df.columns)))
    )
    assert cleaned_df.columns == ["fuel_type", "star_color"]
    assert collect_sorted_rows(cleaned_df) == [(-1, "x y"), (1, "unknown")]


def test_scaling_handles_constant_and_all_null_columns(table):
    train_df = table([(0.1, None)] * 9, "constant double, empty double").repartition(4)
    scaler = Scaler.fit(train_df, ["constant", "empty"])
    test_df = table([(0.6, 1.0)], "constant double, empty double")
    scaled_columns = map(
        scaler.scaled,
        ["constant", "constant", "empty"],
        ["standard", "minmax", "robust"],
    )
    assert tuple(test_df.select(*scaled_columns).first()) == pytest.approx(
        (0.5, 0.5, None)
    )
    assert log_transform_skewed(train_df, ["constant", "empty"]) == {}


def test_unseen_categories_are_encoded_as_unknown(table, any_size):
    encoder = OrdinalEncoder.fit(table(zip(["b", "a", "Z", "b"]), "c string"), ["c"])
    test_df = table(zip(["Z", "b", "new", None]), "c string")
    encoded_df = encoder.one_hot(
        encoder.ordinal(test_df, {"c": "code"}), {"c": "flags"}
    )
    assert collect_sorted_rows(encoded_df) == [
        ("Z", 0, [0, 0]),
        ("b", 2, [0, 1]),
        ("new", -1, [0, 0]),
        (None, -1, [0, 0]),
    ]


def test_file_is_rejected_if_any_row_is_invalid(table, any_size):
    rules = {
        "x": ColumnRule(low=0, high=1),
        "id": ColumnRule(required=True),
        "sex": ColumnRule(allowed=("f", "m")),
    }
    records = [("good", 1, 1.0, None), ("bad", 2, 0.0, "f"), ("bad", None, 1.2, "F")]
    validated_df = validate_files(
        table(records, "file string, id int, x double, sex string"), rules, "file"
    )
    expected = [("bad", "", False), ("bad", "id,sex,x", False), ("good", "", True)]
    assert (
        collect_sorted_rows(validated_df.select("file", "reasons", "file_accepted"))
        == expected
    )
