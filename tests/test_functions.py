"""Edge-case tests for column expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions import chance, lists, numbers, rules, strings


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def run(expression, values, dtype="string"):
        return [
            row[0]
            for row in table(zip(values), f"x {dtype}").select(expression).collect()
        ]

    return run


def test_squeeze_and_strip_handle_all_whitespace(evaluate):
    texts = [" a \t b\n", "a b", "a  b c", " ", "", None]
    assert evaluate(strings.squeeze("x"), texts) == [
        "a b",
        "a b",
        "a b c",
        "",
        "",
        None,
    ]
    assert evaluate(strings.strip("x"), texts) == [
        "a \t b",
        "a b",
        "a  b c",
        "",
        "",
        None,
    ]


def test_full_match_rejects_trailing_newline(evaluate):
    assert evaluate(
        strings.matches("x", strings.UNSIGNED_INTEGER), ["12", "12\n", "١٢", ""]
    ) == [True, False, False, False]


def test_first_number_and_first_item(evaluate):
    assert evaluate(
        strings.first_number("x"), ["«16+» or 18", "none", "9" * 12, "007"]
    ) == [16, None, None, 7]
    assert evaluate(strings.first_item("x"), [" Ann  Lee , Bob", "", ",Bob", None]) == [
        "Ann Lee",
        "",
        "",
        None,
    ]


def test_names_are_split_at_first_capital(evaluate):
    names = ["посёлок городского типа Красный Бор", "Пушкин", "без имени"]
    assert evaluate(strings.from_first_capital("x"), names) == [
        "Красный Бор",
        "Пушкин",
        "без имени",
    ]
    assert evaluate(strings.before_first_capital("x"), names) == [
        "посёлок городского типа",
        "",
        "без имени",
    ]


def test_list_literals(evaluate):
    long_path = "[" + ", ".join(["'5'"] * 20_000) + "]"
    without_valid_ids = ["[]", "['7', '24", "['1234567890']", None]
    texts = [
        "['7', '243', None]",
        "[None,'4']",
        "['7', 'x9', '']",
        *without_valid_ids,
        long_path,
    ]
    items = lists.parse_list_literal("x")
    assert evaluate(lists.first_id(items), texts) == [
        7,
        None,
        7,
        None,
        None,
        None,
        None,
        5,
    ]
    assert evaluate(lists.last_id(items), texts) == [
        243,
        4,
        7,
        None,
        None,
        None,
        None,
        5,
    ]


def test_array_aggregates_skip_nulls(evaluate):
    arrays = [[1.0, None, 2.5], [None], [], None]
    assert evaluate(lists.list_sum("x"), arrays, "array<double>") == [3.5, 0, 0, 0]
    assert evaluate(lists.list_count("x"), arrays, "array<double>") == [2, 0, 0, 0]
    assert evaluate(
        lists.list_sum(lists.elements_at("x", [3, 7])), arrays, "array<double>"
    ) == [2.5, 0, 0, 0]
    assert evaluate(
        lists.list_count(lists.elements_at("x", [])), arrays, "array<double>"
    ) == [0, 0, 0, 0]


def test_finite_vectors(evaluate):
    vectors = [[1.0, 0.0], [1.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    assert evaluate(lists.is_finite_vector("x", 2), vectors, "array<float>") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_numeric_functions_handle_null_and_invalid_values(evaluate):
    assert evaluate(numbers.clip("x"), [-1.0, 0.5, 2.0, None], "double") == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(
        numbers.ratio_or_zero(F.lit(1), "x"), [4.0, 0.0, None], "double"
    ) == [0.25, 0, 0]
    assert evaluate(
        numbers.finite_or_null("x"), [1.0, math.nan, math.inf], "double"
    ) == [1, None, None]
    assert evaluate(numbers.parse_decimal("x"), ["0,5", "0.25", "1,5e2", "n/a"]) == [
        0.5,
        0.25,
        150,
        None,
    ]


def test_cut_is_closed_on_the_right(evaluate):
    values = [0.0, 0.1, 20.0, 20.5, 41.0, None]
    edges = (0, 20, 40)
    assert evaluate(rules.cut("x", edges, "ab"), values, "double") == [
        None,
        "a",
        "a",
        "b",
        None,
        None,
    ]
    assert (
        evaluate(rules.cut("x", edges, "ab", include_lowest=True), values, "double")[0]
        == "a"
    )
    assert evaluate(rules.unit_bin("x"), values, "double") == [1, 1, 20, 21, 41, None]


def test_histogram_bins_are_closed_on_the_left(evaluate):
    bins = rules.histogram_bin("x", F.lit(0.0), F.lit(1.0), 10)
    assert evaluate(bins, [0.0, 0.3, 0.7, 0.99, 1.0, None], "double") == [
        1,
        4,
        8,
        10,
        10,
        None,
    ]


def test_first_matching_rule_takes_precedence(evaluate):
    classes = {"car": "vehicle", "house": "property"}
    texts = ["house and car", "a house", "Car", None]
    assert evaluate(rules.classify_by_substring("x", classes), texts) == [
        "vehicle",
        "property",
        None,
        None,
    ]
    assert evaluate(rules.classify_by_prefix("x", classes, "other"), texts) == [
        "property",
        "other",
        "other",
        "other",
    ]
    assert evaluate(rules.recode("x", {"Car": "car"}), texts) == [
        "house and car",
        "a house",
        "car",
        None,
    ]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    samples = spark.range(20_000).select(
        *(chance.random_uniform(seed, "id").alias(f"seed_{seed}") for seed in (1, 2))
    )
    mean, correlation = samples.agg(F.avg("seed_1"), F.corr("seed_1", "seed_2")).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
