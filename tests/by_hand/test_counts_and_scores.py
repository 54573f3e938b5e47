"""Tests for the patient, borrower, accident, well, steel and photo label jobs."""

from __future__ import annotations

import math
from datetime import date, datetime

from tablewright.plans.accidents import counts
from tablewright.plans.credit.borrowers import credit_default_rates
from tablewright.plans.heart.measures import ranking_metrics, threshold_sweep
from tablewright.plans.heart.preprocessing import heart_preprocess
from tablewright.plans.photos.labels import label_domain_gaps
from tablewright.plans.steel import heats
from tablewright.plans.wells.profit import wells_break_even


def test_scaling_is_fitted_on_labelled_patients(spark, given, expect):
    rows = [
        (" MALE ", 0.2, 7.0, 0),
        ("1.0", 0.6, 3.0, 1),
        (None, math.nan, None, 0),
        ("Female", 0.9, 5.0, None),
    ]
    processed = heart_preprocess(
        spark, given("patients", "gender age diet heart_attack_risk", rows)
    )
    actual = processed.select("row_no", "gender_male", "age", "diet", "bmi")
    expect(
        actual, (0, 1, 0.75, 1, 0), (1, 1, 1, 0.5, 0), (2, 0, 0, 0, 0), (3, 0, 1, 0, 0)
    )


def test_score_equal_to_threshold_is_predicted_positive(spark, given, expect):
    rows = [(0.29, 0), (0.57, 1), (0.58, 1), (None, 1)]
    data_dir = given("patients", "systolic_blood_pressure heart_attack_risk", rows)
    sweep = threshold_sweep(spark, data_dir).filter(
        "threshold_percent IN (29, 58, 59) OR chosen"
    )
    actual = sweep.select("threshold_percent", "tp", "fp", "eligible", "chosen")
    expect(
        actual,
        (29, 2, 1, False, False),
        (30, 2, 0, True, True),
        (58, 1, 0, True, False),
        (59, 0, 0, False, False),
    )


def test_sweep_without_scores_returns_all_thresholds(spark, given, expect):
    sweep = threshold_sweep(spark, given("patients", "heart_attack_risk", [(1,)]))
    expect(
        sweep,
        *((percent, *[0] * 10, False, percent == 50) for percent in range(10, 90)),
    )


def test_ranking_metrics_give_ties_half_credit(spark, given, expect):
    rows = [
        (0.8, 0.5, 1),
        (0.4, None, 1),
        (0.4, None, 0),
        (-0.1, None, 0),
        (0.9, 0.9, None),
    ]
    expect(
        ranking_metrics(
            spark, given("patients", "age cholesterol heart_attack_risk", rows)
        ),
        ("age", 4, 2, 0.875, 5 / 6, 0.14, 0.5),
        ("cholesterol", 1, 1, None, 1, 0.25, 1),
        ("systolic_blood_pressure", 0, 0, None, None, None, None),
    )


def test_borrowers_are_cleaned_before_aggregation(spark, given, expect):
    rows = [
        (0, 0, "job", 30_000.9, "жилье и автомобиль", "HIGH", 1),
        (0, 0, "job", 30_000.1, "жилье и автомобиль", "high", 1),
        (20, 0, "job", 900_000.0, None, None, 1),
        (0, 0, "job", None, None, None, 0),
        (0, 0, None, None, "другое", None, 0),
    ]
    columns = (
        "children family_status_id income_type total_income purpose education debt"
    )
    expect(
        credit_default_rates(spark, given("borrowers", columns, rows)),
        ("children", "0", 3, 1, 33.3),
        ("family_status_id", "0", 3, 1, 33.3),
        ("income", "E", 2, 1, 50),
        ("purpose", "car", 1, 1, 100),
        ("purpose", "uncategorised", 1, 0, 0),
    )


def test_accident_counts(spark, given, expect):
    cases = [
        ("1", date(2012, 4, 30), "23:59:59"),
        ("2", date(2012, 5, 1), "25:00:00"),
        ("3", date(2011, 4, 4), None),
    ]
    given("collisions", "case_id collision_date collision_time", cases)
    parties = [("1", 1, {"vehicle_age": 3}), ("1", 0, {}), ("1", 0, None), ("2", 1, {})]
    data_dir = given("parties", "case_id at_fault vehicle", parties)
    expect(
        counts.accidents_fault_counts(spark, data_dir),
        *(("weather_1", "unknown", at_fault, 1, 0.5) for at_fault in (0, 1)),
        ("vehicle_age", "3", 1, 1, 1),
        ("vehicle_age", "unknown", 0, 1, 1),
    )
    months = (("month", month, 1) for month in ("2011-04", "2012-04", "2012-05"))
    expect(
        counts.accidents_time_counts(spark, data_dir),
        *months,
        ("time_slot", "23:50", 1),
        ("time_slot", "unknown", 2),
    )
    matrix = counts.accidents_weekday_month_matrix(spark, data_dir)
    expect(
        matrix,
        (4, 2, *[None] * 6, 2, 1.5, True),
        (5, None, 1, *[None] * 5, 1, 1.5, False),
    )


def test_well_deduplication_keeps_first_row_even_if_product_is_null(
    spark, given, expect
):
    rows = [
        (0, "a", 112.0),
        (0, "A", 111.0),
        (0, "a", 500.0),
        (1, "a", None),
        (1, "a", 900.0),
    ]
    regions = wells_break_even(spark, given("wells", "region_no well_id product", rows))
    expect(
        regions,
        (0, 2, 1, 111.5, 223, 1000 / 9, 1, True, 223 * 450e3 - 1e10, True),
        (1, 1, 1, None, 0, 1000 / 9, 0, False, -1e10, False),
    )


def test_steel_arc_features_and_slot_usage(spark, given, expect):
    start = datetime(2021, 3, 1)
    end = datetime(2021, 3, 1, 0, 0, 10)
    rows = [
        (1, "arc", start, end, 3.0, -1.0, None),
        (1, "arc", start, None, 0.0, 2.0, None),
        (1, "bulk", None, None, None, None, [2.0, None]),
        (2, "bulk", None, None, None, None, [0.0]),
    ]
    data_dir = given(
        "ladle_log",
        "heat_key source begin_time end_time active_power reactive_power amounts",
        rows,
    )
    expect(
        heats.steel_arc_features(spark, data_dir),
        (1, 2, 10, 10, 10, 1.5, 3, 4, 30, 45**0.5 / 2 + 1, 5**-0.5),
    )
    slot_usage = heats.steel_slot_usage(spark, data_dir)
    expect(
        slot_usage,
        ("bulk", 1, 2, 2, 1, 0, True, 2, 2, 2),
        ("bulk", 2, 2, 0, 0, 1, False, 0, None, None),
    )


def test_label_domain_gaps_flags_absent_and_unexpected_values(spark, given, expect):
    values = label_domain_gaps(
        spark, given("part", "p_size", [(0,), (2,), (2,), (101,), (None,)])
    )
    actual = values.filter("value <= 2 OR value > 100")
    assert values.count() == 102
    out_of_range = (0, 1, "unexpected", 0.25), (101, 1, "unexpected", 1)
    expect(actual, (1, 0, "absent", 0.25), (2, 2, "present", 0.75), *out_of_range)
