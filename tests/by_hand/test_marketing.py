"""Tests for client and campaign features."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tablewright.plans.marketing import attribution, mailings, mart, purchases


def days_ago(days: int) -> date:
    return date(2024, 1, 1) - timedelta(days)


@pytest.fixture
def shop(given) -> str:
    purchase_rows = [
        (1, "a", days_ago(0), 1, 10.0, "['7', '20']"),
        (1, "b", days_ago(30), 2, 5.0, "['3', None, '20', 'x']"),
        (1, "c", days_ago(90), 1, 4.0, "['7', '9']"),
        (1, "c", days_ago(120), 3, 1.0, "['3', '8']"),
        (1, None, days_ago(121), 1, 2.0, "['7', '2"),
        (2, None, days_ago(361), 2, 1.0, None),
        (2, None, days_ago(361), 2, 1.0, None),
        (3, "e", days_ago(89), 0, 9.0, "[]"),
    ]
    event_rows = [
        (1, 5, "a", "send", "email", days_ago(91)),
        (1, 5, "a", "send", "email", days_ago(91)),
        (1, 5, "a", "open", "email", days_ago(90)),
        (1, 5, "a", "open", "email", days_ago(90)),
        (1, None, "b", "click", "mobile_push", days_ago(89)),
        (1, 5, "a", "purchase", "mobile_push", days_ago(0)),
        (4, 5, "z", "purchase", "email", days_ago(0)),
    ]
    given(
        "purchases",
        "client_id message_id purchase_date quantity price category_ids",
        purchase_rows,
    )
    return given(
        "messages",
        "client_id bulk_campaign_id message_id event channel event_date",
        event_rows,
    )


def test_activity_window_start_is_inclusive(spark, shop, expect):
    expect(
        purchases.client_activity_windows(spark, shop),
        (1, *(2, 3, 20) * 2, 3, 4, 24, *(3, 8, 29) * 3),
        (2, *(0, 0, 0) * 5, 0, 4, 4),
        (3, *(0, 0, 0) * 2, *(1, 0, 0) * 4),
    )


def test_purchase_features(spark, shop, expect):
    expect(
        purchases.client_purchase_features(spark, shop),
        (1, 0, 0, 2, 9, 29, 29 / 8, 121 / 4),
        (2, 361, 1, None, None, 4, 1, -1),
        (3, 89, 0, 0, 0, 0, None, -1),
    )


def test_favourite_category_breaks_ties_by_lowest_id(spark, shop, expect):
    expect(
        purchases.client_favourite_categories(spark, shop),
        (1, 3, 20, 0.4),
        (2, -1, -1, 1),
        (3, -1, -1, 1),
    )


def test_mart_features_include_cutoff_date_and_exclude_later_data(spark, shop, expect):
    expect(
        mart.client_feature_mart(spark, shop),
        (1, 1, 0, 1, 4, 7, *(1, 5, 9) * 2, 15.5, 1, 2, 0, "open", 2),
        (2, 0, 271, *(0, 0, 0) * 2, 0, 4, 4, -1, 0, 0, 0, "unknown", 0),
    )


def test_message_features(spark, shop, expect):
    expect(
        mailings.client_message_features(spark, shop),
        (
            1,
            1,
            2,
            4,
            2,
            days_ago(91),
            days_ago(0),
            "open",
            *(0, 0, 0, 0, 2, 0, 2, 0, 0, 0),
            *(1, 0, 0, 0, 1, 0, 0),
            2,
            1,
        ),
        (
            4,
            1,
            1,
            1,
            1,
            days_ago(0),
            days_ago(0),
            "purchase",
            *(0, 0, 0, 0, 0, 1, 0, 0, 0, 0),
            *(0,) * 7,
            0,
            0,
        ),
    )


def test_mail_response_ignores_messages_without_send_event(spark, shop, expect):
    expect(
        mailings.client_mail_response(spark, shop),
        (1, 1, 1, 0, 1, 0, 90),
        (4, 0, 0, 0, None, None, None),
    )


def test_daily_events_exclude_null_campaign_ids(spark, shop, expect):
    daily = mailings.campaign_daily_events(spark, shop)
    actual = daily.select(
        "event_date",
        "count_send",
        "nunique_send",
        "count_purchase",
        "nunique_purchase",
        "count_click",
    )
    expect(
        actual,
        (days_ago(91), 2, 1, 0, 0, 0),
        (days_ago(90), 0, 0, 0, 0, 0),
        (days_ago(0), 0, 0, 2, 2, 0),
    )


def test_revenue_is_attributed_to_first_channel_alphabetically(spark, shop, expect):
    expect(
        attribution.channel_category_revenue(spark, shop),
        ("email", 7, 1, 1, 10, 1),
        ("mobile_push", 3, 1, 2, 10, 1),
        ("none", 7, 1, 1, 4, 4 / 13),
        ("none", 3, 1, 3, 3, 3 / 13),
        ("none", -1, 3, 5, 6, 6 / 13),
    )


def test_reconciliation_keeps_unmatched_rows_from_both_sides(spark, shop, expect):
    expect(
        attribution.purchase_event_reconciliation(spark, shop),
        (1, "a", 1, 1, 10, "both"),
        (1, "b", 0, 1, 10, "order_only"),
        (1, "c", 0, 2, 7, "order_only"),
        (1, None, 0, 1, 2, "order_only"),
        (2, None, 0, 2, 4, "order_only"),
        (3, "e", 0, 1, 0, "order_only"),
        (4, "z", 1, 0, 0, "event_only"),
    )


def test_campaign_event_rates_and_revenue_per_order(spark, shop, expect):
    expect(mailings.campaign_event_rates(spark, shop), (5, 1, 1, 0, 1, 0))
    expect(
        purchases.client_revenue_per_order(spark, shop),
        (1, 10, 10, 8, 9, 9),
        (3, None, None, 0, 0, 0),
    )
