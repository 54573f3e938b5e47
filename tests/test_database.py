"""Tests for profiling a session catalog namespace and querying it with SQL."""

from __future__ import annotations

import pytest

from tablewright.plans.accidents.catalog import catalog_links, query_database
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    spark.sql(f"CREATE NAMESPACE shop LOCATION '{tmp_path_factory.mktemp('shop')}'")
    spark.sql(
        "CREATE VIEW shop.orders AS FROM VALUES (1, 'x'), (1, 'y'), (2, 'z'), (NULL, 'w') AS t(id, item)"
    )
    spark.sql(
        "CREATE VIEW shop.payments AS FROM VALUES (1), (1), (1), (3), (NULL) AS t(id)"
    )
    spark.range(1).createOrReplaceTempView("orders")
    return "shop"


def test_catalog_links_count_duplicate_keys_and_never_match_nulls(spark, shop, store):
    assert collect_sorted_rows(catalog_links(spark, shop, store.root)) == [
        ("orders", "payments", ["id"], 2, 4, 3, 2, 6),
        ("payments", "orders", ["id"], 1, 5, 3, 2, 6),
    ]
    assert len(store.read_report("orders_preview")) == 4


def test_query_resolves_unqualified_table_names(spark, shop):
    sql = "WITH paid AS (SELECT id FROM payments) SELECT item FROM orders SEMI JOIN paid USING (id) ORDER BY 1 DESC;"
    assert [row.item for row in query_database(spark, shop, sql).collect()] == [
        "y",
        "x",
    ]
    assert spark.catalog.currentDatabase() == "default"
