"""Tests that streaming results match batch results regardless of micro-batching, arrival order and restarts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tablewright.sources.tables import read_table
from tablewright.streaming.keyed_table import KeyedTable
from tablewright.streaming.mailings import (
    deduplicate_messages,
    update_campaign_channels,
    update_client_counters,
)
from tablewright.streaming.taxi import update_hourly_orders
from tests.support import read_pandas, collect_sorted_rows


@pytest.fixture
def replay(spark, odd_data, store, tmp_path):
    """Return a helper that splits a table into three files, streams two, then restarts after the third arrives."""

    def run_with_restart(streaming_job, table_name):
        source_table = pq.read_table(f"{odd_data}/{table_name}.parquet")
        input_dir = tmp_path / "in"
        input_dir.mkdir()
        for new_parts in ((0, 1), (2,)):
            for part in new_parts:
                pq.write_table(
                    source_table.take(np.arange(part, len(source_table), 3)),
                    input_dir / f"{part}.parquet",
                )
            result_df = streaming_job(
                spark, str(input_dir), store.root, files_per_batch=1
            )
        return result_df

    return run_with_restart


def test_hourly_orders(replay, odd_data):
    orders = read_pandas(odd_data, "taxi_orders")
    expected = (
        orders.groupby(["stand_id", orders.ts.dt.floor("h")])
        .num_orders.agg(["sum", "size"])
        .reset_index()
    )
    assert sorted(
        collect_sorted_rows(replay(update_hourly_orders, "taxi_orders"))
    ) == list(expected.itertuples(index=False))


def test_messages_are_deduplicated_across_batches(spark, replay, odd_data):
    expected_df = read_table(spark, odd_data, "messages").distinct()
    assert collect_sorted_rows(
        replay(deduplicate_messages, "messages")
    ) == collect_sorted_rows(expected_df)


def test_distinct_clients_are_counted_across_batches(replay, odd_data):
    group_keys = ["event_date", "bulk_campaign_id"]
    messages = read_pandas(odd_data, "messages")
    result = (
        replay(update_campaign_channels, "messages").toPandas().set_index(group_keys)
    )
    assert len(result) == messages.groupby(group_keys).ngroups and result.shape[1] == 34
    for (event, channel), group in messages.groupby(["event", "channel"]):
        for measure, expected in (
            group.groupby(group_keys).client_id.agg(["count", "nunique"]).items()
        ):
            if (actual := result.get(f"{measure}_{event}_{channel}")) is not None:
                assert dict(actual[actual > 0]) == dict(expected)


def test_client_counters(replay, odd_data):
    by_client = read_pandas(odd_data, "messages").groupby("client_id")
    actual = (
        replay(update_client_counters, "messages")
        .toPandas()
        .set_index("client_id")
        .sort_index()
    )
    assert list(actual.n_rows) == list(by_client.size()) and list(
        actual.last_at
    ) == list(by_client.created_at.max())
    assert list(actual.opens) == list(
        by_client.event.agg(lambda events: (events == "open").sum())
    )
    assert np.allclose(
        actual.approx_messages, by_client.message_id.nunique(), rtol=0.05, atol=1
    )
    assert np.allclose(
        actual.approx_campaigns, by_client.bulk_campaign_id.nunique(), rtol=0.05, atol=1
    )


def test_stream_without_input_files_returns_empty_table(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    assert update_hourly_orders(spark, str(tmp_path / "in"), store.root).isEmpty()


def test_upsert_is_idempotent_and_failed_batches_are_ignored(table, store):
    schema = "key string, total int"
    totals = KeyedTable(
        store, "totals", ["key"], StructType.fromDDL(schema), snapshot_every=2
    )
    batches = [[("a", 1), (None, 1)], [("a", 2)], [("b", 3)], [(None, 4)]]
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals.upsert(table(batches[batch_id], schema), batch_id)
    with pytest.raises(ZeroDivisionError), store.publish("totals/4") as output_dir:
        table([("a", 9)], schema).write.parquet(output_dir)
        raise ZeroDivisionError
    assert collect_sorted_rows(totals.read()) == [("a", 2), ("b", 3), (None, 4)]
    assert not [
        path
        for path in totals.read().inputFiles()
        if "/totals/0/" in path or "/totals/1/" in path
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, store):
    totals = KeyedTable(
        store, "totals", ["id"], spark.range(0).schema, snapshot_every=2
    )
    for batch_id, batch_size in enumerate([100, 1, 1]):
        totals.upsert(spark.range(batch_size), batch_id)
    assert (totals.read().count(), store.read_table("totals/2").count()) == (100, 1)
