"""A Parquet table with one row per key, maintained by upserting streaming micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources import filesystem
from tablewright.sources.store import VersionedStore
from tablewright.streaming.arrivals import run_available_now

SNAPSHOT_INTERVAL = 20
SNAPSHOT_MARKER = "_SNAPSHOT"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    Every ``snapshot_every`` batches, a full snapshot is written instead if the deltas since the last snapshot
    have reached half its size. This limits read amplification, and storage grows with the volume of changes
    rather than the number of batches. Writes are idempotent: a retried batch overwrites its own output.
    """

    store: VersionedStore
    name: str
    keys: Sequence[str]
    schema: StructType
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key, compacting the table into a snapshot when one is due."""
        batch_df = updates_df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        is_snapshot = (
            batch_id
            and batch_id % self.snapshot_every == 0
            and self._outgrown(batch_id - 1)
        )
        if is_snapshot:
            batch_df = self._newest(self._stored(batch_id - 1).unionByName(batch_df))
        with self.store.publish(f"{self.name}/{batch_id}") as batch_dir:
            batch_df.write.parquet(batch_dir)
            if is_snapshot:
                filesystem.write_text(
                    self.store.spark, f"{batch_dir}/{SNAPSHOT_MARKER}", ""
                )

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        batch_ids = map(
            int,
            filesystem.list_names(self.store.spark, f"{self.store.root}/{self.name}"),
        )
        committed_ids = (
            i
            for i in sorted(batch_ids, reverse=True)
            if self.store.find(f"{self.name}/{i}")
        )
        return self._newest(self._stored(next(committed_ids, -1))).drop("_batch")

    def _latest_snapshot(self, max_batch_id: int) -> int:
        for batch_id in range(
            max_batch_id - max_batch_id % self.snapshot_every, 0, -self.snapshot_every
        ):
            if filesystem.exists(
                self.store.spark,
                f"{self.store.path(f'{self.name}/{batch_id}')}/{SNAPSHOT_MARKER}",
            ):
                return batch_id
        return 0

    def _outgrown(self, max_batch_id: int) -> bool:
        is_delta = F.col("_batch") > self._latest_snapshot(max_batch_id)
        delta_count, base_count = (
            self._stored(max_batch_id)
            .agg(F.count_if(is_delta), F.count_if(~is_delta))
            .first()
        )
        return 2 * delta_count >= base_count

    def _stored(self, max_batch_id: int) -> DataFrame:
        """Read the latest snapshot and subsequent deltas, up to and including ``max_batch_id``."""
        batch_ids = range(self._latest_snapshot(max_batch_id), max_batch_id + 1)
        reader = self.store.spark.read.schema(
            StructType([*self.schema]).add("_batch", "long")
        )
        return reader.parquet(
            *(self.store.path(f"{self.name}/{batch_id}") for batch_id in batch_ids)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], store: VersionedStore, name: str
) -> DataFrame:
    """Upsert the results of a streaming aggregation into a keyed table and return the updated table."""
    table = KeyedTable(store, name, keys, aggregates_df.schema)
    run_available_now(
        aggregates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        store,
        name,
    )
    return table.read()
