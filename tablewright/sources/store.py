"""Versioned storage for job outputs: tables, exports, fitted models and reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import new_run_dir
from tablewright.sources import delimited, filesystem

log = logging.getLogger(__name__)

VERSION_PATTERN = re.compile(r"v\d{6}")
COMPLETE_MARKER = "_COMPLETE"
SOURCE_CHECKSUM_FILE = "_SOURCE"
REPORT_FILE = "report.json"
MAX_REPORT_ROWS = 10_000


class VersionedStore:
    """Named, versioned outputs under a root directory.

    Each write goes to a new directory ``<root>/<name>/v000001``, ``v000002``, ... and readers use the latest
    committed version. A rerun therefore replaces an output atomically, a failed run leaves the previous version
    in place, and nothing is ever deleted. The root defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_dir(spark)

    def _versions(self, name: str) -> list[str]:
        return list(
            filter(
                VERSION_PATTERN.fullmatch,
                filesystem.list_names(self.spark, f"{self.root}/{name}"),
            )
        )

    def find(self, name: str) -> str | None:
        """Return the directory of an output's latest committed version, or None if there is none."""
        version_dirs = (
            f"{self.root}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in version_dirs
                if filesystem.exists(self.spark, f"{path}/{COMPLETE_MARKER}")
            ),
            None,
        )

    def path(self, name: str) -> str:
        """Return the directory of an output's latest committed version, or raise ``FileNotFoundError``."""
        version_dir = self.find(name)
        if version_dir is None:
            raise FileNotFoundError(f"Nothing is saved as '{name}' under {self.root}")
        return version_dir

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        version_dir = f"{self.root}/{name}/v{next_version:06d}"
        yield version_dir
        filesystem.write_text(self.spark, f"{version_dir}/{COMPLETE_MARKER}", "")
        log.info("Wrote %s", version_dir)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        with self.publish(name) as version_dir:
            df.write.parquet(version_dir, partitionBy=list(partition_by) or None)
        written = self.spark.read.schema(df.schema).parquet(version_dir)
        return written.select(*df.columns) if partition_by else written

    def read_table(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.path(name))

    def reuse_or_build(
        self, name: str, source: DataFrame, build: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the stored table, rebuilding it first unless its recorded checksum matches that of ``source``."""
        row_count, hash_sum = source.agg(
            F.count("*"), F.sum(F.xxhash64("*").cast("decimal(28)"))
        ).first()
        checksum = f"{source.schema.simpleString()} {row_count} {hash_sum}"
        version_dir = self.find(name)
        has_checksum = version_dir and filesystem.exists(
            self.spark, f"{version_dir}/{SOURCE_CHECKSUM_FILE}"
        )
        if (
            not has_checksum
            or filesystem.read_text(self.spark, f"{version_dir}/{SOURCE_CHECKSUM_FILE}")
            != checksum
        ):
            with self.publish(name) as version_dir:
                build(source).write.parquet(version_dir)
                filesystem.write_text(
                    self.spark, f"{version_dir}/{SOURCE_CHECKSUM_FILE}", checksum
                )
        return self.read_table(name)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as CSV and return the output directory."""
        with self.publish(name) as version_dir:
            delimited.write_csv(df, version_dir)
        return version_dir

    def write_json(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as JSON Lines and return the output directory."""
        with self.publish(name) as version_dir:
            df.write.json(version_dir, ignoreNullFields=False)
        return version_dir

    def report(
        self, name: str, metrics: DataFrame | Mapping | Sequence[Mapping]
    ) -> list[dict]:
        """Log a small set of metrics, save them as JSON Lines under ``reports/`` and return the records."""
        if isinstance(metrics, DataFrame):
            metrics = [
                row.asDict(recursive=True) for row in metrics.take(MAX_REPORT_ROWS + 1)
            ]
        records = (
            [dict(metrics)]
            if isinstance(metrics, Mapping)
            else list(map(dict, metrics))
        )
        if len(records) > MAX_REPORT_ROWS:
            raise ValueError(
                f"Report '{name}' has over {MAX_REPORT_ROWS} rows; write it as a table"
            )
        text = "".join(
            json.dumps(record, ensure_ascii=False, default=str) + "\n"
            for record in records
        )
        log.info("%s\n%s", name, text.rstrip())
        with self.publish(f"reports/{name}") as version_dir:
            filesystem.write_text(self.spark, f"{version_dir}/{REPORT_FILE}", text)
        return records

    def read_report(self, name: str) -> list[dict]:
        """Read the records from the latest committed version of a report."""
        text = filesystem.read_text(
            self.spark, f"{self.path(f'reports/{name}')}/{REPORT_FILE}"
        )
        return [json.loads(line) for line in text.split("\n") if line]

    def report_history(self, name: str) -> DataFrame:
        """Read the records from all versions of a report."""
        return self.spark.read.json(f"{self.root}/reports/{name}/v*/{REPORT_FILE}")
