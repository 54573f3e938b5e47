"""Approximate profiling and sampling of the mailing log, which is too large to profile exactly every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import DEFAULT_SEED, job
from tablewright.operators.profile import approximate_profile
from tablewright.operators.sampling import sample_rows
from tablewright.sources.tables import read_table


@job
def profile_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of the mailing log. Dates and times are relative to the Unix epoch."""
    numeric_exprs = {
        "bulk_campaign_id": F.col("bulk_campaign_id"),
        "event_date": F.unix_date("event_date"),
        "created_at": F.unix_micros("created_at") / 1e6,
    }
    return approximate_profile(read_table(spark, data_dir, "messages"), numeric_exprs)


@job
def random_sample(
    spark: SparkSession,
    data_dir: str,
    table: str = "messages",
    size: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of rows for inspection."""
    return sample_rows(read_table(spark, data_dir, table), size, seed)
