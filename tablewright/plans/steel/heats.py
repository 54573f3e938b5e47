"""Aggregation of the ladle furnace log into one row per heat (a batch of steel)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, to_column
from tablewright.functions.lists import elements_at, list_count, list_sum
from tablewright.functions.numbers import total
from tablewright.functions.rules import replace_where
from tablewright.functions.times import seconds_between
from tablewright.jobs import job
from tablewright.operators.profile import MAX_MISSING_FRACTION
from tablewright.operators.quantiles import Quantile, aggregate
from tablewright.session import checkpoint
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_table

RECORD_TYPES = ("temp", "arc", "gas", "bulk", "wire")
# Steel is not liquid below this temperature, so lower readings are sensor faults.
MIN_TEMPERATURE = 1500
MART_COLUMNS = (
    "heat_key",
    "start_temperature",
    "final_temperature",
    "heatings",
    "heating_seconds",
    "mean_active",
    "gas",
    "total_wire",
    "count_wire",
    "total_bulk",
    "count_bulk",
    "bulk_span_seconds",
    "bulk_gap_seconds",
)


def _value_for_record_type(record_type: str, value: ColumnOrName) -> Column:
    """Return ``value`` for rows of ``record_type`` and null otherwise."""
    return F.when(F.col("source") == record_type, to_column(value))


def repair_reactive_power(log: DataFrame) -> DataFrame:
    """Replace negative reactive power values with an estimate from the same record's active power."""
    ratio = F.try_divide(F.avg("active_power"), F.avg("reactive_power")) - 1
    factor = log.filter(F.col("source") == "arc").agg(ratio).first()[0]
    estimate = F.col("active_power") * F.lit(factor).cast("double")
    return log.withColumn(
        "reactive_power",
        replace_where("reactive_power", F.col("reactive_power") < 0, estimate),
    )


def heating_aggregates() -> list[Column]:
    """Return aggregate expressions for a heat's arc records, ignoring other record types."""
    active = _value_for_record_type("arc", "active_power")
    reactive = _value_for_record_type("arc", "reactive_power")
    seconds = _value_for_record_type("arc", seconds_between("begin_time", "end_time"))
    return [
        F.count_if(F.col("source") == "arc").alias("heatings"),
        total(seconds).alias("total_seconds"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
        F.avg(active).alias("mean_active"),
        F.max(active).alias("max_active"),
        F.avg(reactive).alias("mean_reactive"),
        total(active * seconds).alias("energy"),
        F.avg(F.hypot(active, reactive)).alias("mean_apparent"),
        F.avg(1 / F.hypot(F.lit(1.0), F.try_divide(reactive, active))).alias(
            "mean_cos_phi"
        ),
    ]


def aggregate_slot_usage(
    log: DataFrame, extra_aggs: dict[str, Column | Quantile] | None = None
) -> DataFrame:
    """Compute usage counts and missing rates per material slot, plus ``extra_aggs`` over the ``used`` amounts."""
    # Prepend a sentinel slot 0 so that every record is counted, regardless of its array length.
    amounts = F.array_prepend(F.coalesce("amounts", F.array()), 0.0)
    exploded = log.select("source", F.posexplode(amounts).alias("slot", "amount"))
    exploded = exploded.withColumn("used", F.when(F.col("amount") > 0, F.col("amount")))
    counts = {"n_filled": F.count("amount"), "n_used": F.count("used")}
    slots = aggregate(exploded, ["source", "slot"], counts | (extra_aggs or {}))
    slots = slots.withColumn(
        "n_rows", F.max("n_filled").over(Window.partitionBy("source"))
    ).filter("slot > 0")
    missing_fraction = (F.col("n_rows") - F.col("n_filled")) / F.col("n_rows")
    sparsity_cols = missing_fraction.alias("missing_share"), (
        missing_fraction <= MAX_MISSING_FRACTION
    ).alias("kept")
    return slots.select(
        "source", "slot", "n_rows", *counts, *sparsity_cols, *(extra_aggs or {})
    )


def build_heat_table(log: DataFrame, store: VersionedStore) -> DataFrame:
    """Build one row per heat in a single aggregation, requiring all record types and at least two valid readings.

    Sparse bulk material slots are excluded. Remaining numeric nulls are filled with 0.
    """
    dense_slots = (
        aggregate_slot_usage(log.filter(F.col("source") == "bulk"))
        .filter("kept")
        .select("slot")
    )
    dense_slots = [row.slot for row in dense_slots.collect()]
    is_valid = (
        (F.col("source") == "temp")
        & F.isnotnull("begin_time")
        & (F.col("temperature") >= MIN_TEMPERATURE)
    )
    records = log.withColumns(
        {
            "reading": F.when(is_valid, F.struct("begin_time", "temperature")),
            "wire": _value_for_record_type("wire", "amounts"),
            "bulk": _value_for_record_type("bulk", elements_at("amounts", dense_slots)),
            "bulk_times": _value_for_record_type(
                "bulk", elements_at("times", dense_slots)
            ),
        }
    )
    span = seconds_between(
        F.min(F.array_min("bulk_times")), F.max(F.array_max("bulk_times"))
    )
    heats = records.groupBy("heat_key").agg(
        *(
            F.bool_or(F.col("source") == record_type).alias(f"has_{record_type}")
            for record_type in RECORD_TYPES
        ),
        (F.count("reading") >= 2).alias("has_readings"),
        F.min("reading")["temperature"].alias("start_temperature"),
        F.max("reading")["temperature"].alias("final_temperature"),
        *heating_aggregates(),
        F.sum(_value_for_record_type("gas", "gas")).alias("gas"),
        *(
            F.sum(list_sum(material)).alias(f"total_{material}")
            for material in ("wire", "bulk")
        ),
        *(
            F.sum(list_count(material)).alias(f"count_{material}")
            for material in ("wire", "bulk")
        ),
        span.alias("bulk_span_seconds"),
        F.try_divide(span, F.sum(list_count("bulk_times")) - 1).alias(
            "bulk_gap_seconds"
        ),
    )
    return (
        _filter_complete_heats(checkpoint(heats), store)
        .withColumnRenamed("total_seconds", "heating_seconds")
        .fillna(0)
    )


def _filter_complete_heats(heats: DataFrame, store: VersionedStore) -> DataFrame:
    """Report and drop incomplete heats. Raise ``ValueError`` if a record type is missing from every heat."""
    flag_cols = {
        requirement: f"has_{requirement}" for requirement in (*RECORD_TYPES, "readings")
    }
    is_complete = F.least(*flag_cols.values())
    missing_counts = [
        F.count_if(~F.col(flag)).alias(f"without_{requirement}")
        for requirement, flag in flag_cols.items()
    ]
    summary = heats.agg(
        F.count("*").alias("heats"),
        F.count_if(~is_complete).alias("lost"),
        *missing_counts,
    )
    (counts,) = store.report("steel_heats_lost", summary)
    missing_types = [
        record_type
        for record_type in RECORD_TYPES
        if counts[f"without_{record_type}"] == counts["heats"]
    ]
    if missing_types:
        raise ValueError(
            f"The furnace log has no records of these kinds: {', '.join(missing_types)}"
        )
    return heats.filter(is_complete).drop(*flag_cols.values())


@job
def steel_arc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair faulty arc power readings and aggregate heating features per heat."""
    arcs = read_table(spark, data_dir, "ladle_log").filter(F.col("source") == "arc")
    return repair_reactive_power(arcs).groupBy("heat_key").agg(*heating_aggregates())


@job
def steel_slot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage frequency and amounts for each bulk and wire slot, and flag slots too sparse to keep."""
    materials = read_table(spark, data_dir, "ladle_log").filter(
        F.col("source").isin("bulk", "wire")
    )
    amount_aggs = {
        "total_amount": total("used"),
        "median_amount": Quantile("used"),
        "max_amount": F.max("used"),
    }
    return aggregate_slot_usage(materials, amount_aggs)


@job
def steel_heat_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all furnace records into one row per heat, ready for modelling."""
    return build_heat_table(
        read_table(spark, data_dir, "ladle_log"), VersionedStore(spark, out_dir)
    ).select(*MART_COLUMNS)
