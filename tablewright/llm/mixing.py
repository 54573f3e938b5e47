"""Resample sources to target weights using pivotal sampling (dependent rounding).

Each document has an expected copy count of ``target / source_size``. The integer part is always included, and
the fractional parts are rounded in pairs: two documents pool their fractional mass, measured in words, and
randomly redistribute it so that one rounds down to zero or up to a full copy. The other carries the residual
mass into the next step. Every step preserves the source's total and each document's expected copy count.
Rounding runs as a tree reduction, with each small group passing its residual to the next level, so even a very
large source is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.chance import Seed, random_bits, random_uniform
from tablewright.functions.numbers import fill_null, ratio_or_zero
from tablewright.jobs import DEFAULT_SEED
from tablewright.llm.texts import unique_column_name, word_count
from tablewright.operators.joins import broadcast_if_small, join_lookup, union_all
from tablewright.operators.ordering import number_rows, running_totals
from tablewright.session import checkpoint

MAX_COPIES = 3
FAN_IN = 64


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select(
        "source",
        weights[((F.col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight`` by water-filling.

    The target is the source's weight times a common scale factor, limited to its cap. Sources reach their caps
    in order of cap-to-weight ratio, and the scale factor is the largest obtained by capping a prefix of that order.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = F.when(weight > 0, size * max_copies).otherwise(0)
    order = [F.try_divide(cap, weight), "source"]
    totals = running_totals(
        sources, order, {"caps": cap, "weights": weight, "words": size}
    )
    words_left = F.col("words_total") * share - (F.col("caps") - cap)
    weight_left = (
        F.greatest(F.col("weights_total") - F.col("weights"), F.lit(0.0)) + weight
    )
    scale = totals.agg(
        fill_null(F.max(F.when(weight > 0, words_left / weight_left)), 0.0).alias(
            "level"
        )
    )
    return join_lookup(sources, scale).select(
        *sources.columns, F.least(weight * F.col("level"), cap).alias("target")
    )


def _pivotal_step(state: Column, candidate: Column, draw: Column) -> Column:
    """Apply one pivotal sampling step to ``state.holder`` and ``candidate``, and return the new state.

    Both units have a ``size`` and a fractional ``mass``, measured in words.
    """
    pivot = state.holder
    total_mass = pivot.mass + candidate.mass

    def transfer(recipient: Column, donor: Column) -> Column:
        rounded_up = F.struct(
            donor.withField("mass", total_mass - recipient.size).alias("holder"),
            F.array_append(state.raised, recipient.unit).alias("raised"),
        )
        merged = F.struct(
            recipient.withField("mass", total_mass).alias("holder"),
            state.raised.alias("raised"),
        )
        return F.when(total_mass >= recipient.size, rounded_up).otherwise(merged)

    high = F.least(pivot.size, total_mass)
    low = total_mass - F.least(candidate.size, total_mass)
    return F.when(
        draw * (high - low) < pivot.mass - low, transfer(pivot, candidate)
    ).otherwise(transfer(candidate, pivot))


def _sample_tree_level(candidates: DataFrame, seed: Seed) -> DataFrame:
    """Reduce each tree node to one row with its residual unit (``holder``) and rounded-up units (``raised``)."""
    nodes = candidates.groupBy("source", "node").agg(
        F.sort_array(F.collect_list("holder"), asc=False).alias("field")
    )
    units = F.col("field")
    initial_state = F.struct(
        units[0].alias("holder"), F.array().cast("array<bigint>").alias("raised")
    )
    final_state = F.aggregate(
        F.slice(units, 2, F.size(units)),
        initial_state,
        lambda state, candidate: _pivotal_step(
            state, candidate, random_uniform(seed, candidate.unit)
        ),
    )
    return nodes.select("source", "node", F.inline(F.array(final_state)))


def _select_rounded_up_units(
    candidates: DataFrame, seed: Seed, fan_in: int
) -> DataFrame:
    """Return the ``source`` and ``unit`` pairs whose fractional part rounds up to an extra copy."""
    rounded_up = []
    for level in count():
        nodes = checkpoint(_sample_tree_level(candidates, f"{seed}/{level}"))
        rounded_up.append(nodes.select("source", F.explode("raised").alias("unit")))
        if nodes.filter(F.col("node") > 0).isEmpty():
            break
        candidates = nodes.withColumn("node", F.floor(F.col("node") / fan_in))
    selected_residuals = nodes.filter(F.col("holder.mass") * 2 >= F.col("holder.size"))
    return union_all([*rounded_up, selected_residuals.select("source", "holder.unit")])


def _sampling_unit_id(seed: Seed) -> Column:
    """Return a pseudorandom sampling unit ID, shared by duplicate rows, that also determines their tree node."""
    return random_bits(seed, "doc_id", "text")


def _measure_documents(docs: DataFrame, seed: Seed) -> DataFrame:
    return checkpoint(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            _sampling_unit_id(seed).alias("unit"),
        )
    )


def _allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: Seed,
    fan_in: int,
) -> DataFrame:
    """Compute ``copies``, ``source_size`` and ``target`` for each ``source`` and ``unit``."""
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children")
    units = docs.groupBy("source", "unit").agg(F.sum("size").alias("size"))
    sources = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted = join_lookup(sources, weights, ["source"]).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    units = join_lookup(
        units,
        broadcast_if_small(
            with_source_targets(checkpoint(weighted), share, max_copies)
        ),
        ["source"],
    )

    rate = F.when(F.col("size") > 0, ratio_or_zero("target", "source_size")).otherwise(
        0.0
    )
    fraction = rate - F.floor(rate)
    candidates = units.filter(fraction > 0).select(
        "source",
        F.pmod("unit", F.ceil(F.col("source_rows") / fan_in)).alias("node"),
        F.struct("size", "unit", (fraction * F.col("size")).alias("mass")).alias(
            "holder"
        ),
    )
    rounded = join_lookup(
        units,
        _select_rounded_up_units(candidates, seed, fan_in).withColumn(
            "extra", F.lit(1)
        ),
        ["source", "unit"],
    )
    copies = (F.floor(rate) + fill_null("extra", 0)).cast("int")
    return rounded.select(
        "source", "unit", "source_size", "target", copies.alias("copies")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: Seed = DEFAULT_SEED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each row.

    The word budget, ``share`` times the total word count, is split across sources by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_copies`` times its size, and the excess is redistributed to the
    others. A source's final residual is rounded to the nearest whole copy, so its total is within half a
    document of its target. The result is deterministic for the same rows and seed.

    Null is a valid source or ID. Sources without a positive weight and texts that are null or have no words get
    zero copies. Duplicate rows all count towards the totals and are sampled as one unit. Empty input returns an
    empty plan. Other columns are ignored.
    """
    sizes = _measure_documents(docs, seed)
    return join_lookup(
        sizes,
        _allocate_copies(sizes, weights, share, max_copies, seed, fan_in),
        ["source", "unit"],
    ).drop("unit")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`. All columns, including IDs, are preserved."""
    key_col = unique_column_name(docs, "key")
    copy_col = unique_column_name(docs, "copy")
    sampled = _allocate_copies(
        _measure_documents(docs, seed), weights, share, max_copies, seed, FAN_IN
    ).filter(F.col("copies") > 0)
    counts = sampled.select(
        F.struct("unit", "source").alias(key_col), F.col("copies").alias(copy_col)
    )
    keyed = docs.withColumn(
        key_col, F.struct(_sampling_unit_id(seed).alias("unit"), "source")
    )
    return (
        keyed.join(counts, key_col)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), copy_col)))
        .drop(key_col, copy_col)
    )
