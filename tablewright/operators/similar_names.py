"""Fuzzy name matching using equi-joins, with no false negatives.

Similarity is ``200 * LCS length / (sum of both lengths)``, where LCS is the longest common subsequence.
"""

from __future__ import annotations

import math
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import join_lookup

# A name is treated as short if it has at most this many deletion variants.
MAX_DELETION_VARIANTS = 600
MAX_SHORT_LENGTH = 64
# Prevents rounding errors from placing two lengths at the maximum allowed ratio two bands apart.
BAND_TOLERANCE = 1e-6


def find_similar_pairs(df: DataFrame, column: str, threshold: int = 95) -> DataFrame:
    """Return all pairs ``name_a < name_b`` of distinct values with a ``similarity`` of at least ``threshold``.

    Short names are joined on their deletion variants, so every joined row is a true match and a shared prefix
    or suffix alone produces no candidates. Long names have too many variants, so they are blocked on segments,
    at least one of which any match must contain, and then verified exactly.
    """
    if not 70 <= threshold < 100:
        raise ValueError("The threshold must lie between 70 and 99")
    names = df.select(
        F.col(column).alias("name"), F.length(column).alias("length")
    ).where("length > 0")
    names = names.distinct()
    max_short_length = _max_short_name_length(threshold)
    short_pairs = _pairs_by_subsequence(
        names.where(F.col("length") <= max_short_length), threshold, max_short_length
    )
    pairs = short_pairs.unionByName(
        _pairs_by_segment(names, threshold, max_short_length)
    )
    total_length = F.length("name_a") + F.length("name_b")
    matches = pairs.where(200 * F.col("common") >= threshold * total_length)
    return matches.select(
        "name_a", "name_b", (200 * F.col("common") / total_length).alias("similarity")
    )


def _max_deletions_per_name(length, threshold: int):
    """Return an upper bound on the deletions needed to reduce a name to its LCS with any match."""
    return length * (200 - 2 * threshold) / (200 - threshold)


def _max_deletions_per_pair(common_length: Column, threshold: int) -> Column:
    """Return the maximum total deletions for a matching pair with a common subsequence of the given length."""
    return F.floor(common_length * (200 - 2 * threshold) / threshold).cast("int")


def _max_short_name_length(threshold: int) -> int:
    lengths_over_limit = (
        n
        for n in count(1)
        if math.comb(n, int(_max_deletions_per_name(n, threshold)))
        > MAX_DELETION_VARIANTS
    )
    return min(next(lengths_over_limit) - 1, MAX_SHORT_LENGTH)


def _single_deletion_variants(text: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda pos: F.overlay(text, F.lit(""), pos, 1),
    )


def _pairs_by_subsequence(
    names: DataFrame, threshold: int, max_length: int
) -> DataFrame:
    variants = names.withColumns(
        {"newest": F.array("name"), "remainders": F.array("name")}
    )
    for deletions in range(1, int(_max_deletions_per_name(max_length, threshold)) + 1):
        next_variants = F.array_distinct(
            F.flatten(F.transform("newest", _single_deletion_variants))
        )
        can_delete = _max_deletions_per_name(F.col("length"), threshold) >= deletions
        variants = variants.withColumn(
            "newest", F.when(can_delete, next_variants).otherwise(F.array())
        )
        variants = variants.withColumn("remainders", F.concat("remainders", "newest"))
    # With a plain explode, Spark would push down an inferred non-empty filter and evaluate it on long names too,
    # which have billions of variants.
    variants = variants.select(
        "name", "length", F.explode_outer("remainders").alias("remainder")
    )
    num_deleted = F.col("length") - F.length("remainder")
    # Key the left side on its deletion count and the right side on every count within its remaining budget.
    allowed_deletions = F.sequence(
        F.lit(0),
        _max_deletions_per_pair(F.length("remainder"), threshold) - num_deleted,
    )
    left = variants.select(
        F.col("name").alias("name_a"), "remainder", num_deleted.alias("lost")
    )
    right = variants.select(
        F.col("name").alias("name_b"),
        "remainder",
        F.explode(allowed_deletions).alias("lost"),
    )
    matches = left.join(right, ["remainder", "lost"]).where("name_a < name_b")
    return matches.groupBy("name_a", "name_b").agg(
        F.max(F.length("remainder")).alias("common")
    )


def _pairs_by_segment(
    names: DataFrame, threshold: int, max_short_length: int
) -> DataFrame:
    """Return candidate pairs whose longer name exceeds ``max_short_length``, with their LCS lengths.

    With at most k edits, at least one of any k + 1 disjoint segments is unchanged. Each name is split into about
    twice that many segments and only the rarest are used as join keys, which avoids pairing names that only
    share a frequent substring.
    """
    edit_percent = 200 - 2 * threshold
    lengths = range(max_short_length + 1, max_short_length + 101)
    width = math.ceil(
        min(length // (length * edit_percent // 100 + 1) for length in lengths) / 2
    )

    def explode_segments(df: DataFrame, step: int) -> DataFrame:
        starts = df.withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.col("length") - width + 1, F.lit(step))),
        )
        return starts.withColumn(
            "piece", F.substring("name", F.col("start"), F.lit(width))
        )

    eligible_names = names.where(
        F.col("length") * (200 - threshold) >= (max_short_length + 1) * threshold
    )
    ngrams = explode_segments(eligible_names, step=1).toDF(
        "other", "other_length", "at", "piece"
    )
    segments = explode_segments(
        names.where(F.col("length") > max_short_length), step=width
    )
    max_edits = F.floor(F.col("length") * edit_percent / 100).cast("int")
    rarity_rank = F.row_number().over(
        Window.partitionBy("name").orderBy("count", "start")
    )
    rare_segments = join_lookup(segments, ngrams.groupBy("piece").count(), ["piece"])
    rare_segments = rare_segments.withColumns(
        {"edits": max_edits, "rarity": rarity_rank}
    ).where("rarity <= edits + 1")

    offset = F.col("start") - F.col("at")
    length_diff = F.col("length") - F.col("other_length")
    # The length differences before and after the shared segment give a lower bound on the number of edits.
    within_edit_budget = F.abs(offset) + F.abs(length_diff - offset) <= F.col("edits")
    is_canonical_order = (length_diff > 0) | (
        (length_diff == 0) & (F.col("name") < F.col("other"))
    )
    # Restrict the join to neighbouring length buckets ("band") and position buckets ("zone").
    band_ratio = (200 - threshold) / threshold + BAND_TOLERANCE
    name_band, other_band = (
        F.floor(F.log(band_ratio, column)) for column in ("length", "other_length")
    )
    band_edits = F.ceil(
        F.pow(F.lit(band_ratio), F.col("band") + 1) * edit_percent / 100
    )
    ngrams = ngrams.withColumn("band", F.explode(F.array(other_band, other_band + 1)))
    ngrams = ngrams.withColumn("zone", F.floor(F.col("at") / band_edits))
    zone_bounds = (
        F.floor((F.col("start") + sign * F.col("edits")) / band_edits)
        for sign in (-1, 1)
    )
    rare_segments = rare_segments.withColumn("band", name_band).withColumn(
        "zone", F.explode(F.sequence(*zone_bounds))
    )

    joined_df = rare_segments.join(ngrams, ["piece", "band", "zone"]).where(
        is_canonical_order & within_edit_budget
    )
    pairs = joined_df.groupBy(
        F.least("name", "other").alias("name_a"),
        F.greatest("name", "other").alias("name_b"),
    )
    # Levenshtein distance is a safe prefilter: it never exceeds the number of characters outside the LCS.
    candidates = pairs.agg(F.max("edits").alias("edits")).where(
        "levenshtein(name_a, name_b, edits) >= 0"
    )
    lcs_udf = F.pandas_udf(_lcs_lengths, "int").asNondeterministic()
    return candidates.drop("edits").withColumn("common", lcs_udf("name_a", "name_b"))


def _lcs_lengths(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
    return pd.Series(map(common_subsequence_length, firsts, seconds), dtype="int32")


def common_subsequence_length(first: str, second: str) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel algorithm of Hyyrö (2004)."""
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for character in second:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()
