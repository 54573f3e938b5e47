"""Sentiment scoring with a lexicon table (``word``, ``weight``) of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import total
from tablewright.functions.words import damped
from tablewright.operators.joins import fits_broadcast
from tablewright.session import checkpoint, max_group_rows, ensure_parallelism


def lexicon_from_labels(labelled_df: DataFrame, words: Column, label: str) -> DataFrame:
    """Build a lexicon from documents with binary labels.

    A word's ``weight`` is the overall rate of label 1 minus the rate among documents that contain the word.
    ``holders`` is its document frequency.
    """
    base_rate = F.lit(labelled_df.agg(F.avg(label)).first()[0])
    doc_freq = F.count(label)
    by_word = (
        ensure_parallelism(labelled_df)
        .select(label, F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
    )
    label_rate = F.try_divide(F.sum(F.col(label).cast("double")), doc_freq)
    return by_word.agg(
        (base_rate - label_rate).alias("weight"), doc_freq.alias("holders")
    )


def score_with_lexicon(
    df: DataFrame, key: str, words: Column, lexicon: DataFrame
) -> DataFrame:
    """Compute a ``sentiment`` score in [-1, 1] for each document.

    The result also has the ``tokens`` and ``matched`` counts and the ``positive`` and ``negative`` weight sums.
    Weights of duplicate lexicon entries are averaged. An optional ``holders`` (document frequency) column does
    not affect scores, but avoids an extra scan of the documents to find frequent words when the lexicon is large.
    """
    doc_freq_aggs = (
        [F.max("holders").alias("holders")] if "holders" in lexicon.columns else []
    )
    deduped_lexicon = checkpoint(
        lexicon.groupBy("word").agg(F.avg("weight").alias("weight"), *doc_freq_aggs)
    )
    weights = deduped_lexicon.select("word", "weight")
    tokens = ensure_parallelism(df, key).select(
        key, F.explode_outer(words).alias("word")
    )
    if fits_broadcast(weights):
        sums = _aggregate_weights(
            tokens.join(F.broadcast(weights), "word", "left"), key
        )
    else:
        sums = _aggregate_with_skew_join(
            tokens, key, weights, _frequent_words(tokens, deduped_lexicon)
        )
    return sums.withColumn("sentiment", damped(F.col("positive") + F.col("negative")))


def _aggregate_weights(weighted_tokens: DataFrame, key: str) -> DataFrame:
    weight = F.col("weight")
    return weighted_tokens.groupBy(key).agg(
        F.count("word").alias("tokens"),
        F.count(weight).alias("matched"),
        total(F.when(weight > 0, weight)).alias("positive"),
        total(F.when(weight < 0, weight)).alias("negative"),
    )


def _frequent_words(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the most frequent words and their weights, counting tokens only if the lexicon lacks ``holders``."""
    max_words = max_group_rows(tokens.sparkSession)
    if "holders" in lexicon.columns:
        return (
            lexicon.orderBy(F.desc("holders"), "word")
            .limit(max_words)
            .select("word", "weight")
        )
    ranked_words = tokens.groupBy("word").count().orderBy(F.desc("count"), "word")
    return ranked_words.limit(max_words).select("word").join(lexicon, "word", "left")


def _aggregate_with_skew_join(
    tokens: DataFrame, key: str, weights: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Aggregate weights, broadcasting frequent words to reduce the shuffle. AQE handles any remaining skew."""
    frequent_words = F.broadcast(checkpoint(frequent_words))
    # With a shuffle hash join, each task holds one evenly sized lexicon partition in memory and streams
    # the tokens without sorting, regardless of key skew.
    rare_tokens = tokens.join(frequent_words, "word", "anti").join(
        weights.hint("shuffle_hash"), "word", "left"
    )
    partial_sums = _aggregate_weights(tokens.join(frequent_words, "word"), key).union(
        _aggregate_weights(rare_tokens, key)
    )
    return partial_sums.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in partial_sums.drop(key).columns)
    )
