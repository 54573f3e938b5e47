"""Tests for lemmatisation, TF-IDF and lexicon scoring, including their shuffle and scan costs."""

from __future__ import annotations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewright.operators.lemmas import strip_suffixes
from tablewright.operators.sentiment import lexicon_from_labels, score_with_lexicon
from tablewright.plans.comments.texts import (
    comments_tfidf,
    compute_lemma_tfidf,
    compute_tfidf,
)
from tablewright.session import MAX_GROUP_ROWS_KEY, checkpoint
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    spark_work,
)

TEXTS, TEXT_WORDS = 400, 500


@pytest.fixture(scope="module")
def texts(spark):
    """Return synthetic token arrays drawn from a 600-word vocabulary."""
    positions = F.sequence(F.lit(1), F.lit(TEXT_WORDS))
    words = F.transform(
        positions,
        lambda position: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", position), 600)),
    )
    return checkpoint(spark.range(TEXTS, numPartitions=2).withColumn("words", words))


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory) -> str:
    """Write the texts as one Parquet file per core and return the data directory."""
    data_dir = tmp_path_factory.mktemp("texts")
    df = texts.selectExpr("id AS doc_id", "words")
    df = df.withColumn(
        "text", F.translate(F.array_join("words", " "), "0123456789", "abcdefghij")
    )
    df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_strip_suffixes_does_not_shuffle(spark, table, documents):
    df = spark.read.parquet(f"{documents}/documents.parquet")
    dictionary = [("w1", "noun")]
    plurals = F.transform("words", lambda word: F.concat(word, F.lit("s")))
    lemmas_df = strip_suffixes(
        df, "doc_id", plurals, table(dictionary, "word string, part string")
    )
    with spark_work(spark) as metrics:
        actual = dict(lemmas_df.collect())
    assert metrics["jobs"] and not metrics["shuffle_bytes"]
    assert actual == {
        row.doc_id: [word if word == "w1" else f"{word}s" for word in row.words]
        for row in df.collect()
    }


def test_strip_suffixes_merges_rows_with_same_key(table, any_size):
    df = table(
        [(1, ["cats"]), (1, ["dogs"]), (2, None), (None, [None, "cats"])],
        "id int, words array<string>",
    )
    lemmas_df = strip_suffixes(
        df, "id", F.col("words"), table([("cat", "noun")], "word string, part string")
    )
    assert collect_sorted_rows(lemmas_df) == [
        (1, ["cat", "dogs"]),
        (2, []),
        (None, ["cat"]),
    ]


def test_comments_tfidf_weights_terms_without_shuffle(spark, documents):
    weights_df = comments_tfidf(spark, documents, max_terms=700)
    with spark_work(spark) as metrics:
        actual = weights_df.toPandas()
    assert metrics["jobs"] and not metrics["shuffle_bytes"]
    assert actual.term.nunique() == 700 and np.allclose(
        (actual.weight**2).groupby(actual.doc_id).sum(), np.ones(TEXTS)
    )


def test_comments_tfidf_counts_rows_and_ids_in_one_scan(spark, documents):
    with spark_work(spark) as metrics:
        comments_tfidf(spark, documents).toArrow()
    # Five scans: one for the texts, one for the IDs, two for the vocabulary and one for the weights.
    assert metrics["rows_read"] == 5 * TEXTS


@pytest.mark.parametrize("ids", [(1, 2, None, 4, 5, 6), (1, 1, None, None, 5, 5)])
def test_tfidf_counts_each_row_as_document_and_l2_normalises_per_id(
    table, any_size, ids
):
    docs_df = table(
        zip(ids, [["a", "b"]] * 3 + [["a"], [], None]),
        "doc_id bigint, words array<string>",
    )
    actual = compute_tfidf(docs_df, F.col("words")).toPandas()
    assert sorted(zip(actual.term, actual.df)) == [("a", 4)] * 4 + [("b", 3)] * 3
    tfidf = np.log(7 / (1 + actual.df)) + 1
    assert np.allclose(
        actual.weight,
        tfidf
        / np.sqrt((tfidf**2).groupby(actual.doc_id, dropna=False).transform("sum")),
    )


def test_tfidf_of_empty_input_is_empty(table):
    assert compute_tfidf(
        table([], "doc_id bigint, words array<string>"), F.col("words")
    ).isEmpty()


def test_lemma_tfidf_scans_ids_once(spark, table, documents):
    df = spark.read.parquet(f"{documents}/documents.parquet")
    with spark_work(spark) as metrics:
        compute_lemma_tfidf(
            df, table([("wb", "noun")], "word string, part string")
        ).toArrow()
    # Five scans: one for the IDs, one for the texts, two for the vocabulary and one for the weights.
    assert metrics["rows_read"] == 5 * TEXTS


def test_lemma_tfidf_treats_rows_with_same_id_as_one_document(table, any_size):
    # These comments are synthetic test data.
    rows = [
        (1, "cats"),
        (1, "cat"),
        (None, "cats dog"),
        (None, None),
        (2, "dog cat"),
        (3, "cat dog"),
        (4, None),
    ]
    docs_df = table(rows, "doc_id bigint, text string")
    dictionary_df = table([("cat", "noun")], "word string, part string")
    actual = compute_lemma_tfidf(docs_df, dictionary_df).toPandas()
    assert (
        sorted(zip(actual.term, actual.tf, actual.df))
        == [("cat", 1, 4)] * 3 + [("cat", 2, 4)] + [("dog", 1, 3)] * 3
    )
    tfidf = (1 + np.log(actual.tf)) * (np.log(6 / (1 + actual.df)) + 1)
    assert np.allclose(
        actual.weight,
        tfidf
        / np.sqrt((tfidf**2).groupby(actual.doc_id, dropna=False).transform("sum")),
    )
    assert compute_lemma_tfidf(docs_df.limit(0), dictionary_df).isEmpty()


def test_large_lexicon_scoring_shuffles_only_rare_tokens(spark, documents):
    df = spark.read.parquet(f"{documents}/documents.parquet")
    lexicon_df = spark.range(0, 600, 2).selectExpr(
        "concat('w', id) AS word", "id % 7 - 3.0D AS weight"
    )
    with settings(spark, {**LARGE_DATA_CONF, MAX_GROUP_ROWS_KEY: "590"}), spark_work(
        spark
    ) as metrics:
        scores = collect_sorted_rows(
            score_with_lexicon(df, "doc_id", F.col("words"), lexicon_df)
        )
    assert scores == collect_sorted_rows(
        score_with_lexicon(df, "doc_id", F.col("words"), lexicon_df)
    )
    assert 0 < metrics["shuffle_bytes"] < 2 * TEXTS * TEXT_WORDS


@pytest.mark.parametrize(("dropped", "passes"), [([], 2), (["holders"], 3)])
def test_document_frequencies_in_large_lexicon_avoid_extra_scan(
    spark, documents, dropped, passes
):
    df = spark.read.parquet(f"{documents}/documents.parquet")
    words = F.col("words")
    labelled_df = df.where("doc_id < 5").withColumn("label", F.col("doc_id") % 2)
    lexicon_df = checkpoint(
        lexicon_from_labels(labelled_df, words, "label").drop(*dropped)
    )
    with settings(spark, LARGE_DATA_CONF), spark_work(spark) as metrics:
        scores = score_with_lexicon(df, "doc_id", words, lexicon_df).toArrow()
    assert_same_rows(
        scores, score_with_lexicon(df, "doc_id", words, lexicon_df).toArrow()
    )
    assert metrics["rows_read"] == passes * TEXTS


def test_frequent_token_missing_from_large_lexicon_does_not_trigger_sort(spark, table):
    df = spark.range(3).withColumn("words", F.lit(["spam"] * 50 + ["good"]))
    lexicon_df = table([("good", 2.0, 1)], "word string, weight double, holders int")
    with settings(spark, LARGE_DATA_CONF):
        scores_df = score_with_lexicon(df, "id", F.col("words"), lexicon_df).drop(
            "sentiment"
        )
        assert "Sort" not in scores_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_rows(scores_df) == [
            (doc_id, 51, 1, 2.0, 0.0) for doc_id in range(3)
        ]


@pytest.mark.parametrize("dropped", [[], ["holders"]])
def test_lexicon_scoring_handles_edge_cases_for_frequent_and_rare_tokens(
    table, any_size, dropped
):
    frequent_entries = [
        ("a", 1.0, 9),
        ("a", 3.0, 9),
        ("b", -1.0, 9),
        ("c", 0.0, 9),
        ("d", None, 9),
        (None, 5.0, 9),
    ]
    rare_entries = [("w", 0.5, 1), ("x", -2.0, 1), ("y", 0.0, None), ("z", None, 1)]
    lexicon_df = table(
        frequent_entries + rare_entries, "word string, weight double, holders int"
    ).drop(*dropped)
    rows = [
        (1, list("aabww")),
        (1, list("wxq")),
        (None, list("cdyz")),
        (None, [None, "x", "x"]),
        (2, []),
        (3, None),
    ]
    df = table(rows, "id int, words array<string>")
    assert collect_sorted_rows(
        score_with_lexicon(df, "id", F.col("words"), lexicon_df).drop("sentiment")
    ) == [
        (1, 8, 7, 5.5, -3.0),
        (2, 0, 0, 0.0, 0.0),
        (3, 0, 0, 0.0, 0.0),
        (None, 6, 4, 0.0, -4.0),
    ]
    assert score_with_lexicon(df.limit(0), "id", F.col("words"), lexicon_df).isEmpty()
    unmatched_df = score_with_lexicon(
        df, "id", F.col("words"), lexicon_df.limit(0)
    ).select("id", "tokens", "matched")
    assert collect_sorted_rows(unmatched_df) == [
        (1, 8, 0),
        (2, 0, 0),
        (3, 0, 0),
        (None, 6, 0),
    ]


def test_lexicon_counts_each_word_once_per_labelled_document(table):
    rows = [(1, list("aab")), (0, list("ac")), (0, []), (0, None), (None, list("ad"))]
    lexicon_df = lexicon_from_labels(
        table(rows, "label int, words array<string>"), F.col("words"), "label"
    )
    assert collect_sorted_rows(lexicon_df) == [
        ("a", -0.25, 2),
        ("b", -0.75, 1),
        ("c", 0.25, 1),
        ("d", None, 0),
    ]
