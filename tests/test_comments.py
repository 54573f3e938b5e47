"""Tests for lemmatization and the two comment classifiers."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.comments.texts import (
    comments_lemmatize,
    comments_lexicon_sentiment,
    weight_comment_lemmas,
)
from tests.support import collect_sorted_rows, write_tables


def write_comments_table(data_dir, texts) -> str:
    """Write synthetic comments to the documents table and return the data directory."""
    return write_tables(
        data_dir,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )


def test_lemmatization_is_independent_of_other_comments(spark, tmp_path, any_size):
    texts = [
        "The children were stopping in cities, and she liked the biggest boxes!",
        "They are meeting at the meeting",
        None,
        "One thing he noted was bad news",
        "Dogs barking at cats in the forest every evening",
        "not not new for even the th barke",
    ]
    assert collect_sorted_rows(
        comments_lemmatize(spark, write_comments_table(tmp_path, texts))
    )[:-1] == [
        (0, "child be stop city she like big box", 8),
        (1, "they be meet at meeting", 5),
        (2, "", 0),
        (3, "one thing he note bad news", 6),
        (4, "dog bark at cat forest every evening", 7),
    ]


def test_dictionary_resolves_ambiguous_lemmas(spark, tmp_path):
    entries = "word,part\nknife,noun\ntall,adjective\nlens,noun\nlen,noun\ncreate,verb\nhope,verb\nhop,verb\nfore,noun"
    (tmp_path / "words.csv").write_text(entries)
    data_dir = write_comments_table(
        tmp_path, ["Knives, tallest lens: created hoping, hopping forest dogs"]
    )
    lemmas = comments_lemmatize(
        spark, data_dir, str(tmp_path / "words.csv"), stop_words=["dogs"]
    )
    assert collect_sorted_rows(lemmas) == [
        (0, "knife tall lens create hope hop forest", 7)
    ]


def test_lemma_tfidf_weights(spark, tmp_path):
    (tmp_path / "words.csv").write_text(
        "word,part\nbox,noun\nboxe,noun\nbark,verb\ncat,noun\ncats,noun"
    )
    data_dir = write_comments_table(
        tmp_path,
        ["boxes so barked cats", "boxe barking cated", "barks boxes bark cat", None],
    )
    weights = weight_comment_lemmas(
        spark, data_dir, str(tmp_path / "words.csv"), ["so"]
    ).toPandas()
    assert set(weights.term) == {"boxe", "bark", "boxe bark"} and set(weights.df) == {3}
    sublinear_tf = 1 + math.log(2)
    assert list(weights.weight[weights.tf == 2]) == pytest.approx(
        [sublinear_tf / math.hypot(sublinear_tf, 1, 1)]
    )


def test_sentiment_from_lexicon_file(spark, tmp_path, any_size):
    (tmp_path / "lexicon.csv").write_text("word,weight\ngood,2\nbad,-3\na,0")
    data_dir = write_comments_table(tmp_path, ["A GOOD, good day; bad.", None])
    scores = comments_lexicon_sentiment(spark, data_dir, str(tmp_path / "lexicon.csv"))
    assert collect_sorted_rows(scores) == [
        (0, 5, 4, 4.0, -3.0, 0.25),
        (1, 0, 0, 0.0, 0.0, 0.0),
    ]
