"""Text cleaning, feature extraction, word counts and TF-IDF weighting for comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.words import (
    STOP_WORDS,
    letter_runs,
    lexicon_sentiment,
    mean_word_length,
    plain_text,
    plain_words,
    readable_text,
    word_count,
    words_and_ngrams,
)
from tablewright.jobs import job
from tablewright.operators.joins import KeyCounts, count_keys
from tablewright.operators.lemmas import DICTIONARY_SCHEMA, lemmatize, strip_suffixes
from tablewright.operators.outliers import trim_in_turn
from tablewright.operators.profile import describe
from tablewright.operators.sentiment import lexicon_from_labels, score_with_lexicon
from tablewright.operators.terms import (
    count_terms,
    fit_vocabulary,
    tfidf_weights,
    top_words,
)
from tablewright.session import checkpoint, ensure_parallelism
from tablewright.sources.delimited import read_csv
from tablewright.sources.tables import read_table

# A minimal default lexicon that maps words to sentiment weights.
LEXICON = {
    "best": 3,
    "good": 2,
    "thanks": 2,
    "stupid": -2,
    "idiot": -2,
    "worthless": -2,
    "pathetic": -3,
    "disgusting": -3,
}
LEXICON_SCHEMA = {"word": "string", "weight": "double"}
# Document frequency bounds: very rare and very common terms are uninformative.
MIN_HOLDERS, MAX_HOLDER_SHARE = 3, 0.9
MAX_TERMS = 100_000
TRIMMED_FRACTION = 0.9


def load_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments that have a ``toxic`` label of 0 or 1."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
    )
    return read_table(spark, data_dir, "documents").join(labels, "doc_id")


def text_features() -> dict[str, Column]:
    """Return word count and mean word length expressions for the ``text`` column."""
    return {"word_count": word_count("text"), "avg_word_len": mean_word_length("text")}


def unigrams_and_bigrams(stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the unigrams and bigrams of the ``text`` column after normalisation and stop word removal."""
    return words_and_ngrams(plain_words("text", stop_words), longest=2)


def compute_tfidf(
    comments: DataFrame,
    terms: Column,
    max_terms: int = MAX_TERMS,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Return one row per comment and vocabulary term, with ``tf``, ``df`` and the sublinear TF-IDF ``weight``.

    Pass precomputed row and key ``counts`` for the comments to avoid an extra scan.
    """
    term_counts = count_terms(comments, "doc_id", terms)
    counts = count_keys(term_counts, "doc_id") if counts is None else counts
    vocabulary = fit_vocabulary(
        term_counts, MIN_HOLDERS, MAX_HOLDER_SHARE, max_terms, documents=counts.rows
    )
    weights = tfidf_weights(
        term_counts, "doc_id", vocabulary, sublinear=True, counts=counts
    )
    return weights.select("doc_id", F.inline("weights")).select(
        "doc_id", "term", "tf", "df", "weight"
    )


def compute_lemma_tfidf(
    comments: DataFrame, dictionary: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Apply :func:`compute_tfidf` to lemma unigrams and bigrams, using a (``word``, ``part``) dictionary table."""
    counts = count_keys(comments, "doc_id")
    lemmas = strip_suffixes(
        comments, "doc_id", plain_words("text", stop_words), dictionary, counts
    )
    unique_key_counts = KeyCounts(rows=counts.keys, keys=counts.keys)
    return compute_tfidf(
        lemmas, words_and_ngrams(F.col("lemmas"), longest=2), counts=unique_key_counts
    )


@job
def comments_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each comment into normalised text for word counts and readable text without links, tags or emoji."""
    comments = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    return comments.select(
        "doc_id",
        plain_text("text").alias("plain"),
        readable_text("text").alias("social"),
    )


@job
def comments_text_features(
    spark: SparkSession, data_dir: str, lexicon: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute the word count, mean word length and lexicon sentiment score of each comment."""
    comments = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    sentiment = lexicon_sentiment("text", LEXICON if lexicon is None else lexicon)
    return comments.withColumns({**text_features(), "sentiment": sentiment}).drop(
        "text"
    )


@job
def comments_trimmed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the top 10% of comments by each text feature in sequence, then compute summary statistics by class."""
    features = text_features()
    comments = ensure_parallelism(
        load_labelled_comments(spark, data_dir), "doc_id"
    ).withColumns(features)
    trimmed_df = trim_in_turn(
        checkpoint(comments.select("toxic", *features)),
        list(features),
        TRIMMED_FRACTION,
    )
    return describe(trimmed_df, list(features), ["toxic"]).withColumnRenamed(
        "column_name", "measure"
    )


@job
def comments_lexicon_sentiment(
    spark: SparkSession, data_dir: str, lexicon_path: str | None = None
) -> DataFrame:
    """Score each comment's sentiment using a CSV lexicon (``word``, ``weight``) of any size.

    If ``lexicon_path`` is omitted, the lexicon is derived from the labelled comments: words associated with
    toxic comments get negative weights, and words associated with non-toxic comments get positive weights.
    """
    if lexicon_path:
        lexicon = read_csv(spark, lexicon_path, LEXICON_SCHEMA)
    else:
        lexicon = lexicon_from_labels(
            load_labelled_comments(spark, data_dir), letter_runs("text"), "toxic"
        )
    return score_with_lexicon(
        read_table(spark, data_dir, "documents"), "doc_id", letter_runs("text"), lexicon
    )


@job
def comments_top_words(
    spark: SparkSession,
    data_dir: str,
    top: int = 200,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the most frequent words in toxic and in non-toxic comments."""
    comments = ensure_parallelism(load_labelled_comments(spark, data_dir), "doc_id")
    return top_words(comments, plain_words("text", stop_words), top, ["toxic"])


@job
def comments_tfidf(
    spark: SparkSession,
    data_dir: str,
    stop_words: Sequence[str] = STOP_WORDS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Compute sublinear TF-IDF weights for the unigrams and bigrams of each comment."""
    return compute_tfidf(
        read_table(spark, data_dir, "documents"),
        unigrams_and_bigrams(stop_words),
        max_terms,
    )


@job
def weight_comment_lemmas(
    spark: SparkSession,
    data_dir: str,
    dictionary_path: str,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute TF-IDF weights for the lemmas of each comment, using a CSV dictionary (``word``, ``part``)."""
    dictionary = read_csv(spark, dictionary_path, DICTIONARY_SCHEMA)
    return compute_lemma_tfidf(
        read_table(spark, data_dir, "documents"), dictionary, stop_words
    )


@job
def comments_lemmatize(
    spark: SparkSession,
    data_dir: str,
    dictionary_path: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Lemmatize each comment by part of speech, in preparation for term weighting.

    An optional CSV dictionary (``word``, ``part``) resolves forms that are ambiguous from spelling alone.
    """
    dictionary = (
        read_csv(spark, dictionary_path, DICTIONARY_SCHEMA) if dictionary_path else None
    )
    lemmas = lemmatize(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        plain_words("text"),
        stop_words,
        dictionary,
    )
    return lemmas.select(
        "doc_id",
        F.array_join("lemmas", " ").alias("lemmas"),
        F.size("lemmas").alias("n_lemmas"),
    )
