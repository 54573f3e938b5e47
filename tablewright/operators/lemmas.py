"""English lemmatization by part of speech (POS).

A dictionary is a table of base forms with ``word`` and ``part`` columns. It is applied with joins and can be any
size. A word's lemma depends only on the dictionary and the word's own document, never on other documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rules import first_match
from tablewright.functions.words import in_context
from tablewright.operators.joins import (
    KeyCounts,
    broadcast_if_small,
    fits_broadcast,
    split_duplicate_keys,
)
from tablewright.session import checkpoint, ensure_parallelism, task_count
from tablewright.sources.tables import literal_table

DICTIONARY_SCHEMA = {"word": "string", "part": "string"}
# Regular suffixes that are appended to a base form without changing its spelling.
SUFFIXES = {"noun": ("s", "es"), "verb": ("s", "es", "ed", "ing")}
# English inflection rules for each part of speech, as (suffix pattern, replacement) pairs.
INFLECTION_RULES = {
    "noun": (
        ("(?<![su])s$", ""),
        ("ies$", "y"),
        ("(s|x|z|ch|sh|o)es$", "$1"),
        ("ves$", "f"),
        ("ves$", "fe"),
    ),
    "verb": (
        ("(?<!s)s$", ""),
        ("ie[sd]$", "y"),
        ("(s|x|z|ch|sh|o)es$", "$1"),
        ("(ed|ing)$", "e"),
        ("(ed|ing)$", ""),
        (r"([bdglmnprt])\1(ed|ing)$", "$1"),
    ),
    "adjective": (
        ("i(er|est)$", "y"),
        ("(er|est)$", "e"),
        ("(er|est)$", ""),
        (r"([bdgmnt])\1(er|est)$", "$1"),
    ),
}
# Inflections identifiable from spelling alone, for use without a dictionary. The first matching rule applies.
PLURAL_RULES = (
    ("(..)ies$", "$1y"),
    ("(ss|x|zz|ch|sh)es$", "$1"),
    ("(..[^isu])s$", "$1"),
)
FALLBACK_RULES = {
    "noun": PLURAL_RULES,
    "verb": (
        *PLURAL_RULES,
        ("(..)ied$", "$1y"),
        ("eed$", "eed"),
        (r"(..)([bdgmnprt])\2(ed|ing)$", "$1$2"),
        ("^([^aeiou]*[aeiou][^aeiouwxy])(ed|ing)$", "$1e"),
        ("(..([^aeo]at|[bdgkpt]l|[cuvz]|[^ns]g|[^s]s))(ed|ing)$", "$1e"),
        ("^(?=.{3,}(?:ed|ing)$)([^aeiouy]*+[aeiouy].*)(ed|ing)$", "$1"),
    ),
    "adjective": (("(..)i(er|est)$", "$1y"), (r"([bdgmnt])\1(er|est)$", "$1")),
}
INFLECTED_SUFFIX_PATTERN = "(s|ed|ing|er|est)$"
# Common irregular forms, keyed by lemma.
IRREGULAR_FORMS = {
    "be": "am are is was were been being",
    "have": "has had having",
    "do": "does did done doing",
    "go": "goes went gone going",
    "say": "said",
    "make": "made",
    "take": "took taken",
    "give": "gave given",
    "get": "got gotten",
    "come": "came",
    "know": "knew known",
    "think": "thought",
    "write": "wrote written",
    "run": "ran",
    "good": "better best",
    "bad": "worse worst",
    "man": "men",
    "woman": "women",
    "child": "children",
    "foot": "feet",
    "tooth": "teeth",
    "mouse": "mice",
}
# Common words that look inflected but are already base forms.
BASE_FORMS = (
    "always anything besides ceiling during evening everything hers hundred indeed morning naked news nothing ours "
    "perhaps sacred series something sometimes species theirs towards wedding whereas wicked yours"
).split()
# Function words have no regular inflections, so they are excluded as candidate lemmas.
FUNCTION_WORDS = "and any but even for her him how its nor not off our out she the was who why yet you".split()
# Words that typically precede a noun or a verb.
NOUN_CONTEXT_WORDS = (
    "the",
    "an",
    "this",
    "these",
    "those",
    "my",
    "your",
    "his",
    "her",
    "its",
    "our",
    "their",
)
VERB_CONTEXT_WORDS = (
    "he",
    "she",
    "it",
    "we",
    "you",
    "they",
    "who",
    "to",
    "not",
    "will",
    "would",
    "can",
    "should",
)
MIN_LEMMA_LENGTH = 3


def part_of_speech(word: Column, prev_word: Column, next_word: Column) -> Column:
    """Tag a word as 'noun', 'verb' or 'adjective' based on its suffix and the adjacent words."""
    rules = [
        (
            word.endswith("est") | (word.endswith("er") & (next_word == "than")),
            "adjective",
        ),
        (prev_word.isin(*NOUN_CONTEXT_WORDS), "noun"),
        (
            word.endswith("ed")
            | word.endswith("ing")
            | prev_word.isin(*VERB_CONTEXT_WORDS),
            "verb",
        ),
    ]
    return first_match(rules, "noun")


def _explode_tagged_tokens(df: DataFrame, key: str, words: Column) -> DataFrame:
    """Explode documents into one row per ``word``, with its position (``place``) and POS tag (``part``).

    Repartitioning by key before exploding shuffles less data than repartitioning the tokens.
    """
    tokenized = df.repartition(task_count(df.sparkSession), key).select(
        key, words.alias("_words")
    )
    tokens = tokenized.select(
        key, F.posexplode_outer(in_context("_words")).alias("place", "token")
    )
    pos_tag = part_of_speech(
        F.col("token.word"), F.col("token.before"), F.col("token.after")
    )
    return tokens.select(key, "place", "token.word", pos_tag.alias("part"))


def _apply_lemmas(
    tokens: DataFrame, key: str, lemmas: DataFrame, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Collect each document's tokens in order, replacing those found in ``lemmas`` with their ``lemma``."""
    joined = tokens.join(
        broadcast_if_small(lemmas), lemmas.drop("lemma").columns, "left"
    )
    keep_token = F.col("word").isNotNull() & ~F.col("word").isin(*stop_words)
    entry = F.when(
        keep_token, F.struct("place", F.coalesce("lemma", "word").alias("lemma"))
    )
    return joined.groupBy(key).agg(
        F.sort_array(F.collect_list(entry))["lemma"].alias("lemmas")
    )


def lemmatize(
    df: DataFrame,
    key: str,
    words: Column,
    stop_words: Sequence[str] = (),
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``lemmas`` in token order, with stop words removed.

    POS tags are inferred from adjacent words. With a ``dictionary``, a word listed under its tag is unchanged,
    and any other maps to the first candidate from the inflection rules that is in the dictionary. Without one,
    only the spelling-based fallback rules apply. Common irregular forms are handled in both cases.
    """
    tokens = _explode_tagged_tokens(df, key, words)
    word = F.col("word")
    pos_tag = F.col("part")
    lemma = F.col("lemma")
    irregular = {
        form: base
        for base, spellings in IRREGULAR_FORMS.items()
        for form in spellings.split()
    }
    forms = (
        tokens.filter(word.rlike(INFLECTED_SUFFIX_PATTERN))
        .select("word", "part")
        .distinct()
    )
    forms = forms.filter(~word.isin(*BASE_FORMS, *irregular))

    fallback_lemma = first_match(
        (
            (pos_tag == tag) & word.rlike(pattern),
            F.regexp_replace(word, pattern, replacement),
        )
        for tag, rules in FALLBACK_RULES.items()
        for pattern, replacement in rules
    )
    if dictionary is None:
        candidates = forms.select(
            "*", F.posexplode(F.array(fallback_lemma)).alias("rank", "lemma")
        )
    else:
        candidate_array = first_match(
            (
                pos_tag == tag,
                F.array(
                    word,
                    fallback_lemma,
                    *(F.regexp_replace(word, *rule) for rule in rules),
                ),
            )
            for tag, rules in INFLECTION_RULES.items()
        )
        known_lemmas = dictionary.select(F.col("word").alias("lemma"), "part")
        candidates = forms.select(
            "*", F.posexplode(candidate_array).alias("rank", "lemma")
        )
        candidates = candidates.join(known_lemmas, known_lemmas.columns, "semi")
    valid_candidates = candidates.filter(
        (F.length(lemma) >= MIN_LEMMA_LENGTH) & ~lemma.isin(*FUNCTION_WORDS)
    )
    regular = valid_candidates.groupBy("word", "part").agg(
        F.min_by("lemma", "rank").alias("lemma")
    )
    exceptions = [
        (form, tag, base)
        for form, base in irregular.items()
        for tag in INFLECTION_RULES
    ]
    lemmas = regular.union(
        literal_table(
            df.sparkSession, exceptions, "word string, part string, lemma string"
        )
    )
    return _apply_lemmas(tokens, key, lemmas, stop_words)


def strip_suffixes(
    df: DataFrame,
    key: str,
    words: Column,
    dictionary: DataFrame,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Return each document's ``lemmas`` using only the dictionary, for text where word order is uninformative.

    Dictionary words are unchanged. Other words are stripped of the shortest regular suffix that leaves a dictionary
    word with a matching part of speech. If the dictionary can be broadcast, tokens are looked up without exploding.
    The result has one row per key. Passing precomputed key ``counts`` can avoid the scan for duplicate keys.
    """
    suffixes = first_match(
        (
            (F.col("part") == tag, F.lit(["", *tag_suffixes]))
            for tag, tag_suffixes in SUFFIXES.items()
        ),
        F.lit([""]),
    )
    forms = dictionary.select(
        F.col("word").alias("lemma"), F.explode(suffixes).alias("ending")
    )
    lemmas = forms.groupBy(F.concat("lemma", "ending").alias("word"))
    lemmas = checkpoint(
        lemmas.agg(F.min_by("lemma", F.length("ending")).alias("lemma"))
    )
    if not fits_broadcast(lemmas):
        return _apply_lemmas(_explode_tagged_tokens(df, key, words), key, lemmas)
    broadcast_lemmas = df.sparkSession.sparkContext.broadcast(lemmas.toArrow())

    def look_up_lemmas(token_lists: pa.Array) -> pa.Array:
        tokens = token_lists.flatten()
        row_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().fill_null(0)
        )
        matches = broadcast_lemmas.value["lemma"].take(
            pc.index_in(tokens, broadcast_lemmas.value["word"].combine_chunks())
        )
        offsets = np.searchsorted(
            row_indices[np.asarray(tokens.is_valid())], np.arange(len(token_lists) + 1)
        ).astype("int32")
        return pa.ListArray.from_arrays(
            offsets, pc.coalesce(matches.combine_chunks(), tokens).drop_null()
        )

    unique_df, duplicates_df = split_duplicate_keys(df, key, counts)
    result = ensure_parallelism(unique_df, key).select(
        key, F.arrow_udf(look_up_lemmas, "array<string>")(words).alias("lemmas")
    )
    return (
        result
        if duplicates_df is None
        else result.union(
            _apply_lemmas(
                _explode_tagged_tokens(duplicates_df, key, words), key, lemmas
            )
        )
    )
