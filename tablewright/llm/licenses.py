"""Detect licence names and notices using n-gram matching and diagonal voting.

Each word n-gram in a text is hashed and joined to the matching template n-grams. Each hit votes for an alignment
diagonal: its position in the text minus its position in the template. All hits of a verbatim copy lie on one
diagonal, and each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are merged
into a candidate span, which is a match if it contains enough of the template's words in order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import let_binding
from tablewright.functions.numbers import fill_null
from tablewright.llm.license_templates import TEMPLATES
from tablewright.llm.texts import content_key, utf8, word_count, words
from tablewright.operators.joins import join_lookup
from tablewright.sources.tables import literal_table

# A token consists of ASCII letters, digits and any non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MIN_COVERAGE = 0.7
MAX_SHIFT = 12
# Allow one inserted or deleted word per this many template words, so short names must match exactly.
WORDS_PER_SHIFT = 6
NGRAM_SCHEMA = (
    "template int, label string, template_words int, place int, size int, gram string"
)


def _template_ngrams(
    templates: Sequence[tuple[str, str]], ngram_size: int
) -> list[tuple]:
    """Split templates into ``NGRAM_SCHEMA`` rows. A template shorter than ``ngram_size`` yields a single n-gram."""
    rows = []
    for template_id, (label, template_text) in enumerate(templates):
        terms = re.findall(TERM, template_text.encode().lower().decode())
        if not terms:
            raise ValueError(f"The template for '{label}' has no words")
        size = min(ngram_size, len(terms))
        for offset in range(len(terms) - size + 1):
            rows.append(
                (
                    template_id,
                    label,
                    len(terms),
                    offset,
                    size,
                    " ".join(terms[offset : offset + size]),
                )
            )
    return rows


def _hits(
    docs: DataFrame, templates: Sequence[tuple[str, str]], ngram_size: int
) -> DataFrame:
    """Return one row per n-gram match, with its word offset in the text (``position``) and template (``place``)."""
    rows = _template_ngrams(templates, ngram_size)
    template_ngrams = literal_table(docs.sparkSession, rows, NGRAM_SCHEMA)
    template_ngrams = template_ngrams.withColumn(
        "hash", F.xxhash64(F.split("gram", " "))
    )
    sizes = sorted({size for *_, size, _ in rows} | {ngram_size})

    def build_ngrams(terms: Column) -> Column:
        return F.arrays_zip(
            *(F.slice(terms, shift + 1, F.size(terms)) for shift in range(ngram_size))
        )

    terms = words(F.translate("text", ascii_uppercase, ascii_lowercase), TERM)
    texts = docs.select(
        content_key(utf8()).alias("text_key"),
        let_binding(terms, build_ngrams).alias("runs"),
    )
    exploded = texts.select(
        "text_key", F.posexplode_outer("runs").alias("position", "run")
    )
    ngram = [F.col("run")[name] for name in exploded.schema["run"].dataType.names]
    hashed = exploded.withColumn(
        "hash", F.explode_outer(F.array(*(F.xxhash64(*ngram[:size]) for size in sizes)))
    )
    # Safe to broadcast: the caller supplies the template list, which does not grow with the corpus.
    joined = hashed.join(F.broadcast(template_ngrams), "hash")
    return joined.filter(
        F.array_join(F.slice(F.array(*ngram), 1, F.col("size")), " ") == F.col("gram")
    )


def _candidate_spans(hits: DataFrame, max_shift: int) -> DataFrame:
    """Group ``hits`` into bands of nearby diagonals.

    A diagonal with a single hit is dropped unless that hit covers the whole template.
    """
    group_keys = ["text_key", "template", "label", "template_words", "size"]
    votes = hits.groupBy(
        *group_keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set(F.struct("position", "place")).alias("hits"))
    candidates = votes.filter(
        (F.size("hits") > 1) | (F.col("size") == F.col("template_words"))
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    tolerance = F.least(
        F.floor(F.col("template_words") / WORDS_PER_SHIFT), F.lit(max_shift)
    )
    with_gaps = candidates.withColumn(
        "apart", F.col("diagonal") - F.lag("diagonal").over(window) > tolerance
    )
    banded = with_gaps.withColumn("band", F.count_if("apart").over(window))
    return banded.groupBy(*group_keys, "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verified_chain(hits: Column, size: Column) -> Column:
    """Greedily chain the hits that advance in both the text and the template.

    Returns the last hit in the chain, with the total number of matched words in ``cover``.
    """

    def extend_chain(last: Column, hit: Column) -> Column:
        new_words = F.least(hit.position - last.position, hit.place - last.place, size)
        return F.when(
            new_words > 0, hit.withField("cover", last.cover + new_words)
        ).otherwise(last)

    return F.aggregate(hits, hits[0].withField("cover", size), extend_chain)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_coverage: float = MIN_COVERAGE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Match each document against ``templates``, a sequence of (label, text) pairs.

    Returns ``doc_id``, ``n_words`` and ``matches`` for each row. A match has zero-based ``start`` and ``end``
    word offsets, the ``template`` index, its ``label``, and a ``score``: the fraction of template words matched
    in order. Matching ignores ASCII case and punctuation.

    Null text is treated as empty and has no matches. IDs do not affect matching, and duplicate rows each get
    the same result. Empty input returns an empty result. Other columns are ignored.
    """
    spans = _candidate_spans(_hits(docs, templates, ngram_size), max_shift)
    chained = spans.withColumn("chain", _verified_chain(F.col("hits"), F.col("size")))
    score = F.col("chain.cover") / F.col("template_words")
    cutoff = F.when(F.col("template_words") < WORDS_PER_SHIFT, 1.0).otherwise(
        min_coverage
    )
    start = F.col("hits")[0].position
    end = F.col("chain.position") + F.col("size")
    match = F.struct(
        start.alias("start"),
        end.alias("end"),
        "template",
        "label",
        score.alias("score"),
    )
    matches = (
        chained.filter(score >= cutoff)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(match)).alias("found"))
    )
    keyed = docs.select(
        "doc_id",
        content_key(utf8()).alias("text_key"),
        word_count("text", TERM).alias("n_words"),
    )
    return join_lookup(keyed, matches, ["text_key"]).select(
        "doc_id", "n_words", fill_null("found", []).alias("matches")
    )
