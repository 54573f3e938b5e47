"""Quality rules, lines first: remove the lines that are not prose, then reject documents that lose too much.

Everything is a column expression on one row, so there is no shuffle, and no step is quadratic in a text's length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName, let_binding
from tablewright.functions.numbers import fill_null, ratio_or_zero
from tablewright.llm.texts import WORD, array_sum, words

# Says whether a line fails.
LineRule = Callable[[Column], Column]

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_REMOVED_FRACTION = 0.3

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"[.!?…。！？।؟]"
MENU_SEPARATOR = r"[|•·›»]"
# Phrases of page furniture. They mark a line only if it is short, since prose may well mention them.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
BOILERPLATE_CHARS = 160
CHARS_PER_SEPARATOR = 40
CHARS_PER_SYMBOL = 10


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def lacks_sentence(line: Column) -> Column:
    """No sentence ends anywhere in the line: a heading, a caption or a list of keywords."""
    return ~line.rlike(SENTENCE_END)


def is_symbol_noise(line: Column) -> Column:
    """Over a tenth of the line is markup symbols."""
    return _count_matches(line, SYMBOL) * CHARS_PER_SYMBOL > F.length(line)


def is_navigation(line: Column) -> Column:
    """Several separators with only short entries between them: a menu or a trail of links."""

    def dense(separators: Column) -> Column:
        return (separators > 1) & (separators * CHARS_PER_SEPARATOR > F.length(line))

    return let_binding(_count_matches(line, MENU_SEPARATOR), dense)


def is_boilerplate(line: Column) -> Column:
    """A short line with a stock phrase of web pages."""
    return (F.length(line) <= BOILERPLATE_CHARS) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE)}"
    )


LINE_RULES: Mapping[str, LineRule] = {
    "punctuation": lacks_sentence,
    "symbols": is_symbol_noise,
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
}


def repeated_word_count(terms: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of the words lie in a window that occurs twice or more among them, its first occurrence included."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return (entry.run == F.get(ranked, index - 1).run) | (
                entry.run == F.get(ranked, index + 1).run
            )

        return F.sort_array(F.filter(ranked, has_twin).start)

    def words_under(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return array_sum(gains)

    def count(runs: Column) -> Column:
        ranked = F.sort_array(
            F.transform(
                runs,
                lambda run, start: F.struct(run.alias("run"), start.alias("start")),
            )
        )
        any_repeat = F.size(F.array_distinct(runs)) < F.size(runs)
        return F.when(
            any_repeat, let_binding(let_binding(ranked, repeated_starts), words_under)
        )

    def run_at(start: Column) -> Column:
        return F.concat_ws(" ", *(terms[start + step] for step in range(window)))

    runs = F.transform(F.sequence(F.lit(0), F.size(terms) - window), run_at)
    return fill_null(F.when(F.size(terms) > window, let_binding(runs, count)), 0)


def _word_metrics(terms: Column) -> Column:
    return F.struct(
        F.size(terms).cast("long").alias("n_words"),
        F.length(F.concat_ws("", terms)).cast("long").alias("word_chars"),
        repeated_word_count(terms).alias("n_repeat_words"),
    )


def clean_lines(
    text: ColumnOrName = "text", rules: Mapping[str, LineRule] = LINE_RULES
) -> Column:
    """A struct of the ``text`` without its blank, repeated and failing lines, and what was lost.

    ``n_dup_lines`` equal an earlier line, and ``n_failed_lines`` of the others break a rule. ``lost_share`` is
    the share of both in the characters of all lines that have a word.
    """

    def passes(line: Column) -> Column:
        return ~reduce(
            operator.or_, (rule(line) for rule in rules.values()), F.lit(False)
        )

    def summary(lines: Column, distinct: Column, kept: Column) -> Column:
        before, after = (F.length(F.concat_ws("", part)) for part in (lines, kept))
        return F.struct(
            F.concat_ws("\n", kept).alias("text"),
            (F.size(lines) - F.size(distinct)).cast("long").alias("n_dup_lines"),
            (F.size(distinct) - F.size(kept)).cast("long").alias("n_failed_lines"),
            let_binding(
                before, lambda whole: ratio_or_zero(whole - after, whole)
            ).alias("lost_share"),
        )

    def clean(lines: Column) -> Column:
        return let_binding(
            F.array_distinct(lines),
            lambda distinct: let_binding(
                F.filter(distinct, passes), lambda kept: summary(lines, distinct, kept)
            ),
        )

    return let_binding(
        F.filter(F.split(fill_null(text, ""), "\n"), lambda line: line.rlike(WORD)),
        clean,
    )


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = MAX_REMOVED_FRACTION,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """For each row, ``doc_id``, the fields of :func:`clean_lines`, measures of the raw text, and the verdict.

    The measures are ``n_words``, ``word_chars``, ``n_symbols`` and ``n_repeat_words``. A text has ``base_failed``
    if it is too short or too repetitive. It is ``kept`` if it has not, and cleaning costs it at most
    ``max_lost_share``; a value right on a limit passes.

    A null text is empty, and so too short. Rows are judged one by one, whatever their ids and repeats. An empty
    table gives an empty result. Other columns are ignored.
    """
    findings = F.struct(
        clean_lines("text", rules).alias("clean"),
        let_binding(words(), _word_metrics).alias("raw"),
        _count_matches(fill_null("text", ""), SYMBOL).alias("n_symbols"),
    )
    # Behind a generator the findings are computed once, however many filters and columns use them.
    measured = docs.select("doc_id", F.inline(F.array(findings))).select(
        "doc_id", "clean.*", "raw.*", "n_symbols"
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return measured.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("lost_share") <= max_lost_share),
        }
    )
