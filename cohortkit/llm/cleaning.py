"""Line-first cleaning: drop bad lines, then drop texts that lost too much.

Only DataFrame functions are used. ``_let`` binds a costly array once where a lambda reads
it again and again; otherwise it would be computed anew for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Characters that may end a sentence, or close a quotation or bracket after its end.
LINE_ENDS = ".!?…:;。！？؟।\"'”’»)]"
#: Characters that part the items of menus and breadcrumbs.
SEPARATORS = "|›•·→"
MARKS = f"[!{SEPARATORS}{SYMBOLS}]"
#: Phrases of page furniture, looked for in short lines only.
BOILERPLATE = ("all rights reserved|privacy policy|cookie policy|terms of (use|service)|uses cookies|enable javascript|"
               "is licensed under|sign up for|subscribe to our|share this|lorem ipsum")
BOILERPLATE_WORDS = 30
#: Marks of each kind (symbols, separators, exclamation marks) per word from which a line fails.
MARKS_PER_WORD = 0.2
#: Share of its words that a text must keep.
KEPT_SHARE = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Words of a text; none for a blank one."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more.

    Sorting the windows by hash puts equal ones side by side. Of the repeated ones, by
    position, each adds the words that the one before it did not reach.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    repeated = _let(F.array_sort(windows), lambda w: F.array_sort(F.transform(F.filter(w, lambda x, k: (
        F.coalesce(x["hash"] == F.get(w, k - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(w, k + 1)["hash"], F.lit(False)))),
        lambda x: x["at"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate(repeated, start, lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered["n"])


def _good_line(line: Column) -> Column:
    """Whether a line with words passes the punctuation, navigation and boilerplate rules."""
    return _let(F.btrim(line, F.lit(SPACES)), _good_words)


def _good_words(line: Column) -> Column:
    """The rules for a trimmed line. Most lines hold no mark at all, so marks are counted, and words
    counted against them, only where there are some."""
    n = F.size(F.split(line, SPACE_RUN))
    few = lambda characters, spare=0: _count(line, characters) <= MARKS_PER_WORD * n + spare
    marks = ~line.rlike(MARKS) | (few("!", 1) & few(SEPARATORS) & few(SYMBOLS))
    return F.lit(LINE_ENDS).contains(F.right(line, F.lit(1))) & marks & ~((n <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with measures of each text, its good lines and a verdict.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in three-word
    windows that occur twice or more), ``base_failed`` (under 50 words, or over half of them
    repeated), ``clean_text`` (the lines that pass), ``n_clean_words`` and ``kept`` (the base
    rules hold and at least half of the words are in good lines). Columns of these names are
    replaced. A null or blank text has no words, an empty ``clean_text``, and is not kept.
    Texts are read whole; no row depends on another, so nothing is shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    measured = docs.withColumns({
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(F.filter(lines, _good_line), "\n"),
        "_counts": _let(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("words"), _repeated_words(w).cast("long").alias("repeated"))),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumns({"n_words": F.col("_counts.words"), "n_repeat_words": F.col("_counts.repeated"),
                                  "n_clean_words": F.size(_words(F.col("clean_text"))).cast("long")}).drop("_counts")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_clean_words") >= KEPT_SHARE * F.col("n_words"))))
