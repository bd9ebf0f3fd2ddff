"""Text operators: tokenising lines, lateral splits and windowed word counts.

Tokenising is done with built-in ``split``/``explode``; the JVM split rule
(trailing empty tokens dropped) comes from ``functions.strings.jvm_split``.
Word counts are grouped aggregates, so repeated words are combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.strings import ASCII_WHITESPACE, jvm_split, utf16_length
from tidemark.operators.windows import sliding_starts

# Runs of characters that are not ASCII letters, ASCII digits or underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def lateral_split(df: DataFrame, text_col: str, separator_regex: str) -> DataFrame:
    """Inner lateral join of each row to its tokens: adds ``word`` and ``word_len``.

    Tokens follow the JVM split rule; ``word_len`` counts UTF-16 code units.
    Rows with no token give no output row.
    """
    return df.withColumn("word", F.explode(jvm_split(text_col, separator_regex))).withColumn(
        "word_len", utf16_length("word")
    )


def whitespace_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """One row per token split at each single ASCII whitespace character."""
    return df.withColumn("word", F.explode(jvm_split(text_col, ASCII_WHITESPACE)))


def word_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Lower-case by Unicode rules, split on non-word runs, drop empty tokens."""
    toks = F.filter(F.split(F.lower(F.col(text_col)), NON_WORD_RUN, -1), lambda t: t != "")
    return df.withColumn("word", F.explode(toks))


def word_count_tumbling(df: DataFrame, text_col: str, time_col: str, size_ms: int) -> DataFrame:
    """Whitespace-token counts per tumbling window of ``size_ms``."""
    toks = whitespace_tokens(df.where(F.col(time_col).isNotNull()), text_col)
    t = F.col(time_col)
    start = t - F.pmod(t, F.lit(int(size_ms)))
    return toks.groupBy("word", start.alias("window_start_ms")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count_sliding(
    df: DataFrame, text_col: str, time_col: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """Lower-cased word counts per sliding window.

    Lines are tokenised first and the words counted per line and window
    start before the shuffle (partial aggregation).
    """
    toks = word_tokens(df.where(F.col(time_col).isNotNull()), text_col)
    toks = toks.withColumn("window_start_ms", F.explode(sliding_starts(time_col, size_ms, slide_ms)))
    out = toks.groupBy("word", "window_start_ms").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(
        "word",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(int(size_ms))).alias("window_end_ms"),
        "cnt",
    )
