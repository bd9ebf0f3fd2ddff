"""Jobs over free text lines (``text_lines``) and the two-port keyed lines.

Processing time is ``arrival_ms``. Tokenising follows JVM ``String.split``:
empty tokens inside or at the start are kept, trailing ones dropped.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.udfs import map_with_task_setup, register_split_function
from tidemark.operators import basic, text
from tidemark.sources.tables import keyed_lines, text_lines


def text_line_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed text line; ``value`` is the line exactly."""
    return text_lines(spark, base_dir).select("line_id", "arrival_ms", F.col("line").alias("value"))


TEXT_LINE_ROWS_SQL = "SELECT line_id, arrival_ms, line AS value FROM text_lines"


def merged_text_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of port-8888 lines, port-8889 lines and text lines, duplicates kept."""
    kl = keyed_lines(spark, base_dir).select("port", "line_id", "arrival_ms", "line")
    inputs = {
        "p8888": kl.where(F.col("port") == 8888).drop("port"),
        "p8889": kl.where(F.col("port") == 8889).drop("port"),
        "text": text_lines(spark, base_dir).select("line_id", "arrival_ms", "line"),
    }
    return basic.union_tagged(inputs).select("source", "line_id", "arrival_ms", "line")


MERGED_TEXT_STREAMS_SQL = """
SELECT 'p8888' AS source, line_id, arrival_ms, line FROM keyed_lines WHERE port = 8888
UNION ALL SELECT 'p8889', line_id, arrival_ms, line FROM keyed_lines WHERE port = 8889
UNION ALL SELECT 'text', line_id, arrival_ms, line FROM text_lines
"""


def whitespace_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens split at single whitespace characters, counted per 1 ms window."""
    return text.word_count_tumbling(text_lines(spark, base_dir), "line", "arrival_ms", 1).select(
        "word", "window_start_ms", "cnt"
    )


# JVM split at single ASCII whitespace, trailing empty tokens dropped.
_DUCK_WS_TOKENS = r"""
  CASE WHEN line = '' THEN ['']
       WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"""

WHITESPACE_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT arrival_ms, unnest({_DUCK_WS_TOKENS}) AS word FROM text_lines)
SELECT word, arrival_ms AS window_start_ms, count(*) AS cnt FROM t GROUP BY word, arrival_ms
"""


def sliding_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words counted per 6 s window sliding every 3 s."""
    return text.word_count_sliding(text_lines(spark, base_dir), "line", "arrival_ms", 6000, 3000)


SLIDING_WORD_COUNTS_SQL = """
WITH t AS (SELECT arrival_ms, unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines),
  s AS (SELECT word, floor(arrival_ms / 3000.0)::BIGINT * 3000 AS s FROM t WHERE word <> ''
        UNION ALL
        SELECT word, floor(arrival_ms / 3000.0)::BIGINT * 3000 - 3000 FROM t WHERE word <> '')
SELECT word, s AS window_start_ms, s + 6000 AS window_end_ms, count(*) AS cnt FROM s GROUP BY word, s
"""


def semicolon_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateral join of each line to a SQL table function splitting it on ``;``."""
    register_split_function(spark, "split_words", ";")
    text_lines(spark, base_dir).select("line_id", F.col("line").alias("s")).createOrReplaceTempView("text_split_input")
    return spark.sql(
        "SELECT t.line_id, t.s, w.word, w.word_len FROM text_split_input t, LATERAL split_words(t.s) w"
    )


SEMICOLON_SPLIT_SQL = r"""
WITH t AS (SELECT line_id, line AS s,
                  CASE WHEN line = '' THEN [''] WHEN rtrim(line, ';') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ';'), ';') END AS toks FROM text_lines),
  u AS (SELECT line_id, s, unnest(toks) AS word FROM t)
SELECT line_id, s, word,
       CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_len
FROM u
"""


def _task_name(ctx: TaskContext) -> str:
    if ctx is None:
        return "task-local"
    return f"stage{ctx.stageId()}-part{ctx.partitionId()}-try{ctx.attemptNumber()}"


def task_labelled_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line labelled with the task that mapped it; set-up names the task
    once, tear-down releases it once."""

    def setup(ctx):
        return {"task": _task_name(ctx)}

    def label(pdf, res):
        return pdf.assign(task=res["task"])[["line_id", "task"]]

    def teardown(res):
        res.clear()

    return map_with_task_setup(
        text_lines(spark, base_dir).select("line_id"), "line_id long, task string", setup, label, teardown
    )


def keyless_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records for a message-log topic: null key, the line as UTF-8 text value."""
    return text_lines(spark, base_dir).select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))


KEYLESS_RECORDS_SQL = "SELECT NULL::VARCHAR AS key, line AS value FROM text_lines"
