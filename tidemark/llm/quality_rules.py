"""Quality rules whose limits adapt to the language and source of a text.

Two fixed rules reject what no setting can use: texts under 20 words, and texts
with more than 30% of their words in repeated eight-word passages. All other
rules measure a share (symbols a word, capitals a letter, repeated lines, ...)
and reject a text that lies far outside what is usual among texts of its language
and source. What is usual comes from quantile sketches over all texts: a limit is
the median plus ``SPREADS`` times the distance from the lower tenth to the median,
plus a least distance, so that a measure which is nearly always zero does not
reject every text that has any of it. The upper half plays no part, so junk does
not widen the limits as long as it is the smaller half. Sources with few texts
use the merged sketches of their language.

Everything is DataFrame expressions. Null texts count as empty and are rejected;
null languages and sources are groups like any other. Repeated rows each get
their own result. An empty table gives no rows. ``keep_good`` keeps all columns;
its own working names start with ``_quality``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, scratch_dir

BLANK = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
PASSAGE = 8
#: Measure -> least distance between the median and the limit.
MEASURES = {"symbols": 0.1, "capitals": 0.1, "exclamations": 0.2, "repeated_lines": 0.3, "repeated_words": 0.2, "digits": 0.3}
SPREADS = 8
LEAST_TEXTS = 50
MOST_BROADCAST = 100_000


def repeated_words(hashes: Column) -> Column:
    """How many words lie in passages of eight words that occur twice or more in the text.

    ``hashes`` has a hash for each eight words in a row, by position.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def twice(all_: Column) -> Column:
        def place(own: Column, i: Column) -> Column:
            same = (F.get(all_, i - 1)["hash"] == own["hash"]) | (F.get(all_, i + 1)["hash"] == own["hash"])
            return F.when(same, own["at"])

        return F.sort_array(F.array_compact(F.transform(all_, place)))

    def cover(state: Column, at: Column) -> Column:
        new = at + PASSAGE - F.greatest(at, state["end"])
        return F.struct((at + PASSAGE).alias("end"), (state["total"] + new).alias("total"))

    # An array of one binds the sorted array to a name, so that it is made once.
    places = F.transform(F.array(placed), twice)[0]
    covered = F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), cover)["total"]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``_quality``: counts over the whole text, the fixed rules, and each measure."""

    def passages(words: Column) -> Column:
        last = F.size(words) - PASSAGE

        def one(i: Column) -> Column:
            return F.xxhash64(*[F.get(words, i + k) for k in range(PASSAGE)])

        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), one)).otherwise(F.array().cast("array<bigint>"))

    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANK))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP, -1))
    hashes = F.transform("_quality_words", lambda word: F.xxhash64(word))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANK)) != "")

    def count(kept: str) -> Column:
        """Characters of the text in the class ``kept``."""
        return F.length(F.regexp_replace(text, f"[^{kept}]++", "")).cast("long")

    made = (
        docs.withColumn("_quality_words", words)
        .withColumn("_quality_lines", lines)
        .withColumn("_quality_passages", F.transform(F.array(hashes), passages)[0])
        .withColumn("_quality_n", F.size("_quality_words").cast("long"))
        .withColumn("_quality_chars", F.length(F.array_join("_quality_words", "")).cast("long"))
        .withColumn("_quality_symbols", count(r"#*$%&|<>"))
        .withColumn("_quality_dup_lines", (F.size("_quality_lines") - F.size(F.array_distinct("_quality_lines"))).cast("long"))
        .withColumn("_quality_repeated", repeated_words(F.col("_quality_passages")))
    )
    n, chars = F.greatest("_quality_n", F.lit(1)), F.greatest("_quality_chars", F.lit(1))
    shares = {
        "symbols": F.col("_quality_symbols") / n,
        "capitals": count(r"\p{Lu}") / chars,
        "exclamations": count("!") / n,
        "repeated_lines": F.col("_quality_dup_lines") / F.greatest(F.size("_quality_lines"), F.lit(1)),
        "repeated_words": F.col("_quality_repeated") / n,
        "digits": count("0-9") / chars,
    }
    failed = (F.col("_quality_n") < 20) | (100 * F.col("_quality_repeated") > 30 * F.col("_quality_n"))
    found = F.struct(
        F.col("_quality_n").alias("n_words"),
        F.col("_quality_chars").alias("word_chars"),
        F.col("_quality_symbols").alias("n_symbols"),
        F.col("_quality_dup_lines").alias("n_dup_lines"),
        F.col("_quality_repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        *[share.alias(name) for name, share in shares.items()],
    )
    return made.select(*docs.columns, found.alias("_quality"))


def limits(measured: DataFrame) -> DataFrame:
    """The limit of each measure for every language and source, from sketches that are merged per language."""
    group = [F.coalesce(name, F.lit("")).alias(f"_quality_{name}") for name in ("lang", "source")]
    own = measured.where("NOT _quality.base_failed").groupBy(*group).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(f"_quality.{m}")).alias(m) for m in MEASURES]
    ).checkpoint()
    merged = own.groupBy("_quality_lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])

    def limit(measure: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= LEAST_TEXTS, F.col(measure)).otherwise(F.col(f"all_{measure}"))
        median, tenth = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.1))
        return (median + SPREADS * (median - tenth) + least).alias(measure)

    found = own.join(merged, "_quality_lang")
    return found.select("_quality_lang", "_quality_source", F.struct(*[limit(m, d) for m, d in MEASURES.items()]).alias("_quality_limits"))


def judged(measured: DataFrame, basis: DataFrame) -> DataFrame:
    """Add the verdict ``_quality_kept`` to ``measured``, with limits from ``basis``."""
    found = limits(basis).checkpoint()
    found = F.broadcast(found) if found.count() <= MOST_BROADCAST else found
    keyed = measured.withColumns({f"_quality_{name}": F.coalesce(name, F.lit("")) for name in ("lang", "source")})
    within = [F.col(f"_quality.{m}") <= F.col(f"_quality_limits.{m}") for m in MEASURES]
    usual = F.coalesce(F.forall(F.array(*within), lambda ok: ok), F.lit(True))
    joined = keyed.join(found, ["_quality_lang", "_quality_source"], "left")
    return joined.select(*measured.columns, (~F.col("_quality.base_failed") & usual).alias("_quality_kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source) that pass all rules.

    Rows and measures are written once below the checkpoint folder, where they stay, since the result reads
    them. Otherwise, Spark would measure texts again for each condition on their measures.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "quality")
    with_measures(docs).write.parquet(folder)
    measured = spark.read.parquet(folder)
    return judged(measured, measured).where("_quality_kept").select(*docs.columns)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and say whether it is kept."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    checkpoint_root(spark)
    measured = with_measures(docs).drop("text").checkpoint()
    return judged(measured, measured).select("doc_id", *[f"_quality.{c}" for c in counts], F.col("_quality_kept").alias("kept"))
