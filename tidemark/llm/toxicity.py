"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels say which texts are toxic; what carries no label is a mixture, not clean.
The classifier therefore learns from positives and unlabelled texts with the
non-negative risk estimator: the loss of unlabelled texts as clean is corrected
by the share of toxic texts among them (the class prior), and a correction that
turns negative is driven back to zero, so the model does not overfit.

Features are the distinct words of a text and their first five letters. The fit
takes at most ``most_toxic`` confirmed and ``most_unlabelled`` other texts, chosen
by a hash of their id, and keeps the ``FEATURES`` features that set the two apart
most clearly; every text is then scored whole, in parallel.

Texts whose id's CRC-32 leaves 2 when divided by 4 are held out: their labels are
never read. Null texts count as empty and get the score of a text without any
feature. Repeated rows get equal scores. With no confirmed toxic text every score
is 0. An empty table gives no rows. ``keep_civil`` keeps all columns.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root, share_package

FEATURES, STEPS, THRESHOLD = 400, 400, 0.3
NOT_LETTERS = re.compile(r"[\W\d_]+")


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, and the beginnings of the longer ones."""
    words = set(NOT_LETTERS.sub(" ", (text or "").lower()).split())
    return words | {f"{word[:5]}-" for word in words if len(word) > 5}


def fit_positive_unlabelled(toxic: np.ndarray, other: np.ndarray, prior: float, decay: float = 1e-3) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk with the logistic loss."""
    toxic, other = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, other))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        f_toxic, f_other = toxic @ weights, other @ weights
        p_toxic, p_other = 1 / (1 + np.exp(-f_toxic)), 1 / (1 + np.exp(-f_other))
        # As clean: the unlabelled texts, less the toxic ones among them.
        clean_risk = np.logaddexp(0, f_other).mean() - prior * np.logaddexp(0, f_toxic).mean()
        clean_slope = other.T @ p_other / len(other) - prior * (toxic.T @ p_toxic) / len(toxic)
        toxic_slope = -prior * (toxic.T @ (1 - p_toxic)) / len(toxic)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 5_000, most_unlabelled: int = 10_000) -> tuple[dict[str, float], float]:
    """The weight of each feature, and the bias."""

    @F.pandas_udf("array<string>")
    def as_features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(features(text)))

    checkpoint_root(docs.sparkSession)
    share_package(docs.sparkSession)
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return {}, -np.inf
    by_hash = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").select("doc_id", F.lit(True).alias("toxic")).orderBy(by_hash).limit(most_toxic)
    others = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.lit(False).alias("toxic")).orderBy(by_hash).limit(most_unlabelled)
    # At most most_toxic + most_unlabelled ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.union(others)), "doc_id")
    sample = sample.select("toxic", as_features(F.col("text")).alias("own")).checkpoint()
    n_toxic, n_other = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_other:
        return {}, -np.inf
    counts = sample.select("toxic", F.explode("own").alias("name")).groupBy("name")
    shares = counts.agg((F.count_if("toxic") / n_toxic).alias("p"), (F.count_if(~F.col("toxic")) / n_other).alias("q")).where("p > 0")
    # Standard errors between the shares of toxic and of other texts that have the feature.
    apart = F.abs(F.col("p") - F.col("q")) / F.sqrt((F.col("p") + F.col("q") + 2 / n_toxic) / n_toxic)
    names = [row.name for row in shares.orderBy(apart.desc(), "name").limit(FEATURES).collect()]
    found = sample.select("toxic", F.array_intersect("own", F.array(*map(F.lit, names))).alias("own")).collect()
    place = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(found), len(names)), dtype=np.float32)
    for i, row in enumerate(found):
        table[i, [place[name] for name in row.own]] = 1
    toxic = np.array([row.toxic for row in found])
    *weights, bias = fit_positive_unlabelled(table[toxic], table[~toxic], min(prior, 0.9)).tolist()
    return dict(zip(names, weights)), bias


def scores(docs: DataFrame, labels: DataFrame) -> Column:
    """An expression of ``text``: how likely it is toxic, from 0 to 1."""
    weights, bias = train(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [bias + sum(map(weights.__getitem__, features(text) & weights.keys())) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -500, 500))))

    return score(F.col("text"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) that score below the threshold."""
    return docs.where(scores(docs, labels) < THRESHOLD)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), scores(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
