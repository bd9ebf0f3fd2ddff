"""Jobs over page actions: visits, and the lookup that led to each click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_prefix
from tidemark.sources.tables import page_actions

SEGMENT_MS = 600_000


def action_visits(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """One row per visit: a user's actions, each less than ``gap_ms`` after the one before.

    Two actions in one span of ``gap_ms`` always share a visit. So actions are
    first summed up per user and span, on the map side, and only these sums are
    put in order per user, however busy the user is.
    """
    spans = page_actions(spark, base_dir).groupBy("user_key", F.floor(F.col("action_ms") / gap_ms).alias("span")).agg(
        F.min("action_ms").alias("first_ms"),
        F.max("action_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_if(F.col("action") == "lookup").alias("lookups"),
        F.sum("amount").alias("amount"),
    )
    in_order = Window.partitionBy("user_key").orderBy("span")
    pause = F.col("first_ms") - F.lag("last_ms").over(in_order)
    starts = spans.withColumn("starts", F.when(pause < gap_ms, 0).otherwise(1))
    visits = starts.withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_key", "visit").agg(
        F.min("first_ms").alias("visit_start_ms"),
        F.max("last_ms").alias("visit_end_ms"),
        F.sum("actions").alias("actions"),
        F.sum("clicks").alias("clicks"),
        F.sum("lookups").alias("lookups"),
        F.sum("amount").alias("total_amount"),
    ).drop("visit")


ACTION_VISITS_SQL = """
WITH a AS (SELECT *, action_ms - lag(action_ms) OVER (PARTITION BY user_key ORDER BY action_ms) AS pause FROM page_actions),
  v AS (SELECT *, sum(CASE WHEN pause < 1800000 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_key ORDER BY action_ms RANGE UNBOUNDED PRECEDING) AS visit FROM a)
SELECT user_key, min(action_ms) AS visit_start_ms, max(action_ms) AS visit_end_ms, count(*) AS actions,
       count(*) FILTER (action = 'click') AS clicks, count(*) FILTER (action = 'lookup') AS lookups,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM v GROUP BY user_key, visit
"""


def clicks_with_last_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the latest lookup of the same user at or before it, if any.

    A running maximum over the user's actions, not a join: the work doesn't grow
    with the number of pairs, and a busy user is spread over many tasks.
    """
    actions = page_actions(spark, base_dir).where(F.col("action").isin("click", "lookup")).select(
        "action_id", "user_key", "action_ms", (F.col("action") == "click").alias("is_click"))
    lookup = F.when(~F.col("is_click"), F.struct("action_ms", "action_id"))
    matched = keyed_prefix(
        actions, ["user_key"], ["action_ms", "is_click", "action_id"], F.floor(F.col("action_ms") / SEGMENT_MS),
        {"lookup": ("max", lookup)},
    )
    return matched.where("is_click").select(
        F.col("action_id").alias("click_id"), "user_key", F.col("action_ms").alias("click_ms"),
        F.col("lookup.action_id").alias("lookup_id"), F.col("lookup.action_ms").alias("lookup_ms"))


CLICKS_WITH_LAST_LOOKUP_SQL = """
WITH p AS (SELECT c.action_id AS click_id, c.user_key, c.action_ms AS click_ms,
                  l.action_id AS lookup_id, l.action_ms AS lookup_ms
           FROM page_actions c LEFT JOIN page_actions l
             ON l.action = 'lookup' AND l.user_key = c.user_key AND l.action_ms <= c.action_ms
           WHERE c.action = 'click')
SELECT * FROM p
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY lookup_ms DESC NULLS LAST, lookup_id DESC) = 1
"""
