"""Jobs over login, order, page-action and message-log tables.

Sequence jobs order each key's events by ``(time, id)``; exact copies are
separate events. Join jobs pair clicks with lookups of the same user key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.groups import LargestValues, aggregate_rows
from tidemark.operators import basic, joins, patterns
from tidemark.sources.lines import parse_topic_reading
from tidemark.sources.tables import login_events, order_events, page_actions, sensor_readings, topic_records


def consecutive_failures(logins: DataFrame, limit_ms: int, *of_last: str) -> DataFrame:
    """Three directly consecutive failed logins of one user in less than ``limit_ms``, with columns ``of_last`` of the third."""
    fail = F.col("is_fail")
    m = patterns.consecutive_matches(
        logins, "user_id", "event_ms", "event_id", [fail, fail, fail], limit_ms,
        carry=["event_id", "ip_addr", "event_ms", *of_last],
    )
    return m.select(
        "user_id",
        F.col("step1_event_id").alias("first_event_id"),
        F.col("step2_event_id").alias("second_event_id"),
        F.col("step3_event_id").alias("third_event_id"),
        F.col("step1_ip_addr").alias("first_ip"),
        F.col("step2_ip_addr").alias("second_ip"),
        F.col("step3_ip_addr").alias("third_ip"),
        F.col("step1_event_ms").alias("first_ms"),
        F.col("step3_event_ms").alias("last_ms"),
        *[F.col(f"step3_{c}").alias(c) for c in of_last],
    )


def failed_login_triples(spark: SparkSession, base_dir: str, limit_ms: int = 5000) -> DataFrame:
    """Three directly consecutive failed logins of one user within 5 s."""
    return consecutive_failures(login_events(spark, base_dir), limit_ms)


FAILED_LOGIN_TRIPLES_SQL = """
WITH o AS (
  SELECT user_id, event_id, ip_addr, event_ms, is_fail,
         lead(event_id, 1) OVER w AS id2, lead(event_id, 2) OVER w AS id3,
         lead(ip_addr, 1) OVER w AS ip2, lead(ip_addr, 2) OVER w AS ip3,
         lead(is_fail, 1) OVER w AS f2, lead(is_fail, 2) OVER w AS f3,
         lead(event_ms, 2) OVER w AS ms3
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id))
SELECT user_id, event_id AS first_event_id, id2 AS second_event_id, id3 AS third_event_id,
       ip_addr AS first_ip, ip2 AS second_ip, ip3 AS third_ip, event_ms AS first_ms, ms3 AS last_ms
FROM o WHERE is_fail AND f2 AND f3 AND ms3 - event_ms < 5000
"""


def order_payment_outcomes(spark: SparkSession, base_dir: str, limit_ms: int = 10000) -> DataFrame:
    """``paid`` when a create is directly followed by pay within 10 s;
    ``timeout`` (at create + 10 s) when nothing follows in time."""
    d = order_events(spark, base_dir)
    out = patterns.followed_within(
        d, "order_id", "order_ms", "event_id",
        F.col("order_type") == "create", F.col("order_type") == "pay", limit_ms,
    )
    return out.select(
        "order_id", F.col("start_id").alias("create_event_id"),
        F.when(F.col("status") == "matched", F.lit("paid")).otherwise(F.col("status")).alias("status"),
        F.col("start_ms").alias("create_ms"), "event_ms",
    )


ORDER_PAYMENT_OUTCOMES_SQL = """
WITH o AS (
  SELECT order_id, event_id, order_type, order_ms,
         lead(order_type) OVER w AS nt, lead(order_ms) OVER w AS nms
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY order_ms, event_id))
SELECT order_id, event_id AS create_event_id,
       CASE WHEN nms IS NULL OR nms >= order_ms + 10000 THEN 'timeout' ELSE 'paid' END AS status,
       order_ms AS create_ms,
       CASE WHEN nms IS NULL OR nms >= order_ms + 10000 THEN order_ms + 10000 ELSE nms END AS event_ms
FROM o WHERE order_type = 'create'
  AND (nms IS NULL OR nms >= order_ms + 10000 OR nt = 'pay')
"""


def order_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """``create`` events once, ``pay`` events twice, everything else dropped."""
    d = order_events(spark, base_dir).select("event_id", "order_type")
    return basic.fan_out_by_value(d, "order_type", {"create": 1, "pay": 2})


ORDER_FAN_OUT_SQL = """
SELECT event_id, order_type FROM order_events WHERE order_type IN ('create', 'pay')
UNION ALL SELECT event_id, order_type FROM order_events WHERE order_type = 'pay'
"""


def _sides(spark, base_dir):
    readings = sensor_readings(spark, base_dir)
    actions = page_actions(spark, base_dir)
    left = [F.lit("reading").alias("side"), F.col("sensor_id").alias("key"), F.col("temperature").alias("amount")]
    right = [F.lit("action").alias("side"), F.col("user_key").alias("key"), F.col("amount").cast("double").alias("amount")]
    return readings, actions, left, right


def mapped_two_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and page actions, each mapped by its own function into one type."""
    readings, actions, left, right = _sides(spark, base_dir)
    return basic.co_map(readings, actions, left, right)


MAPPED_TWO_INPUTS_SQL = """
SELECT 'reading' AS side, sensor_id AS key, temperature AS amount FROM sensor_readings
UNION ALL SELECT 'action', user_key, CAST(amount AS DOUBLE) FROM page_actions
"""


def flat_mapped_two_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two numbered rows per reading and one per page action, in one type."""
    readings, actions, left, right = _sides(spark, base_dir)
    out = basic.co_flat_map(readings, actions, left, right, 2, 1)
    return out.withColumn("copy", F.col("copy").cast("int"))


FLAT_MAPPED_TWO_INPUTS_SQL = """
SELECT 'reading' AS side, sensor_id AS key, temperature AS amount, 1 AS copy FROM sensor_readings
UNION ALL SELECT 'reading', sensor_id, temperature, 2 FROM sensor_readings
UNION ALL SELECT 'action', user_key, CAST(amount AS DOUBLE), 1 FROM page_actions
"""


def _clicks_lookups(spark, base_dir):
    a = page_actions(spark, base_dir)
    clicks = a.where(F.col("action") == "click").select(
        "user_key", F.col("action_id").alias("click_id"), F.col("amount").alias("click_amount"),
        F.col("action_ms").alias("click_ms"),
    )
    lookups = a.where(F.col("action") == "lookup").select(
        "user_key", F.col("action_id").alias("lookup_id"), F.col("amount").alias("lookup_amount"),
        F.col("action_ms").alias("lookup_ms"),
    )
    return clicks, lookups


def same_window_pairs(spark: SparkSession, base_dir: str, size_ms: int = 4000) -> DataFrame:
    """Clicks and lookups of one user key in the same 4 s event-time window."""
    clicks, lookups = _clicks_lookups(spark, base_dir)
    j = joins.window_join(clicks, lookups, "user_key", "click_ms", "lookup_ms", size_ms)
    return j.select("user_key", "window_start_ms", "click_id", "lookup_id", "click_amount", "lookup_amount")


SAME_WINDOW_PAIRS_SQL = """
WITH c AS (SELECT user_key, action_id, amount, floor(action_ms / 4000.0)::BIGINT * 4000 AS ws FROM page_actions WHERE action = 'click'),
  l AS (SELECT user_key, action_id, amount, floor(action_ms / 4000.0)::BIGINT * 4000 AS ws FROM page_actions WHERE action = 'lookup')
SELECT c.user_key, c.ws AS window_start_ms, c.action_id AS click_id, l.action_id AS lookup_id,
       c.amount AS click_amount, l.amount AS lookup_amount
FROM c JOIN l ON c.user_key = l.user_key AND c.ws = l.ws
"""


def interval_pairs(spark: SparkSession, base_dir: str, lower_ms: int = -1000, upper_ms: int = 1000) -> DataFrame:
    """Each click with the lookups of its user key within one second either side."""
    clicks, lookups = _clicks_lookups(spark, base_dir)
    j = joins.interval_join(clicks, lookups, "user_key", "click_ms", "lookup_ms", lower_ms, upper_ms)
    return j.select("user_key", "click_id", "lookup_id", "click_ms", "lookup_ms")


INTERVAL_PAIRS_SQL = """
SELECT c.user_key, c.action_id AS click_id, l.action_id AS lookup_id, c.action_ms AS click_ms, l.action_ms AS lookup_ms
FROM page_actions c JOIN page_actions l
  ON c.user_key = l.user_key AND l.action_ms BETWEEN c.action_ms - 1000 AND c.action_ms + 1000
WHERE c.action = 'click' AND l.action = 'lookup'
"""


def top_two_amounts(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Per user key, the two largest action amounts with rank, by a user's aggregate of several rows."""
    d = page_actions(spark, base_dir).select("user_key", "amount")
    return aggregate_rows(d, ["user_key"], LargestValues(k), "amount int, rank int")


TOP_TWO_AMOUNTS_SQL = """
SELECT user_key, amount, rank FROM (
  SELECT user_key, amount, CAST(row_number() OVER (PARTITION BY user_key ORDER BY amount DESC) AS INTEGER) AS rank
  FROM page_actions WHERE amount IS NOT NULL) WHERE rank <= 2
"""


def topic_readings(spark: SparkSession, base_dir: str, topic: str = "sensor-readings") -> DataFrame:
    """Every record of the readings topic from offset 0, its value parsed into a
    typed reading (``ok`` false and nulls when it does not parse)."""
    d = topic_records(spark, base_dir).where(F.col("topic") == topic)
    p = parse_topic_reading(d)
    return p.select("partition", "offset", "sensor_id", "ts_ms", "temperature", "broker_ms", "ok")


TOPIC_READINGS_SQL = r"""
WITH t AS (SELECT partition, "offset", broker_ms, string_split(value, ',') AS f FROM topic_records WHERE topic = 'sensor-readings'),
  p AS (SELECT *, coalesce(len(f) = 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS ok FROM t)
SELECT partition, "offset", CASE WHEN ok THEN f[1] END AS sensor_id, CASE WHEN ok THEN try_cast(f[2] AS BIGINT) END AS ts_ms,
       CASE WHEN ok THEN try_cast(f[3] AS DOUBLE) END AS temperature, broker_ms, ok FROM p
"""


def topic_values(spark: SparkSession, base_dir: str, topic: str = "alerts-out") -> DataFrame:
    """String values of one topic in the stored message log, with their position.

    The live form (``sources.streams.message_log_stream``) reads the same
    columns from a broker for a consumer group.
    """
    d = topic_records(spark, base_dir).where(F.col("topic") == topic)
    return d.select("topic", "partition", "offset", F.col("msg_key").alias("key"), "value", "broker_ms")
