"""Jobs that find what someone should look at: break-ins, doubtful payments, and how orders end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import keyed_prefix
from tidemark.session import scratch_dir
from tidemark.sources.tables import login_events, order_events

SEGMENT_MS = 600_000


def suspected_breakins(
    spark: SparkSession, base_dir: str, least_fails: int = 3, gap_ms: int = 5000
) -> DataFrame:
    """Successful logins right after ``least_fails`` or more failures of the same user.

    A run goes on while each event comes less than ``gap_ms`` after the failure
    before it. The break-ins are appended to an alert folder and read from there.
    """
    logins = login_events(spark, base_dir).dropDuplicates(["event_id"])
    order, segment = ["event_ms", "event_id"], F.floor(F.col("event_ms") / SEGMENT_MS)
    before = F.struct("event_ms", "event_id", "is_fail")
    logins = keyed_prefix(logins, ["user_id"], order, segment, {"before": ("max", before)}, inclusive=False)
    goes_on = F.col("before.is_fail") & (F.col("event_ms") - F.col("before.event_ms") < gap_ms)
    start = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("event_ms", "event_id"))
    runs = keyed_prefix(logins, ["user_id"], order, segment, {"run": ("max", start)})
    # A success ends its run, so a run holds one at most.
    ends = runs.groupBy("user_id", "run").agg(
        F.max(F.when(~F.col("is_fail"), F.struct("event_id", "event_ms", "ip_addr"))).alias("login"),
        F.min(F.when(F.col("is_fail"), F.col("event_ms"))).alias("first_fail_ms"),
        F.count_if("is_fail").alias("fails"),
        F.countDistinct(F.when(F.col("is_fail"), F.col("ip_addr"))).alias("fail_addresses"),
    )
    found = ends.where(F.col("login").isNotNull() & (F.col("fails") >= least_fails)).select(
        "login.event_id", "user_id", F.col("login.event_ms").alias("login_ms"), "login.ip_addr",
        "first_fail_ms", "fails", "fail_addresses")
    alerts = scratch_dir(spark, "suspected-breakins")
    found.write.mode("append").parquet(alerts)
    return spark.read.schema(found.schema).parquet(alerts)


SUSPECTED_BREAKINS_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events),
  b AS (SELECT *, coalesce(lag(is_fail) OVER w AND event_ms - lag(event_ms) OVER w < 5000, false) AS goes_on
        FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id)),
  r AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY user_id ORDER BY event_ms, event_id
                                                      ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT s.event_id, s.user_id, s.event_ms AS login_ms, s.ip_addr, min(f.event_ms) AS first_fail_ms,
       count(*) AS fails, count(DISTINCT f.ip_addr) AS fail_addresses
FROM r s JOIN r f ON f.user_id = s.user_id AND f.run = s.run AND f.is_fail
WHERE NOT s.is_fail GROUP BY ALL HAVING count(*) >= 3
"""


def payments_to_review(spark: SparkSession, base_dir: str, limit_ms: int = 10_000) -> DataFrame:
    """Payments without an order, repeated, after a cancellation, or too late, with the first such reason."""
    kind = F.lower(F.trim("order_type"))
    events = order_events(spark, base_dir).withColumn("kind", kind).where(F.col("kind").isin("create", "pay", "cancel"))
    place = F.struct("order_ms", "event_id")
    seen = keyed_prefix(
        events, ["order_id"], ["order_ms", "event_id"], F.floor(F.col("order_ms") / SEGMENT_MS),
        {
            "created": ("max", F.when(F.col("kind") == "create", place)),
            "cancelled": ("max", F.when(F.col("kind") == "cancel", place)),
            "payments": ("count", F.when(F.col("kind") == "pay", F.lit(1))),
        },
        inclusive=False,
    )
    reason = (
        F.when(F.col("created").isNull(), "no_create")
        .when(F.col("payments") > 0, "repeated")
        .when(F.col("cancelled") > F.col("created"), "cancelled")
        .when(F.col("order_ms") - F.col("created.order_ms") >= limit_ms, "late")
    )
    return seen.where(F.col("kind") == "pay").select(
        "event_id", "order_id", F.col("order_ms").alias("pay_ms"), reason.alias("reason")
    ).where("reason IS NOT NULL")


PAYMENTS_TO_REVIEW_SQL = """
WITH e AS (SELECT *, lower(trim(order_type, ' ')) AS kind,
                  row_number() OVER (PARTITION BY order_id ORDER BY order_ms, event_id) AS n FROM order_events),
  p AS (SELECT p.event_id, p.order_id, p.order_ms AS pay_ms,
               max(o.n) FILTER (o.kind = 'create') AS created, max(o.order_ms) FILTER (o.kind = 'create') AS created_ms,
               max(o.n) FILTER (o.kind = 'cancel') AS cancelled, count(*) FILTER (o.kind = 'pay') AS payments
        FROM e p LEFT JOIN e o ON o.order_id = p.order_id AND o.n < p.n
        WHERE p.kind = 'pay' GROUP BY ALL)
SELECT event_id, order_id, pay_ms,
       CASE WHEN created IS NULL THEN 'no_create' WHEN payments > 0 THEN 'repeated'
            WHEN cancelled > created THEN 'cancelled' ELSE 'late' END AS reason
FROM p WHERE created IS NULL OR payments > 0 OR cancelled > created OR pay_ms - created_ms >= 10000
"""


def logins_from_new_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins from an address that the user never logged in from before, written to an alert output.

    Only the first login from each address can be one, so logins are reduced to these before they are shuffled.
    A user's first address is nothing unusual.
    """
    logins = login_events(spark, base_dir).where(~F.col("is_fail") & F.col("ip_addr").isNotNull())
    firsts = logins.groupBy("user_id", "ip_addr").agg(F.min(F.struct("event_ms", "event_id")).alias("first"))
    firsts = firsts.select("first.event_id", "user_id", F.col("first.event_ms").alias("login_ms"), "ip_addr")
    counted = keyed_prefix(
        firsts, ["user_id"], ["login_ms", "event_id"], F.floor(F.col("login_ms") / SEGMENT_MS),
        {"known_addresses": ("count", F.lit(1))}, inclusive=False,
    ).where("known_addresses > 0")
    alerts = scratch_dir(spark, "new-address-logins")
    counted.write.mode("append").parquet(alerts)
    return spark.read.schema(counted.schema).parquet(alerts)


LOGINS_FROM_NEW_ADDRESSES_SQL = """
WITH l AS (SELECT DISTINCT event_id, user_id, event_ms, ip_addr FROM login_events WHERE NOT is_fail AND ip_addr IS NOT NULL),
  n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ip_addr ORDER BY event_ms, event_id) AS time FROM l),
  f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ms, event_id) - 1 AS known_addresses FROM n WHERE time = 1)
SELECT event_id, user_id, event_ms AS login_ms, ip_addr, known_addresses FROM f WHERE known_addresses > 0
"""


def hourly_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of their creation, how many orders were paid, cancelled or left open, and how long paying took.

    The first payment or cancellation after an order's creation decides. Pay times are counted per hour and
    millisecond first, so the exact percentiles are read from these counts, not from all orders.
    """
    kind, place = F.lower(F.trim("order_type")), F.struct("order_ms", "event_id")
    events = order_events(spark, base_dir).withColumn("kind", kind).where(F.col("kind").isin("create", "pay", "cancel"))
    seen = keyed_prefix(
        events, ["order_id"], ["order_ms", "event_id"], F.floor(F.col("order_ms") / SEGMENT_MS),
        {"created": ("min", F.when(F.col("kind") == "create", place))},
    ).where("created IS NOT NULL")
    orders = seen.groupBy("order_id").agg(
        F.min("created.order_ms").alias("created_ms"),
        F.min(F.when(F.col("kind") != "create", F.struct("order_ms", "event_id", "kind"))).alias("end"),
    )
    pay_ms = F.when(F.col("end.kind") == "pay", F.col("end.order_ms") - F.col("created_ms"))
    hour = F.col("created_ms") - F.pmod("created_ms", F.lit(3_600_000))
    times = orders.groupBy(hour.alias("hour_start_ms"), F.coalesce("end.kind", F.lit("open")).alias("state"), pay_ms.alias("pay_ms")).count()
    paid = F.when(F.col("state") == "pay", F.col("count")).otherwise(0)
    per_hour = Window.partitionBy("hour_start_ms")
    ranked = times.withColumns({"paid": F.sum(paid).over(per_hour), "up_to": F.sum(paid).over(per_hour.orderBy("pay_ms"))})

    def number(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("count"))), F.lit(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("paid") * percent, F.col("pay_ms")))

    return ranked.groupBy("hour_start_ms").agg(
        F.sum("count").alias("orders"), number("pay").alias("paid"), number("cancel").alias("cancelled"), number("open").alias("open"),
        percentile(50).alias("median_pay_ms"), percentile(95).alias("p95_pay_ms"))


HOURLY_CONVERSION_SQL = """
WITH e AS (SELECT *, lower(trim(order_type, ' ')) AS kind FROM order_events),
  c AS (SELECT order_id, min((order_ms, event_id)) AS created FROM e WHERE kind = 'create' GROUP BY order_id),
  o AS (SELECT c.order_id, created[1] AS created_ms, arg_min(kind, (order_ms, event_id)) AS state, min(order_ms) AS end_ms
        FROM c LEFT JOIN e ON e.order_id = c.order_id AND kind IN ('pay', 'cancel') AND (order_ms, event_id) > created GROUP BY ALL),
  h AS (SELECT created_ms // 3600000 * 3600000 AS hour_start_ms, state, end_ms - created_ms AS pay_ms FROM o),
  r AS (SELECT *, row_number() OVER (PARTITION BY hour_start_ms, state ORDER BY pay_ms) AS n,
               count(*) OVER (PARTITION BY hour_start_ms, state) AS of FROM h)
SELECT hour_start_ms, count(*) AS orders, count(*) FILTER (state = 'pay') AS paid, count(*) FILTER (state = 'cancel') AS cancelled,
       count(*) FILTER (state IS NULL) AS open, min(pay_ms) FILTER (state = 'pay' AND n * 2 >= of) AS median_pay_ms,
       min(pay_ms) FILTER (state = 'pay' AND n * 100 >= of * 95) AS p95_pay_ms
FROM r GROUP BY hour_start_ms
"""
