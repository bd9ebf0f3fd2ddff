"""Timer chains and runs of events on streams, with what they carry over kept in tables.

A timer chain arms a timer only when none is armed, so each step depends on the one
before. One pass over a micro-batch in order of time walks the chains of all keys of a
task side by side; sorting by time alone is several times cheaper than by key and time.
What a key carries to the next micro-batch is one row in ``BatchTables``, so a job that
was stopped goes on from there. Rows must come in order of time from one micro-batch to
the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.events import consecutive_failures
from tidemark.session import ship_python_code
from tidemark.sources.streams import tasks_for
from tidemark.streaming.carried import BatchTables, split_end

# When a timer is due that isn't armed.
NEVER_MS = 2**63 - 1
# A firing has the time it was due and the count of earlier rows; a state also has the last value.
CHAIN = "sensor_id string, at_ms long, cnt long, value double, kind string"


def walk_chains(delay_ms: int, rises_only: bool, now_ms: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A scan over rows in order of time that gives the firings of every key's timers, and each key's state at the end.

    A row arms a timer ``delay_ms`` ahead unless one is armed. With ``rises_only``, only a value above the last one
    does, and one below it disarms the timer. A timer fires before any row at its instant, and if it is due by ``now_ms``.
    Carried states come first, at ``-NEVER_MS``. Memory holds three numbers for each key of the task.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        new = (NEVER_MS, 0, float("nan"))
        chains: dict[str | None, tuple[int, int, float]] = {}
        for pdf in batches:
            fired: list[tuple] = []
            columns = [pdf[c].tolist() for c in ("sensor_id", "at_ms", "due_ms", "cnt", "value")]
            for key, at, carried_due, carried_cnt, value in zip(*columns):
                if at == -NEVER_MS:
                    chains[key] = carried_due, carried_cnt, value
                    continue
                due, cnt, last = chains.get(key, new)
                if due <= at:
                    fired.append((key, due, cnt, None, "fired"))
                    due = NEVER_MS
                if rises_only and value < last:
                    due = NEVER_MS
                elif due == NEVER_MS and (value > last or not rises_only):
                    due = at + delay_ms
                chains[key] = due, cnt + 1, value
            if fired:
                yield frame(fired)
        for some in batched(chains.items(), 100_000):
            yield frame([(key, due, cnt, None, "fired") for key, (due, cnt, _) in some if due <= now_ms])
            yield frame([(key, due if due > now_ms else NEVER_MS, cnt, last, "state") for key, (due, cnt, last) in some])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["sensor_id", "at_ms", "cnt", "value", "kind"])

    return scan


def chain_writer(tables: BatchTables, delay_ms: int, rises_only: bool) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of the timer chains of ``walk_chains`` over readings, by order of arrival.

    The table ``chains`` gets the firings and the states, each kind in folders of its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, ended = split_end(batch)
        _, now = tables.newest(batch_id, arrived, "arrival_ms", ended)
        states = tables.last("chains", batch_id, CHAIN).where("kind = 'state'")
        carried = states.select(
            "sensor_id", F.lit(-NEVER_MS).alias("at_ms"), F.lit(None).cast("long").alias("reading_id"),
            F.col("at_ms").alias("due_ms"), "cnt", "value")
        none = F.lit(0).cast("long")
        rows = arrived.where("arrival_ms IS NOT NULL").select(
            "sensor_id", F.col("arrival_ms").alias("at_ms"), "reading_id",
            none.alias("due_ms"), none.alias("cnt"), F.col("temperature").alias("value"))
        ship_python_code()
        parts = carried.unionByName(rows).repartition(tasks_for(tables.spark, states.count()), "sensor_id")
        # Time comes first: it settles nearly every comparison without a look at the rows.
        in_order = parts.sortWithinPartitions("at_ms", "reading_id").drop("reading_id")
        scan = walk_chains(delay_ms, rises_only, -NEVER_MS if now is None else now)
        tables.write("chains", batch_id, in_order.mapInPandas(scan, CHAIN), "kind")

    return write


def failed_login_writer(tables: BatchTables, limit_ms: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of three consecutive failed logins of a user within ``limit_ms``, by event time.

    A match that ends in a later micro-batch began less than ``limit_ms`` before its end, so only the logins of that
    last stretch are carried over.
    """
    schema = "event_id long, user_id string, event_ms long, is_fail boolean, ip_addr string, fresh boolean"

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived, ended = split_end(batch)
        _, newest = tables.newest(batch_id, arrived, "event_ms", ended)
        fresh = arrived.select("event_id", "user_id", "event_ms", "is_fail", "ip_addr", F.lit(True).alias("fresh"))
        logins = tables.last("open", batch_id, schema).unionByName(fresh)
        still_open = F.col("event_ms") > F.lit(None if newest is None else newest - limit_ms).cast("long")
        tables.write("open", batch_id, logins.where(still_open).withColumn("fresh", F.lit(False)))
        tables.write("matches", batch_id, consecutive_failures(logins, limit_ms, "fresh").where("fresh").drop("fresh"))

    return write
