"""Users' own Python functions over groups of rows that may be larger than memory.

* ``aggregate_rows``: an aggregate that returns several rows per group. It is run
  over each partition first, and only its states are shuffled and merged, so a busy
  group costs the shuffle one state per partition.
* ``process_windows``: a function that sees every row of a window and its bounds. It
  reads the rows batch by batch, so a huge window doesn't fill memory. All rows of a
  window go to one task, one after the other; use an aggregate where one will do.

Both read groups from partitions sorted by group. Null keys form a group of their own.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import tumbling_start
from tidemark.session import ship_python_code

#: States that a task holds before it passes them on.
MOST_STATES = 100_000


class RowsAggregate:
    """What a user's aggregate defines. States must be picklable."""

    def create(self) -> Any:
        """The state of an empty group."""
        raise NotImplementedError

    def accumulate(self, state: Any, rows: pa.RecordBatch) -> Any:
        """The state after some more rows, without their key columns."""
        raise NotImplementedError

    def merge(self, one: Any, other: Any) -> Any:
        """The state of two parts of a group together."""
        raise NotImplementedError

    def emit(self, state: Any) -> Iterable[tuple]:
        """The group's result rows."""
        raise NotImplementedError


class LargestValues(RowsAggregate):
    """The ``k`` largest non-null values of the first column with their ranks; equal values take separate ranks."""

    def __init__(self, k: int):
        self.k = k

    def create(self) -> list:
        return []

    def accumulate(self, state: list, rows: pa.RecordBatch) -> list:
        return self.merge(state, rows.column(0).drop_null().to_pylist())

    def merge(self, one: list, other: list) -> list:
        return sorted([*one, *other], reverse=True)[: self.k]

    def emit(self, state: list) -> Iterable[tuple]:
        return [(value, rank) for rank, value in enumerate(state, 1)]


def stretches(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each batch in stretches of rows with equal keys (its first ``n_keys`` columns), with the key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for column in batch.columns[:n_keys]:
            after, before = column[1:], column[:-1]
            differ = pc.fill_null(pc.not_equal(after, before), True)
            both_null = pc.and_(pc.is_null(after), pc.is_null(before))
            changes |= pc.and_not(differ, both_null).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        keys = zip(*(column.take(pa.array(cuts[:-1])).to_pylist() for column in batch.columns[:n_keys]))
        for key, a, b in zip(keys, cuts, cuts[1:]):
            yield key, batch.slice(a, b - a)


def as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows of values in batches."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arrow_schema(df: DataFrame, columns: Sequence[str], more: str) -> tuple[str, pa.Schema]:
    """Spark's and Arrow's schema of some columns of ``df`` and those in ``more``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([*(df.schema[c] for c in columns), *StructType.fromDDL(more).fields])
    return schema, to_arrow_schema(schema)


def aggregate_rows(df: DataFrame, keys: Sequence[str], aggregate: RowsAggregate, schema: str) -> DataFrame:
    """Run a user's aggregate per group of ``keys``; ``schema`` describes the rows that it emits."""
    ship_python_code()
    keys, n = list(keys), len(keys)
    states_schema, states_arrow = arrow_schema(df, keys, "state binary")
    result_schema, result_arrow = arrow_schema(df, keys, schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            states: dict[tuple, Any] = {}
            for batch in batches:
                ordered = batch.take(pc.sort_indices(batch, [(name, "ascending") for name in keys])) if batch.num_rows else batch
                for key, part in stretches(iter([ordered]), n):
                    state = states[key] if key in states else aggregate.create()
                    states[key] = aggregate.accumulate(state, part.select(range(n, part.num_columns)))
                if len(states) >= MOST_STATES:
                    yield from ((*key, pickle.dumps(state)) for key, state in states.items())
                    states.clear()
            yield from ((*key, pickle.dumps(state)) for key, state in states.items())

        yield from as_batches(rows(), states_arrow)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for key, parts in groupby(stretches(batches, n), key=lambda stretch: stretch[0]):
                state = aggregate.create()
                for _, part in parts:
                    for other in part.column(n).to_pylist():
                        state = aggregate.merge(state, pickle.loads(other))
                yield from ((*key, *row) for row in aggregate.emit(state))

        yield from as_batches(rows(), result_arrow)

    values = [c for c in df.columns if c not in keys]
    states = df.select(*keys, *values).mapInArrow(partial, states_schema)
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(final, result_schema)


def process_windows(
    df: DataFrame, key: str, time_col: str, size_ms: int, function: Callable[[Iterator[pa.RecordBatch], int, int], Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``function(batches, start_ms, end_ms)`` for every key and tumbling window of ``df``.

    ``batches`` holds all rows of the window, without key and time; ``schema`` describes the rows that
    the function returns. They follow the key.
    """
    ship_python_code()
    result_schema, result_arrow = arrow_schema(df, [key], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (name, start), parts in groupby(stretches(batches, 2), key=lambda stretch: stretch[0]):
                own = (part.select(range(2, part.num_columns)) for _, part in parts)
                yield from ((name, *row) for row in function(own, start, start + size_ms))

        yield from as_batches(rows(), result_arrow)

    values = [c for c in df.columns if c not in (key, time_col)]
    placed = df.select(key, tumbling_start(time_col, size_ms).alias("_start"), *values)
    return placed.repartition(key, "_start").sortWithinPartitions(key, "_start").mapInArrow(run, result_schema)
