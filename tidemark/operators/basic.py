"""Per-row operators: projection, filtering, fan-out, routing and merging.

These never shuffle. Fan-out (one input row to several output rows) uses
``explode`` over a small literal array, and multi-output routing is one frame
with a tag column that each sink filters on (or writes with ``partitionBy``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_project(df: DataFrame, *columns) -> DataFrame:
    """One output row per input row, holding the given columns or expressions."""
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(column) == F.lit(value))


def select_where(df: DataFrame, columns: Sequence[str], predicate: str) -> DataFrame:
    """Project ``columns`` (SQL expressions) and filter by a SQL predicate string."""
    return df.selectExpr(*columns).where(predicate)


def fan_out_by_value(
    df: DataFrame, column: str, copies: Mapping[str, int], copy_col: str | None = None
) -> DataFrame:
    """Emit each row ``copies[value]`` times by exact match of ``column``.

    Values not in ``copies`` give no row. With ``copy_col`` the copy number
    (1, 2, ...) is added.
    """
    n = F.lit(0)
    for value, times in copies.items():
        n = F.when(F.col(column) == F.lit(value), F.lit(int(times))).otherwise(n)
    d = df.withColumn("_copies", n).where(F.col("_copies") > 0)
    d = d.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    d = d.drop("_copies")
    if copy_col:
        return d.withColumnRenamed("_copy", copy_col)
    return d.drop("_copy")


def route_with_side_output(
    df: DataFrame, side_condition: Column, main: str = "main", side: str = "alert",
    route_col: str = "route",
) -> DataFrame:
    """Every row goes to route ``main``; rows meeting ``side_condition`` also to ``side``.

    A null condition sends the row to ``main`` only.
    """
    routes = F.when(
        F.coalesce(side_condition, F.lit(False)), F.array(F.lit(main), F.lit(side))
    ).otherwise(F.array(F.lit(main)))
    cols = df.columns
    return df.select(F.explode(routes).alias(route_col), *cols)


def co_map(
    left: DataFrame, right: DataFrame, left_cols: Sequence[Column], right_cols: Sequence[Column]
) -> DataFrame:
    """Map two inputs of different types into one output type, unmatched.

    ``left_cols`` and ``right_cols`` are the output expressions per side, with
    equal names and compatible types, in the same order.
    """
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def co_flat_map(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[Column],
    right_cols: Sequence[Column],
    left_copies: int,
    right_copies: int,
    copy_col: str = "copy",
) -> DataFrame:
    """Like ``co_map`` but each side emits a fixed number of numbered copies."""
    def fan(df, cols, n):
        return df.select(*cols, F.explode(F.sequence(F.lit(1), F.lit(n))).alias(copy_col))

    return fan(left, left_cols, left_copies).unionByName(fan(right, right_cols, right_copies))


def union_tagged(inputs: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union inputs of one type, keeping duplicates, tagging each row's source."""
    frames = [df.withColumn(source_col, F.lit(tag)) for tag, df in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rename_to(df: DataFrame, names: Sequence[str], schema) -> DataFrame:
    """Rebind columns to a record type by position, then cast to its schema."""
    return df.toDF(*names).to(schema)
