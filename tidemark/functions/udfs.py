"""User functions registered by name for Spark SQL.

* Scalar: ``register_scaled_hash`` creates a SQL function whose body is a
  built-in expression, so it runs in the JVM with no Python per row. The
  factor is a parameter fixed at registration, like a constructor argument.
* Table: ``register_split_function`` creates a SQL table function usable with
  ``LATERAL``; its body is ``explode`` over the JVM-style split.
  ``register_table_class`` does the same for a user's Python class.
* Aggregate: ``register_mean_aggregate`` registers a grouped-aggregate Pandas
  UDF (Arrow batches). Spark cannot merge partial results of a Python
  aggregate, so each group is handed to one Python worker whole; for large
  groups use ``mean_aggregate`` (sum and count, merged map-side).
* Per-task set-up/tear-down: ``map_with_task_setup`` runs a per-partition
  function over Arrow batches with ``TaskContext`` available.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_python_code

def jvm_hash_sql(arg: str) -> str:
    """SQL text of the JVM ``String.hashCode`` of ``arg`` as a signed long
    (null stays null), through the JDK's static ``Objects.hashCode``."""
    return f"(CASE WHEN {arg} IS NULL THEN NULL ELSE CAST(reflect('java.util.Objects', 'hashCode', {arg}) AS BIGINT) END)"


def scaled_hash_sql(arg: str, factor: int) -> str:
    """SQL text of ``hashCode(arg) * factor`` wrapped to a signed 32-bit int."""
    m = f"pmod({jvm_hash_sql(arg)} * {int(factor)}L, 4294967296L)"
    return f"CAST(CASE WHEN {m} >= 2147483648L THEN {m} - 4294967296L ELSE {m} END AS INT)"


def register_scaled_hash(spark: SparkSession, name: str, factor: int) -> str:
    """Register ``name(s STRING) -> INT`` = 32-bit string hash times ``factor``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        f"RETURN {scaled_hash_sql('s', factor)}"
    )
    return name


def register_split_function(spark: SparkSession, name: str, separator: str) -> str:
    """Register table function ``name(s STRING) -> TABLE(word STRING, word_len INT)``.

    Splits at each literal ``separator``; empty tokens inside or at the start
    are kept, trailing ones dropped (``String.split`` rules); ``word_len`` is
    in UTF-16 code units.
    """
    quoted = "".join("\\\\" + ch if not ch.isalnum() else ch for ch in separator)
    trimmed = f"regexp_replace(s, '(?:{quoted})+\\\\z', '')"
    tokens = (
        f"CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN array('') "
        f"WHEN {trimmed} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({trimmed}, '{quoted}', -1) END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        f"RETURNS TABLE(word STRING, word_len INT) RETURN "
        f"SELECT w, CAST(octet_length(encode(w, 'UTF-16BE')) DIV 2 AS INT) "
        f"FROM (SELECT explode({tokens}) AS w)"
    )
    return name


def register_table_class(spark: SparkSession, name: str, table_class: type, schema: str) -> str:
    """Register a user's Python class as table function ``name``, usable with ``LATERAL`` on tables and streams.

    Its ``eval`` takes the arguments of a call and yields result rows as tuples of ``schema``. Rows
    reach Python in Arrow batches.
    """
    ship_python_code()
    spark.udtf.register(name, F.udtf(table_class, returnType=schema, useArrow=True))
    return name


def register_mean_aggregate(spark: SparkSession, name: str) -> str:
    """Register ``name(x DOUBLE) -> DOUBLE``: mean of non-null values (sum/count),
    null when there are none, as a grouped-aggregate Pandas UDF."""
    ship_python_code()

    @F.pandas_udf(T.DoubleType())
    def mean_udf(values: pd.Series) -> float:
        acc_sum, acc_count = 0.0, 0
        valid = values.dropna()
        acc_sum += float(valid.sum())
        acc_count += int(valid.size)
        return acc_sum / acc_count if acc_count else None

    spark.udf.register(name, mean_udf)
    return name


def mean_aggregate(value: Column) -> Column:
    """The same mean as a mergeable built-in aggregate (sum and count)."""
    return F.sum(value) / F.count(value)


def map_with_task_setup(
    df: DataFrame,
    schema: T.StructType | str,
    setup: Callable[[TaskContext], object],
    func: Callable[[pd.DataFrame, object], pd.DataFrame],
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Map Arrow batches with per-task set-up and tear-down.

    ``setup(ctx)`` runs once per task before its first batch and returns a
    resource handed to every ``func(batch, resource)`` call; ``teardown`` runs
    once after the task's last batch, also when the task has no rows.
    """

    ship_python_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup(TaskContext.get())
        try:
            for pdf in batches:
                yield func(pdf, resource)
        finally:
            if teardown is not None:
                teardown(resource)

    return df.mapInPandas(run, schema)
