"""Gapless surrogate keys, computed in parallel.

``monotonically_increasing_id`` leaves gaps and a global ``row_number`` window
sends every row to one task.  Instead the rows are dealt to sorted ranges, whose
edges Spark takes from a sample of the rows, so a far-off value does not unbalance
them.  They are stored once with their task and place in it; a key is the number of
rows in earlier ranges plus the place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from starhouse.session import new_run_path

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 18
#: monotonically_increasing_id holds a row's place in its task in so many bits, and the task above them.
TASK_BITS = 33


def _as_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, NumericType):
        return F.col(name)
    raise TypeError(f"the leading order column {name!r} must be numeric or a date, not {dtype}")


def bucket_width(
    df: DataFrame,
    column: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> int:
    """Width of equal-range buckets over ``column`` holding about ``rows_per_bucket`` rows.

    One pruned aggregate over the column.  Callers may pass a cheaper superset of
    the rows to be numbered (for example the raw feed), since any width is
    correct and only balance depends on it.
    """
    v = _as_number(df, column)
    lo, hi, n = df.agg(F.min(v), F.max(v), F.count(v)).first()
    if not n:
        return 1
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    return max(1, math.ceil((float(hi) - float(lo) + 1) / buckets))


def gapless_index(df: DataFrame, order_by: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: start, start+1, ... without gaps in ``order_by`` order.

    ``order_by`` is ascending with NULLs first and must be total (rows that tie
    on it must be identical).
    """
    order = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    path = new_run_path(df.sparkSession, "numbered")
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    placed = df.sparkSession.read.parquet(path)
    # One row per task that wrote the rows, so the running sum and the broadcast stay small.
    tasks = placed.groupBy(F.shiftright("__at", TASK_BITS).alias("__task")).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    first = tasks.select("__task", F.coalesce(before, F.lit(0)).alias("__first"))
    inside = F.col("__at").bitwiseAND((1 << TASK_BITS) - 1)
    return placed.join(F.broadcast(first), F.shiftright("__at", TASK_BITS) == F.col("__task")).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("__first") + inside + F.lit(start)).cast("bigint").alias(name)
    )
