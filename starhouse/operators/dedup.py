"""Keeping one row per key by arrival order.

Feeds carry an arrival position, so "the first row of a key" is well defined
and independent of how Spark partitions the data.  ``row_number() = 1`` over a
key window lets Catalyst insert a partial ``WindowGroupLimit`` before the
shuffle, so a hot key is cut down to one row per input partition before it is
moved; no key is ever gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ("arrival_seq",)
) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by``.

    NULL keys form one group, as one would expect from a dedup on a column.
    Rows that tie on the whole order must be identical (exact copies).
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by``."""
    return first_per_key(df, keys, [F.col(c).desc() for c in order_by])


def latest_per_key(df: DataFrame, key: str, order_by: str = "arrival_seq") -> DataFrame:
    """The row of each key with the largest ``order_by``, found by an aggregate that starts before the shuffle.

    The key comes from the grouping, so Spark knows that rows lie by key and a later step by key moves none.
    """
    latest = df.groupBy(F.col(key).alias("__key")).agg(F.max_by(F.struct(*(c for c in df.columns if c != key)), order_by).alias("__row"))
    return latest.select(*(F.col("__key" if c == key else f"__row.`{c}`").alias(c) for c in df.columns))


def distinct_by(df: DataFrame, row_id: str = "arrival_seq") -> DataFrame:
    """Drop exact copies, which share a row id (feeds stamp copies with one id)."""
    return first_per_key(df, [row_id], [row_id])
