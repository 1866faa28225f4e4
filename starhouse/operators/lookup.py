"""Dimension lookups: equi-joins that leave the join strategy to Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left", null_safe: bool = False
) -> DataFrame:
    """Join ``dim`` to ``df`` on equal key columns, keeping ``df``'s rows (by default).

    Every matching dimension row is joined: a key held twice in ``dim`` doubles
    the row.  ``null_safe`` matches NULL keys to each other.

    There is no broadcast hint: Spark ships ``dim`` to every task if its bytes,
    known when the join starts, are under ``spark.sql.autoBroadcastJoinThreshold``,
    and else shuffles both sides and splits hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return df.join(dim, keys, how)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(dim[k])
        cond = c if cond is None else cond & c
    out = df.join(dim, cond, how)
    return out.select(
        *[df[c] for c in df.columns], *[dim[c] for c in dim.columns if c not in keys]
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once, from ``left``.

    The right side's keys are renamed first, so both sides may come from one
    DataFrame (a self-join) without ambiguity.
    """
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(f"`{k}`").eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
