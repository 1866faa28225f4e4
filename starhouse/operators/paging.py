"""Offset and page limit over a feed in arrival order.

Exact copies count as separate rows, and a group of copies may be very large,
so copies are collapsed to (row, copies) with a partial aggregate.  Rows are
bucketed by arrival position; the rows per bucket (a small table) get a running
sum that locates the buckets holding the page, and only those buckets' rows are
collapsed and get running sums of copies.  Each row then expands only
the positions that fall inside the page, so no task holds more than the page
and one bucket of distinct rows.  No global sort, and no scan to the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import _as_number, bucket_width


def page(
    df: DataFrame, skip: int, top: int, order_by: tuple[str, ...] = ("arrival_seq",), width: int | None = None
) -> DataFrame:
    """Rows at 1-based positions skip+1 .. skip+top in ``order_by`` order, with ``position``.

    Rows that tie on the whole order must be identical (exact copies); each
    copy counts as a row.
    """
    lead = order_by[0]
    if width is None:
        width = bucket_width(df, lead)
    cols = [F.col(f"`{c}`") for c in df.columns]
    rows = df.withColumn("__b", F.floor(_as_number(df, lead) / F.lit(width)))
    per_bucket = rows.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket (a capped count): this window moves no feed rows.
    before = Window.orderBy(F.col("__b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("__b", "__n", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    first, last = skip + 1, skip + top
    wanted = offsets.where((F.col("__off") < last) & (F.col("__off") + F.col("__n") >= first)).select(
        F.col("__b").alias("__wb"), "__off"
    )
    # Only rows of the wanted buckets are shuffled to collapse their copies.
    picked = rows.join(F.broadcast(wanted), F.col("__b").eqNullSafe(F.col("__wb")))
    picked = picked.groupBy(*cols, "__b", "__off").agg(F.count(F.lit(1)).alias("__copies"))
    inside = Window.partitionBy("__b").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    start = F.col("__off") + F.coalesce(
        F.sum("__copies").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ) + 1
    ranged = picked.withColumn("__start", start)
    lo = F.greatest(F.col("__start"), F.lit(first))
    hi = F.least(F.col("__start") + F.col("__copies") - 1, F.lit(last))
    hit = ranged.where(lo <= hi)
    return hit.select(*cols, F.explode(F.sequence(lo, hi)).alias("position"))
