"""The previous row of a group in a given order, without one task per group.

A window partitioned by the group alone would send a hot group (one property
holding a tenth of all sales) to a single task.  Rows are instead split into
chunks by a coarse monotone function of the order (for example the day): the
previous row inside a chunk comes from a chunk-local window, and the first row
of each chunk takes the last row of the group's preceding chunk, found on a
small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def previous_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the preceding row.

    Rows are ordered by ``order`` inside each group (the order must be total);
    ``chunk`` must be non-decreasing in that order.  The first row of a group
    gets NULLs.
    """
    g = list(group)
    fields = list(dict.fromkeys([*order, *carry]))
    # Group and chunk as one struct key: never NULL (NULL fields compare equal), so the
    # chunk window and the join below share one hash partitioning.
    with_chunk = df.withColumn("__g", F.struct(*g)).withColumn("__chunk", chunk)
    with_chunk = with_chunk.withColumn("__gc", F.struct("__g", "__chunk"))
    w = Window.partitionBy("__gc").orderBy(*order)
    local = with_chunk.withColumns({f"__l_{c}": F.lag(c).over(w) for c in carry}).withColumn(
        "__first", F.row_number().over(w) == 1
    )
    last = with_chunk.groupBy("__g", "__chunk").agg(
        F.max_by(F.struct(*fields), F.struct(*order)).alias("__last")
    )
    # One row per (group, chunk); a hot group has one row per chunk here.
    wc = Window.partitionBy("__g").orderBy("__chunk")
    prev_chunk = last.select(F.struct("__g", "__chunk").alias("__gc"), F.lag("__last").over(wc).alias("__pl"))
    # ``local`` is already partitioned by ``__gc``, so this join moves only the summary.
    joined = local.join(prev_chunk, "__gc", "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("__first"), F.col(f"__pl.{c}")).otherwise(F.col(f"__l_{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
    )
