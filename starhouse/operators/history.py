"""Version history of re-sent feed records.

A key's versions are its rows distinct by arrival position.  A re-sent row
equal to the preceding version in every payload column is not a new version.
The previous row of a key is found per landing-date chunk, so even a key
re-sent very often is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.dedup import distinct_by
from starhouse.operators.sequence import previous_in_group

OPEN_END = dt.date(2200, 12, 31)


def validity_intervals(
    df: DataFrame,
    key: str,
    stamps: Sequence[str] = ("zone_date", "arrival_seq"),
    order: str = "arrival_seq",
    valid_from: str = "zone_date",
) -> DataFrame:
    """One row per distinct version: its columns plus valid_from, valid_to and is_current.

    valid_to is the next version's valid_from, or 2200-12-31 for the current one.
    The previous row and the next version are found per landing-date chunk
    (see :func:`starhouse.operators.sequence.previous_in_group`), so a key
    re-sent very often is not gathered into one task.
    """
    rows = distinct_by(df, order)
    payload = [c for c in df.columns if c not in (key, *stamps)]
    day = F.unix_date(F.col(valid_from))
    prev = previous_in_group(rows, [key], [order], payload + [order], day, prefix="__p_")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(f"`__p_{c}`"))
    first = F.col(f"__p_{order}").isNull()
    versions = prev.where(first | ~same).select(*df.columns)
    # The next version is the previous one in reverse order.
    rev = versions.withColumn("__rev", -F.col(order)).withColumn("__from", F.col(valid_from))
    nxt = previous_in_group(rev, [key], ["__rev"], ["__from"], -day, prefix="__n_")
    return nxt.select(
        *df.columns,
        F.col(valid_from).alias("valid_from"),
        F.coalesce(F.col("__n___from"), F.lit(OPEN_END)).alias("valid_to"),
        F.col("__n___from").isNull().alias("is_current"),
    )
