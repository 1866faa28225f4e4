"""A repeat-sales price index per quarter.

Each repeat sale (a property's sale and its preceding sale) gives the log price
ratio between two quarters.  The index solves the usual repeat-sales least
squares problem: log ratio = beta[later quarter] - beta[earlier quarter], with
the first quarter as base (beta = 0).  Spark reduces the pairs to the normal
equations, grouped by (earlier quarter, later quarter); that table has at most
quarters^2 rows whatever the number of sales, and the small linear system is
solved on the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from starhouse.plans.reports import repeat_sale_price_change

INDEX_SCHEMA = StructType(
    [
        StructField("quarter", DateType(), False),
        StructField("price_index", DoubleType(), True),
        StructField("pairs", LongType(), False),
    ]
)


def _quarter_no(day) -> F.Column:
    return F.year(day) * 4 + F.quarter(day) - 1


def _quarter_start(n: int) -> dt.date:
    return dt.date(n // 4, (n % 4) * 3 + 1, 1)


def price_index_from_pairs(pairs: DataFrame) -> DataFrame:
    """Index (base quarter = 100) from pairs with ``sale_day``, ``prev_day`` and ``log_ratio``.

    Quarters no pair connects to the base get a NULL index; ``pairs`` counts the
    pairs whose later sale falls in the quarter.
    """
    spark = pairs.sparkSession
    p = pairs.select(
        _quarter_no(F.col("prev_day")).alias("q0"), _quarter_no(F.col("sale_day")).alias("q1"), "log_ratio"
    )
    cells = p.groupBy("q0", "q1").agg(F.count(F.lit(1)).alias("n"), F.sum("log_ratio").alias("s")).collect()
    if not cells:
        return spark.createDataFrame([], INDEX_SCHEMA)
    quarters = sorted({c.q0 for c in cells} | {c.q1 for c in cells})
    pos = {q: i for i, q in enumerate(quarters)}
    k = len(quarters)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    ending = np.zeros(k, dtype=np.int64)
    for c in cells:
        ending[pos[c.q1]] += c.n
        if c.q0 == c.q1:
            continue
        i, j = pos[c.q0], pos[c.q1]
        xtx[i, i] += c.n
        xtx[j, j] += c.n
        xtx[i, j] -= c.n
        xtx[j, i] -= c.n
        xty[j] += c.s
        xty[i] -= c.s
    # Base quarter fixed at 0: solve for the others; unconnected quarters stay undetermined.
    beta = np.full(k, np.nan)
    beta[0] = 0.0
    sub = slice(1, k)
    if k > 1:
        sol, *_ = np.linalg.lstsq(xtx[sub, sub], xty[sub], rcond=None)
        beta[1:] = sol
        # Only quarters that a chain of pairs links to the base have an index.
        linked = np.arange(k) == 0
        for _ in range(k):
            linked |= (xtx[linked] != 0).any(axis=0)
        beta[~linked] = np.nan
    rows = [
        (_quarter_start(q), None if np.isnan(beta[pos[q]]) else float(100.0 * np.exp(beta[pos[q]])), int(ending[pos[q]]))
        for q in quarters
    ]
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def repeat_sales_price_index(sales: DataFrame) -> DataFrame:
    """Quarterly repeat-sales index of the sales feed (first arrival per sale, positive amounts)."""
    pairs = repeat_sale_price_change(sales).select(
        "sale_day", "prev_day", F.log1p(F.col("pct_change") / 100).alias("log_ratio")
    )
    return price_index_from_pairs(pairs)
