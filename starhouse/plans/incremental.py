"""Incremental maintenance: current-state tables, their versions, and the growing fact.

Every load adds the partitions of its landing dates and rewrites nothing, so it
costs about as much as the rows that landed.  Landing dates that are stored
already are skipped, so a rerun changes nothing (see :mod:`starhouse.sources.dated`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starhouse.functions import day_from_text
from starhouse.operators.keys import gapless_index
from starhouse.operators.lookup import join_null_safe
from starhouse.plans import star as S
from starhouse.plans.declared import DIM_SALES_TYPE_DECLARED, FACT_SALES_DECLARED
from starhouse.session import new_run_path
from starhouse.sources.dated import DatedTables


def land_newest(tables: DatedTables, name: str, feed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add the feed's new landing dates to table ``name``; returns the table.

    Per key and landing date it holds the row with the largest ``arrival_seq``
    (one of ``columns``), ``version_count``, the distinct arrivals of the key on
    that date, and ``landed``.
    """
    new = tables.not_loaded(feed)
    until = new.agg(F.max("zone_date")).first()[0]
    if until is not None:
        rows = new.groupBy(F.col(key).alias("__key"), F.col("zone_date").alias("landed")).agg(
            F.max_by(F.struct(*columns), "arrival_seq").alias("__row"),
            F.count_distinct("arrival_seq").alias("version_count"),
        )
        tables.add(until, {name: rows.select("__row.*", "version_count", "landed")})
    return tables.read(name, StructType(feed.select(*columns).schema.fields).add("version_count", LongType()))


def newest_rows(landed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table of :func:`land_newest`, with its number of versions."""
    per = landed.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(F.struct(*columns), "arrival_seq").alias("__row"), F.sum("version_count").alias("version_count")
    )
    return per.select("__row.*", "version_count")


def yearly_totals_by_version(landed: DataFrame) -> DataFrame:
    """Sales and total amount per sale year, as the sales table stood after each landing date.

    A stored row counts from its landing date until a newer row of its key lands,
    so each row adds to one date and is taken off at another; running sums over
    the dates give every version without building it.  ``revised`` counts the
    rows that replaced an earlier one on the version's own date.
    """
    by_date = Window.partitionBy("salesHistoryKey").orderBy("landed")
    earlier = F.max("arrival_seq").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    rows = landed.withColumn("earlier", earlier).where("earlier is null or arrival_seq > earlier")
    rows = rows.withColumn("replaced", F.lead("landed").over(by_date))

    def change(day: str, sign: int, revised) -> F.Column:
        return F.struct(
            F.col(day).alias("version"),
            F.lit(sign).alias("sales"),
            (F.col("saleAmt") * F.lit(sign)).alias("amt"),
            F.when(F.col("saleAmt").isNotNull(), F.lit(sign)).otherwise(0).alias("priced"),
            revised.cast("int").alias("revised"),
        )

    changes = rows.select(
        F.year(day_from_text("saleDate")).alias("year"),
        F.inline(F.array(change("landed", 1, F.col("earlier").isNotNull()), change("replaced", -1, F.lit(False)))),
    ).where("version is not null")
    counts = ["sales", "amt", "priced", "revised"]
    changes = changes.groupBy("year", "version").agg(*(F.sum(c).alias(c) for c in counts))
    # One element per landing date.
    versions = [r[0] for r in landed.select("landed").distinct().orderBy("landed").collect()]
    if not versions:
        versions = [None]
    every = changes.select("year").distinct().withColumn("version", F.explode(F.array(*(F.lit(v).cast("date") for v in versions))))
    so_far = Window.partitionBy("year").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    totals = join_null_safe(every, changes, ["year", "version"], "left").select(
        "version",
        "year",
        F.sum("sales").over(so_far).alias("sales"),
        F.sum("amt").over(so_far).cast("decimal(38,2)").alias("total_amt"),
        F.sum("priced").over(so_far).alias("priced"),
        F.coalesce("revised", F.lit(0)).alias("revised"),
    )
    return totals.where("sales > 0").select(
        "version", "year", "sales", F.when(F.col("priced") > 0, F.col("total_amt")).alias("total_amt"), "revised"
    )


def add_to_fact(tables: DatedTables, sales: DataFrame, dim_sale_date: DataFrame) -> DataFrame:
    """Add the sales of new landing dates to the stored sales fact; returns the fact.

    All new dates are added in one pass that gives the rows and keys of one load
    per date: a sale enters on the date its first row landed, joins the sale types
    of its code known by then, and keys continue after the largest stored one.
    Rows once written stay as they are.
    """
    spark = sales.sparkSession
    new = tables.not_loaded(sales)
    until = new.agg(F.max("zone_date")).first()[0]
    if until is not None:
        fact = tables.read("fact_sales", FACT_SALES_DECLARED)
        types = tables.read("dim_sales_type", DIM_SALES_TYPE_DECLARED)
        path = new_run_path(spark, "new_sales")
        S.cleaned_sales(new).join(fact.select("salesHistoryKey"), "salesHistoryKey", "left_anti").write.parquet(path)
        fresh = spark.read.parquet(path)
        pair = ["salesTypeCode", "salesTypeDsc"]
        seen = fresh.groupBy(*pair).agg(F.min(F.struct("zone_date", "arrival_seq")).alias("first"))
        last_type = types.agg(F.max("salesTypeKey")).first()[0] or 0
        new_types = gapless_index(
            seen.join(types, pair, "left_anti").select(*pair, "first.*"), ["zone_date", "arrival_seq"], "salesTypeKey", last_type + 1
        ).select(*DIM_SALES_TYPE_DECLARED.names, F.col("zone_date").alias("landed"))
        path = new_run_path(spark, "new_sales_types")
        new_types.write.parquet(path)
        new_types = spark.read.parquet(path)
        known = types.unionByName(new_types).select(F.col("salesTypeCode").alias("code"), "salesTypeKey", "landed")
        typed = fresh.join(known, (F.col("salesTypeCode") == F.col("code")) & (F.col("landed") <= F.col("zone_date")), "left")
        last_key = fact.agg(F.max("salesHistorySurKey")).first()[0]
        rows = gapless_index(
            S.fact_rows(typed, dim_sale_date, F.col("zone_date")),
            ["etlDate", "arrival_seq", "salesTypeKey", "saleDateKey"],
            "salesHistorySurKey",
            0 if last_key is None else last_key + 1,
        ).select(*FACT_SALES_DECLARED.names, F.col("etlDate").alias("landed"))
        tables.add(until, {"dim_sales_type": new_types, "fact_sales": rows})
    return tables.read("fact_sales", FACT_SALES_DECLARED).drop("landed")
