"""Sales with their property as the feeds held it when the sale landed.

Properties and floors arrive again with other values.  A report or model that should
not see later data needs each feed's state at a landing date; here every state is an
interval of landing dates, and a sale joins the interval it landed in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import int_from_text


def feed_states(feed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each key's newest row over time: in force from ``since`` until the day before ``until`` (NULL: still)."""
    daily = feed.groupBy(key, "zone_date").agg(F.max(F.struct("arrival_seq", *columns)).alias("row"))
    days = Window.partitionBy(key).orderBy("zone_date")
    newest = F.max("row").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = daily.select(key, F.col("zone_date").alias("since"), F.lead("zone_date").over(days).alias("until"), newest.alias("row"))
    return found.select(key, "since", "until", *[F.col("row")[c].alias(c) for c in columns])


def floor_sums(interiors: DataFrame) -> DataFrame:
    """Bedrooms and finished area per parcel code over time, from the floor records in force.

    Each floor record adds its numbers on the day it comes into force and takes them
    back when it ends, so a parcel's sums are running totals over its days.
    """
    floors = feed_states(interiors, "improvementInteriorKey", ["realEstatePropertyCode", "bedroomCnt", "finishedAreaSquareFeetQty"])
    start = F.struct(F.col("since").alias("day"), F.lit(1).alias("sign"))
    end = F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    changes = floors.select(
        int_from_text("realEstatePropertyCode").alias("code"),
        F.inline(F.array(start, end)),
        F.col("bedroomCnt").alias("bedrooms"),
        F.col("finishedAreaSquareFeetQty").alias("finished_area"),
    ).where("code is not null and day is not null")
    names = ["bedrooms", "finished_area"]
    totals = [F.sum(F.coalesce(F.col(n) * F.col("sign"), F.lit(0))).alias(n) for n in names]
    known = [F.sum(F.when(F.col(n).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{n}_known") for n in names]
    daily = changes.groupBy("code", "day").agg(*totals, *known)
    days = Window.partitionBy("code").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.when(F.sum(f"{n}_known").over(so_far) > 0, F.sum(n).over(so_far)).alias(n) for n in names]
    return daily.select("code", F.col("day").alias("since"), F.lead("day").over(days).alias("until"), *sums)


def with_property_at_landing(kept_sales: DataFrame, properties: DataFrame, interiors: DataFrame) -> DataFrame:
    """Each sale with its property's class, lot size and rooms as known when the sale landed; NULL where unknown."""
    sales = kept_sales.select("salesHistoryKey", "propertyKey", F.col("zone_date").alias("landed"), "saleAmt")
    columns = ["realEstatePropertyCode", "propertyClassTypeDsc", "lotSizeQty"]
    homes = feed_states(properties, "propertyKey", columns).withColumn("code", int_from_text("realEstatePropertyCode"))
    described = sales.alias("s").join(homes.alias("p"), (F.col("s.propertyKey") == F.col("p.propertyKey")) & _in_force("p"), "left")
    described = described.select("s.*", "p.code", "propertyClassTypeDsc", "lotSizeQty")
    found = described.alias("s").join(floor_sums(interiors).alias("f"), (F.col("s.code") == F.col("f.code")) & _in_force("f"), "left")
    return found.select("salesHistoryKey", "landed", "saleAmt", "propertyClassTypeDsc", "lotSizeQty", "bedrooms", "finished_area")


def _in_force(state: str) -> Column:
    until = F.col(f"{state}.until")
    return (F.col("landed") >= F.col(f"{state}.since")) & (until.isNull() | (F.col("landed") < until))
