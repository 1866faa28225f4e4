"""Market values of properties from the sales of similar ones nearby."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import int_from_text
from starhouse.operators.dedup import first_per_key
from starhouse.operators.lookup import lookup
from starhouse.plans.star import floor_records

GROUP = ["propertyClassTypeDsc", "propertyCityName"]
FIELDS = ["late", "verifiedSaleKey", "propertyKey", "area", "price"]


def _nearest(sales: Column, distance) -> Column:
    """Sale structs by distance, then later day, then smaller key."""
    return F.array_sort(
        F.transform(sales, lambda s: F.struct(distance(s["area"]).alias("away"), *(s[f].alias(f) for f in FIELDS)))
    )


def homes_with_area(properties: DataFrame, interiors: DataFrame) -> DataFrame:
    """Properties that have a class, a city and finished area: propertyKey, class, city, area."""
    areas = floor_records(interiors).groupBy("realEstatePropertyCode").agg(F.sum("finishedAreaSquareFeetQty").alias("area"))
    homes = first_per_key(properties, ["propertyKey"]).select(
        "propertyKey", *GROUP, int_from_text("realEstatePropertyCode").alias("realEstatePropertyCode")
    ).dropna(subset=GROUP)
    return lookup(homes, areas.where("area > 0"), "realEstatePropertyCode", how="inner").select("propertyKey", *GROUP, "area")


def value_by_comparable_sales(
    verified: DataFrame,
    properties: DataFrame,
    interiors: DataFrame,
    since: dt.date = dt.date(2022, 4, 1),
    until: dt.date = dt.date(2024, 3, 31),
    k: int = 5,
) -> DataFrame:
    """Each property's area times the median price per area of its ``k`` most similar sales.

    Comparable are sales of other properties of the same class and city, nearest in
    area first.  Properties are not joined with sales: the sales of each area are
    cut to the few that can matter, and every area takes the nearest ones below and
    above it.  A task orders the distinct areas of one class and city, whose number
    does not grow with the sales.
    """
    homes = homes_with_area(properties, interiors)
    sales = verified.dropDuplicates(["verifiedSaleKey"]).where((F.col("saleAmt") > 0) & F.col("saleDate").between(since, until))
    sold = lookup(sales.select("verifiedSaleKey", "propertyKey", "saleAmt", "saleDate"), homes, "propertyKey", how="inner").select(
        *GROUP, "area", "propertyKey", "verifiedSaleKey", (-F.unix_date("saleDate")).alias("late"),
        (F.col("saleAmt").cast("double") / F.col("area")).alias("price"),
    )
    # A property skips its own sales: with at most k of each, 2k of an area leave k of others.
    order = ["late", "verifiedSaleKey"]
    best = first_n(first_n(sold, ["propertyKey"], order, k), [*GROUP, "area"], order, 2 * k)
    areas = best.groupBy(*GROUP, "area").agg(F.collect_list(F.struct(*FIELDS)).alias("here"))
    up = Window.partitionBy(*GROUP).orderBy("area")
    down = Window.partitionBy(*GROUP).orderBy(F.desc("area"))
    near = lambda w, sign: F.slice(
        _nearest(F.flatten(F.collect_list("here").over(w.rowsBetween(1 - k, 0))), lambda a: a * sign), 1, k
    )
    areas = areas.withColumns({"smaller": near(up, -1), "larger": near(down, 1)})
    spots = homes.select(*GROUP, "area").distinct().join(areas, [*GROUP, "area"], "full")
    passed = lambda c, w: F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    spots = spots.withColumns({"below": passed("smaller", up), "above": passed("larger", down)})
    j = homes.join(spots.select(*GROUP, "area", "here", "below", "above"), [*GROUP, "area"])
    distance = lambda a: F.abs(a - F.col("area"))
    others = F.filter(_nearest(F.col("here"), distance), lambda s: s["propertyKey"] != F.col("propertyKey"))
    sides = [F.coalesce(c, F.array()) for c in (others, _nearest(F.col("below"), distance), _nearest(F.col("above"), distance))]
    chosen = F.slice(F.array_sort(F.concat(*sides)), 1, k)
    j = j.select("propertyKey", "area", F.array_sort(F.transform(chosen, lambda s: s["price"])).alias("prices"))
    j = j.withColumn("comparables", F.size("prices")).where("comparables > 0")
    return j.select(
        "propertyKey", "area", "comparables",
        F.expr("area * (prices[(comparables - 1) div 2] + prices[comparables div 2]) / 2").alias("value"),
    )


def first_n(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
