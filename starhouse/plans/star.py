"""Builders of the six star-schema tables from the raw feeds.

Each builder is a lazy DataFrame plan.  The only shuffles are the per-key
dedups, the bucketed surrogate-key numbering and the joins to the larger
dimensions; the small dimensions (sale types, calendar, classes) are broadcast
after a row-count check.

Star tables:

* ``dim_sale_date``          - the calendar, typed (numeric key, real date).
* ``dim_sales_type``         - distinct (code, description) pairs of the kept sales, keyed from 1.
* ``dim_property_class``     - the class feed unchanged.
* ``dim_property``           - first arrival per property with its class looked up by description.
* ``dim_dwellings_interior`` - first arrival per floor record, stamped and keyed from 0.
* ``fact_sales``             - one row per kept sale and matching sale type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import (
    day_from_text,
    fill_missing_text,
    int_from_text,
    int_without_commas_strict,
    is_int_text,
    run_date_lit,
    text_or_not_applicable,
)
from starhouse.operators.dedup import first_per_key
from starhouse.operators.keys import gapless_index
from starhouse.operators.lookup import lookup

# Sales on or before this day are not requested from the sales feed.
SALE_CUTOFF = dt.date(1980, 1, 1)
# Validity end of every dimension row.
OPEN_END = dt.date(2200, 12, 31)

STAR_TABLES = (
    "dim_sale_date",
    "dim_sales_type",
    "dim_property_class",
    "dim_dwellings_interior",
    "dim_property",
    "fact_sales",
)


def sales_after(sales: DataFrame, cutoff: dt.date = SALE_CUTOFF) -> DataFrame:
    """Sales whose sale day (the date at the start of ``saleDate``) is after ``cutoff``."""
    return sales.where(day_from_text("saleDate") > F.lit(cutoff))


def cleaned_sales(sales: DataFrame, cutoff: dt.date = SALE_CUTOFF) -> DataFrame:
    """Sales after the cutoff, first arrival per sale key, sale type text filled."""
    kept = first_per_key(sales_after(sales, cutoff), ["salesHistoryKey"])
    return kept.withColumns(
        {
            "salesTypeCode": text_or_not_applicable("salesTypeCode"),
            "salesTypeDsc": text_or_not_applicable("salesTypeDsc"),
        }
    )


def build_dim_sale_date(calendar: DataFrame) -> DataFrame:
    """Type the calendar: key without thousands commas as BIGINT, day as DATE."""
    return calendar.select(
        int_without_commas_strict("saleDateKey", "calendar key").alias("saleDateKey"),
        F.col("saleDate").try_cast("date").alias("saleDate"),
        "year",
        "Month",
        "day",
        "weekday",
        "quarter",
    )


def build_dim_sales_type(clean: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs keyed 1, 2, ... by first arrival."""
    pairs = clean.groupBy("salesTypeCode", "salesTypeDsc").agg(F.min("arrival_seq").alias("first_seq"))
    keyed = gapless_index(pairs, ["first_seq", "salesTypeCode", "salesTypeDsc"], "salesTypeKey", 1)
    return keyed.select("salesTypeCode", "salesTypeDsc", "salesTypeKey")


def build_fact_sales(
    clean: DataFrame,
    sales_types: DataFrame,
    dim_sale_date: DataFrame,
    run_date: dt.date | str | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One row per kept sale and sale type of its code, keyed 0, 1, ... gaplessly.

    A code with two descriptions yields two rows, as the lookup is by code alone.
    ``extra`` may name ``sale_day`` to keep each row's sale day.
    """
    typed = lookup(clean, sales_types.select("salesTypeCode", "salesTypeKey"), "salesTypeCode")
    fact = fact_rows(typed, dim_sale_date, run_date_lit(run_date))
    if "sale_day" not in extra:
        fact = fact.drop("sale_day")
    keyed = gapless_index(fact, ["arrival_seq", "salesTypeKey", "saleDateKey"], "salesHistorySurKey")
    return keyed.select(
        "etlDate",
        "salesHistorySurKey",
        "salesHistoryKey",
        "realEstatePropertyCode",
        "propertyKey",
        "salesTypeKey",
        "saleDateKey",
        "saleAmt",
        *extra,
    )


def fact_rows(typed: DataFrame, dim_sale_date: DataFrame, etl_date: Column) -> DataFrame:
    """Sales with their type keys as fact rows not numbered yet, with ``arrival_seq`` and ``sale_day``."""
    days = dim_sale_date.select(F.col("saleDate").alias("sale_day"), "saleDateKey")
    return lookup(typed.withColumn("sale_day", day_from_text("saleDate")), days, "sale_day").select(
        etl_date.alias("etlDate"),
        "salesHistoryKey",
        int_from_text("realEstatePropertyCode").alias("realEstatePropertyCode"),
        "propertyKey",
        F.col("salesTypeKey").cast("bigint").alias("salesTypeKey"),
        "saleDateKey",
        "saleAmt",
        "arrival_seq",
        "sale_day",
    )


def build_dim_property_class(classes: DataFrame) -> DataFrame:
    """The class feed unchanged: no dedup, trimming or filling."""
    return classes.select("propertyClassTypeKey", "propertyClassTypeCode", "propertyClassTypeDsc")


PROPERTY_COLUMNS = [
    "propertyKey",
    "realEstatePropertyCode",
    "propertyClassTypeDsc",
    "legalDsc",
    "lotSizeQty",
    "propertyStreetNbrNameText",
    "propertyUnitNbr",
    "propertyCityName",
    "propertyZipCode",
    "propertyClassTypeKey",
    "propertyClassTypeCode",
]


def build_dim_property(
    properties: DataFrame, classes: DataFrame, keep_arrival: bool = False
) -> DataFrame:
    """First arrival per property, class code and key looked up by exact description.

    The feed's class code is dropped (it is often stale).  Missing text reads
    'Not Applicable' before the lookup, so a property without description finds
    no class; a description held by two classes yields one row per class.
    """
    kept = first_per_key(properties, ["propertyKey"]).drop("propertyClassTypeCode", "zone_date")
    kept = kept.withColumn("realEstatePropertyCode", int_from_text("realEstatePropertyCode"))
    filled = fill_missing_text(kept)
    dim = lookup(
        filled,
        classes.select("propertyClassTypeDsc", "propertyClassTypeKey", "propertyClassTypeCode"),
        "propertyClassTypeDsc",
    )
    cols = PROPERTY_COLUMNS + (["arrival_seq"] if keep_arrival else [])
    return dim.select(*cols)


INTERIOR_COLUMNS = [
    "improvementInteriorKey",
    "realEstatePropertyCode",
    "baseAreaSquareFeetQty",
    "bedroomCnt",
    "finishedAreaSquareFeetQty",
    "twoFixtureBathroomCnt",
    "threeFixtureBathroomCnt",
    "fourFixtureBathroomCnt",
    "fiveFixtureBathroomCnt",
    "floorNbr",
    "floorKey",
]


def floor_records(interiors: DataFrame) -> DataFrame:
    """First arrival per floor record, with its parcel code as a number."""
    kept = first_per_key(interiors, ["improvementInteriorKey"])
    return kept.withColumn("realEstatePropertyCode", int_from_text("realEstatePropertyCode"))


def build_dim_dwellings_interior(
    interiors: DataFrame, run_date: dt.date | str | None = None, width: int | None = None
) -> DataFrame:
    """First arrival per floor record, filled text, validity stamps, key from 0."""
    stamped = fill_missing_text(floor_records(interiors).drop("zone_date")).withColumns(
        {"expirationDate": F.lit(OPEN_END), "effectiveDate": run_date_lit(run_date)}
    )
    keyed = gapless_index(stamped, ["arrival_seq"], "dwellingsInteriorSurKey")
    return keyed.select(*INTERIOR_COLUMNS, "expirationDate", "effectiveDate", "dwellingsInteriorSurKey")


def room_rollup(floors: DataFrame) -> DataFrame:
    """Bedrooms and bathrooms per parcel.

    A floor's bathrooms are the sum of its 2-, 3-, 4- and 5-fixture counts; a
    floor with any of them NULL adds nothing (its row total is NULL), and a
    parcel with no non-NULL term gets NULL.  NULL parcel codes form one group.
    """
    baths = (
        F.col("twoFixtureBathroomCnt")
        + F.col("threeFixtureBathroomCnt")
        + F.col("fourFixtureBathroomCnt")
        + F.col("fiveFixtureBathroomCnt")
    )
    return floors.groupBy(F.col("realEstatePropertyCode").alias("realestatepropertycode")).agg(
        F.sum("bedroomCnt").cast("bigint").alias("bedroomcnt"),
        F.sum(baths).cast("bigint").alias("bathroomcnt"),
    )


def unparsable_codes(df: DataFrame, key: str, code: str = "realEstatePropertyCode") -> DataFrame:
    """Rows whose parcel code text is not a base-10 integer (reported, not dropped)."""
    return df.where(~is_int_text(code)).select(key, F.col(code).alias("code_text"))


def generate_calendar(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The calendar dimension for every day from ``start`` to ``end`` (inclusive).

    Same columns as ``dim_sale_date``: numeric key yyyyMMdd, the day, year,
    Month, day, weekday (Monday = 0) and quarter.  Built from ``spark.range``, one
    row per day, so it is generated in parallel and needs no file.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("bigint").alias("saleDateKey"),
        F.col("d").alias("saleDate"),
        F.year("d").alias("year"),
        F.month("d").alias("Month"),
        F.dayofmonth("d").alias("day"),
        F.weekday("d").alias("weekday"),
        F.quarter("d").alias("quarter"),
    )


def calendar_gaps(dim_sale_date: DataFrame) -> DataFrame:
    """Days between the calendar's first and last day that it does not hold, as generated rows."""
    lo, hi = dim_sale_date.agg(F.min("saleDate"), F.max("saleDate")).first()
    if lo is None:
        return generate_calendar(dim_sale_date.sparkSession, "2000-01-01", "1999-12-31")
    full = generate_calendar(dim_sale_date.sparkSession, lo, hi)
    return full.join(dim_sale_date.select("saleDate"), "saleDate", "left_anti").select(*full.columns)
