"""The raw feed tables and their declared schemas.

Feeds land as Parquet tables named after the feed, one folder holding them all.
Every feed row carries ``zone_date`` (the dated landing folder it came in) and
``arrival_seq`` (its arrival position; copies of a row share it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SALES = "sales_history"
PROPERTIES = "properties"
INTERIORS = "dwelling_interiors"
CLASSES = "property_classes"
CALENDAR = "sale_calendar"
LANDING_PAGES = "landing_pages"
FEED_PAGES = "feed_pages"
VERIFIED_SALES = "verified_sales"

FEED_TABLES = (SALES, PROPERTIES, INTERIORS, CLASSES)
SOURCE_TABLES = (SALES, PROPERTIES, INTERIORS, CLASSES, CALENDAR)

# Natural key of each feed.
FEED_KEYS = {
    SALES: "salesHistoryKey",
    PROPERTIES: "propertyKey",
    INTERIORS: "improvementInteriorKey",
    CLASSES: "propertyClassTypeKey",
}


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MONEY = DecimalType(18, 2)

# The sales feed's seven fields, as requested from the API.
SALES_FIELDS = _s(
    ("salesHistoryKey", LongType()),
    ("propertyKey", LongType()),
    ("realEstatePropertyCode", StringType()),
    ("salesTypeCode", StringType()),
    ("salesTypeDsc", StringType()),
    ("saleAmt", MONEY),
    ("saleDate", StringType()),
)

INTERIOR_FIELDS = _s(
    ("improvementInteriorKey", LongType()),
    ("realEstatePropertyCode", StringType()),
    ("baseAreaSquareFeetQty", IntegerType()),
    ("bedroomCnt", IntegerType()),
    ("finishedAreaSquareFeetQty", IntegerType()),
    ("twoFixtureBathroomCnt", IntegerType()),
    ("threeFixtureBathroomCnt", IntegerType()),
    ("fourFixtureBathroomCnt", IntegerType()),
    ("fiveFixtureBathroomCnt", IntegerType()),
    ("floorNbr", StringType()),
    ("floorKey", IntegerType()),
)

CLASS_FIELDS = _s(
    ("propertyClassTypeKey", LongType()),
    ("propertyClassTypeCode", StringType()),
    ("propertyClassTypeDsc", StringType()),
)

PROPERTY_FIELDS = _s(
    ("propertyKey", LongType()),
    ("realEstatePropertyCode", StringType()),
    ("propertyClassTypeCode", StringType()),
    ("propertyClassTypeDsc", StringType()),
    ("legalDsc", StringType()),
    ("lotSizeQty", IntegerType()),
    ("propertyStreetNbrNameText", StringType()),
    ("propertyUnitNbr", StringType()),
    ("propertyCityName", StringType()),
    ("propertyZipCode", StringType()),
)

CALENDAR_FIELDS = _s(
    ("saleDateKey", StringType()),
    ("saleDate", StringType()),
    ("year", IntegerType()),
    ("Month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("quarter", IntegerType()),
)

LANDING_STAMPS = [StructField("zone_date", DateType(), True), StructField("arrival_seq", LongType(), True)]

FEED_FIELDS = {
    SALES: SALES_FIELDS,
    PROPERTIES: PROPERTY_FIELDS,
    INTERIORS: INTERIOR_FIELDS,
    CLASSES: CLASS_FIELDS,
}

# Output schemas of the star tables.
DIM_SALE_DATE = _s(
    ("saleDateKey", LongType()),
    ("saleDate", DateType()),
    ("year", IntegerType()),
    ("Month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("quarter", IntegerType()),
)



def feed_schema(name: str, stamped: bool = True) -> StructType:
    """The declared schema of a feed, with the landing stamps when ``stamped``."""
    base = FEED_FIELDS[name]
    if not stamped or name == CLASSES:
        return base
    return StructType(base.fields + LANDING_STAMPS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several source tables; one consistent reading for a whole run."""
    return {n: read_table(spark, folder, n) for n in names}


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly one table's file or folder.

    A streaming file source needs a folder or a glob, not a single file path;
    the one-character class makes the path a glob without widening it.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
