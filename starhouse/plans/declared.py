"""Declared schemas of the six warehouse tables, with their primary keys.

Keys are BIGINT and amounts DECIMAL(18,2) (wider than the 32-bit integers and
bare decimal of the original definitions, which would overflow or drop
cents).  Text columns are limited to 255 characters; Spark does not enforce the
limit, so :func:`starhouse.operators.quality.schema_violations` reports it.
``create_declared_tables`` creates them if absent, as Parquet tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from starhouse.operators.quality import conform
from starhouse.sources.catalog import Warehouse

TEXT_LIMIT = 255


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


B, I, T, D = LongType(), IntegerType(), StringType(), DateType()

DIM_SALE_DATE_DECLARED = _s(
    ("saleDateKey", B), ("saleDate", D), ("year", I), ("Month", I), ("day", I), ("weekday", I), ("quarter", I)
)
DIM_SALES_TYPE_DECLARED = _s(("salesTypeKey", B), ("salesTypeCode", T), ("salesTypeDsc", T))
DIM_DWELLINGS_INTERIOR_DECLARED = _s(
    ("improvementInteriorKey", B),
    ("realEstatePropertyCode", B),
    ("dwellingKey", B),
    ("baseAreaSquareFeetQty", I),
    ("bedroomCnt", I),
    ("finishedAreaSquareFeetQty", I),
    ("twoFixtureBathroomCnt", I),
    ("threeFixtureBathroomCnt", I),
    ("fourFixtureBathroomCnt", I),
    ("fiveFixtureBathroomCnt", I),
    ("floorNbr", T),
    ("floorKey", I),
    ("expirationDate", D),
    ("effectiveDate", D),
    ("dwellingsInteriorSurKey", B),
)
DIM_PROPERTY_CLASS_DECLARED = _s(
    ("propertyClassTypeKey", B), ("propertyClassTypeCode", T), ("propertyClassTypeDsc", T)
)
DIM_PROPERTY_DECLARED = _s(
    ("propertyKey", B),
    ("realEstatePropertyCode", B),
    ("legalDsc", T),
    ("lotSizeQty", I),
    ("propertyStreetNbrNameText", T),
    ("propertyUnitNbr", T),
    ("propertyCityName", T),
    ("propertyZipCode", T),
    ("propertyClassTypeKey", B),
    ("expirationDate", D),
    ("effectiveDate", D),
    ("propertySurKey", B),
)
FACT_SALES_DECLARED = _s(
    ("etlDate", D),
    ("salesHistorySurKey", B),
    ("salesHistoryKey", B),
    ("realEstatePropertyCode", B),
    ("propertyKey", B),
    ("salesTypeKey", B),
    ("saleDateKey", B),
    ("saleAmt", DecimalType(18, 2)),
)

# Table name -> (declared schema, primary key).
DECLARED = {
    "dim_sale_date": (DIM_SALE_DATE_DECLARED, "saleDateKey"),
    "dim_sales_type": (DIM_SALES_TYPE_DECLARED, "salesTypeKey"),
    "dim_dwellings_interior": (DIM_DWELLINGS_INTERIOR_DECLARED, "improvementInteriorKey"),
    "dim_property_class": (DIM_PROPERTY_CLASS_DECLARED, "propertyClassTypeKey"),
    "dim_property": (DIM_PROPERTY_DECLARED, "propertyKey"),
    "fact_sales": (FACT_SALES_DECLARED, "salesHistoryKey"),
}


def create_declared_tables(warehouse: Warehouse) -> list[str]:
    """Create those of the six tables that are missing, empty and with their declared columns; returns their names."""
    missing = [name for name in DECLARED if name not in warehouse.tables()]
    if missing:
        with warehouse.change() as new:
            for name in missing:
                new.define(name, DECLARED[name][0])
    return missing


def load_declared(warehouse: Warehouse, star: Mapping[str, DataFrame], staging: str) -> DataFrame:
    """Load star tables into their declared tables, enforcing keys and text limits.

    A row with a NULL key or a text over the limit is refused, and of rows with one
    key a single one is loaded.  Refused rows are kept in ``<table>_refused`` with
    their ``reason``.  Returns offered, loaded and refused rows per table.
    """
    create_declared_tables(warehouse)
    out = None
    with warehouse.change() as new:
        for name, rows in star.items():
            schema, key = DECLARED[name]
            too_long = F.lit(False)
            for f in schema.fields:
                if f.dataType == T:
                    too_long = too_long | F.coalesce(F.length(f.name) > TEXT_LIMIT, F.lit(False))
            reason = F.when(F.col(key).isNull(), "null_key").when(too_long, "too_long")
            # Written first, so that row ids stay the same.
            conform(rows, schema).withColumns({"reason": reason, "row_id": F.monotonically_increasing_id()}).write.option("compression", "zstd").parquet(f"{staging}/{name}")
            checked = warehouse.spark.read.parquet(f"{staging}/{name}")
            chosen = checked.where("reason is null").groupBy(key).agg(F.min("row_id").alias("row_id"))
            checked = checked.join(chosen.select("row_id", F.lit(True).alias("chosen")), "row_id", "left")
            # Stored with the verdict, so that loaded and refused rows are not each joined anew.
            verdict = F.when(F.col("chosen").isNull(), F.coalesce("reason", F.lit("repeated_key")))
            checked.select(*schema.names, verdict.alias("reason")).write.option("compression", "zstd").parquet(f"{staging}/{name}_checked")
            checked = warehouse.spark.read.parquet(f"{staging}/{name}_checked")
            loaded = new.put(name, checked.where("reason is null").select(*schema.names))
            refused = new.put(f"{name}_refused", checked.where("reason is not null").select(*schema.names, "reason"))
            reasons = loaded.select(F.lit("loaded").alias("reason")).unionByName(refused.select("reason"))
            part = reasons.agg(
                F.count(F.lit(1)).alias("offered"),
                *(F.count_if(F.col("reason") == r).alias(r) for r in ("loaded", "null_key", "too_long", "repeated_key")),
            ).select(F.lit(name).alias("table_name"), "*")
            out = part if out is None else out.unionByName(part)
    return out
