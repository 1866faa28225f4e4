"""Reports over the star schema and the cleaned feeds.

Every report is a lazy DataFrame plan over DataFrames the caller supplies.
Money is summed as DECIMAL(38,2); averages are rounded half-up to cents.
Aggregations use partial (map-side) aggregation, so a hot property or city
costs one small partial result per task rather than one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import NOT_APPLICABLE, day_from_text, int_from_text, text_or_not_applicable
from starhouse.operators.dedup import distinct_by, first_per_key
from starhouse.operators.lookup import join_null_safe, lookup
from starhouse.operators.quantiles import exact_quantiles
from starhouse.operators.sequence import previous_in_group
from starhouse.plans.star import SALE_CUTOFF, cleaned_sales, sales_after

MONEY_TOTAL = "decimal(38,2)"


def money_total(c: str = "saleAmt") -> Column:
    """Sum of an amount column as DECIMAL(38,2); NULLs skipped, NULL if none."""
    return F.sum(c).cast(MONEY_TOTAL)


def money_average(c: str = "saleAmt") -> Column:
    """Sum / non-NULL count, rounded half-up to cents once, as DECIMAL(38,2).

    Integer division of cents is exact, whatever the number of rows.
    """
    total = F.sum(c).cast(MONEY_TOTAL)
    cents, rows = (F.abs(total) * 100).cast("bigint"), F.count(c)
    rounded = F.when(rows > 0, F.call_function("div", 2 * cents + rows, F.nullif(2 * rows, F.lit(0))))
    return (F.signum(total).cast("int") * rounded * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY_TOTAL)


def _with_calendar_and_type(fact: DataFrame, dim_sale_date: DataFrame, dim_sales_type: DataFrame) -> DataFrame:
    f = lookup(fact, dim_sale_date.select("saleDateKey", "year", "quarter"), "saleDateKey")
    return lookup(f, dim_sales_type.select("salesTypeKey", "salesTypeDsc"), "salesTypeKey")


def sales_by_year_and_type(fact: DataFrame, dim_sale_date: DataFrame, dim_sales_type: DataFrame) -> DataFrame:
    """Sales count, total and average amount per (calendar year, sale type description)."""
    f = _with_calendar_and_type(fact, dim_sale_date, dim_sales_type)
    return f.groupBy("year", "salesTypeDsc").agg(
        F.count(F.lit(1)).alias("sales"),
        money_total().alias("total_amt"),
        money_average().alias("avg_amt"),
    )


def sales_summary_for_bi(
    fact: DataFrame,
    dim_sale_date: DataFrame,
    dim_sales_type: DataFrame,
    dim_property: DataFrame,
    rollup: DataFrame,
) -> DataFrame:
    """Sales by quarter, sale type, property class and room counts (a flat BI extract)."""
    f = _with_calendar_and_type(fact, dim_sale_date, dim_sales_type)
    f = lookup(f, dim_property.select("propertyKey", "propertyClassTypeDsc"), "propertyKey")
    r = rollup.withColumnRenamed("realestatepropertycode", "realEstatePropertyCode")
    f = lookup(f, r, "realEstatePropertyCode")
    return f.groupBy(
        "year", "quarter", "salesTypeDsc", "propertyClassTypeDsc", "bedroomcnt", "bathroomcnt"
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        money_total().alias("total_amt"),
        money_average().alias("avg_amt"),
    )


def monthly_market_sales_by_city(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Monthly count and exact median price of market sales (type '1', amount > 0) per city."""
    s = cleaned_sales(sales).where((F.col("salesTypeCode") == "1") & (F.col("saleAmt") > 0))
    p = first_per_key(properties, ["propertyKey"]).select(
        "propertyKey", F.trim("propertyCityName").alias("city")
    )
    j = lookup(s, p, "propertyKey", how="inner").withColumn(
        "month", F.trunc(day_from_text("saleDate"), "month")
    )
    # Every kept amount is positive, so the quantile's count of values is the sale count.
    med = exact_quantiles(j, ["city", "month"], "saleAmt", [0.5], ["median_amt"])
    return med.select("city", "month", F.col("n").alias("sales"), "median_amt")


def parcel_finished_area(dim_interiors: DataFrame) -> DataFrame:
    """Finished square feet per parcel code (NULL areas skipped)."""
    return dim_interiors.groupBy("realEstatePropertyCode").agg(
        F.sum("finishedAreaSquareFeetQty").alias("area")
    )


def price_per_square_foot_by_class(
    fact: DataFrame, dim_sale_date: DataFrame, dim_property: DataFrame, dim_interiors: DataFrame
) -> DataFrame:
    """Mean sale price per finished square foot by property class and sale year."""
    area = parcel_finished_area(dim_interiors).where(F.col("area") > 0)
    f = fact.where(F.col("saleAmt") > 0).join(area, "realEstatePropertyCode", "inner")
    f = lookup(f, dim_property.select("propertyKey", "propertyClassTypeDsc"), "propertyKey")
    f = lookup(f, dim_sale_date.select("saleDateKey", "year"), "saleDateKey")
    return f.groupBy("propertyClassTypeDsc", "year").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(F.col("saleAmt").cast("double") / F.col("area")).alias("avg_ppsf"),
    )


def top_properties_by_sales(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` properties with the most sales (first arrival per sale), ties by smaller key."""
    s = first_per_key(sales, ["salesHistoryKey"])
    per = s.groupBy("propertyKey").agg(F.count(F.lit(1)).alias("sales"), money_total().alias("total_amt"))
    top = per.orderBy(F.col("sales").desc(), F.col("propertyKey").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("sales").desc(), F.col("propertyKey").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "propertyKey", "sales", "total_amt"
    )


def repeat_sale_price_change(sales: DataFrame) -> DataFrame:
    """Each sale with the same property's preceding sale and the price change since."""
    s = first_per_key(sales, ["salesHistoryKey"]).withColumn("sale_day", day_from_text("saleDate"))
    s = s.where(F.col("sale_day").isNotNull() & (F.col("saleAmt") > 0)).select(
        "salesHistoryKey", "propertyKey", "sale_day", "saleAmt"
    )
    p = previous_in_group(
        s,
        ["propertyKey"],
        ["sale_day", "salesHistoryKey"],
        ["salesHistoryKey", "sale_day", "saleAmt"],
        F.col("sale_day"),
    )
    p = p.where(F.col("prev_salesHistoryKey").isNotNull())
    prev_amt = F.col("prev_saleAmt").cast("double")
    return p.select(
        "salesHistoryKey",
        "propertyKey",
        "sale_day",
        F.col("prev_salesHistoryKey").alias("prev_key"),
        F.col("prev_sale_day").alias("prev_day"),
        F.datediff("sale_day", "prev_sale_day").cast("int").alias("days_between"),
        ((F.col("saleAmt").cast("double") - prev_amt) / prev_amt * 100).alias("pct_change"),
    )


def sales_per_property_skew(sales: DataFrame) -> DataFrame:
    """How many properties have each number of distinct sales (all versions)."""
    per = (
        sales.groupBy("propertyKey", "salesHistoryKey")
        .agg(F.lit(1).alias("__one"))
        .groupBy("propertyKey")
        .agg(F.count(F.lit(1)).alias("sales_per_property"))
    )
    return per.groupBy("sales_per_property").agg(F.count(F.lit(1)).alias("properties"))


def fact_with_property_attributes(fact: DataFrame, dim_property: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each fact row with its property's address, class, city and room roll-up."""
    p = dim_property.select(
        "propertyKey", "propertyStreetNbrNameText", "propertyCityName", "propertyClassTypeKey"
    )
    f = lookup(fact.select("salesHistorySurKey", "propertyKey", "saleAmt", "realEstatePropertyCode"), p, "propertyKey")
    r = rollup.withColumnRenamed("realestatepropertycode", "realEstatePropertyCode")
    f = lookup(f, r, "realEstatePropertyCode")
    return f.select(
        "salesHistorySurKey",
        "propertyKey",
        "saleAmt",
        "propertyStreetNbrNameText",
        "propertyCityName",
        "propertyClassTypeKey",
        "bedroomcnt",
        "bathroomcnt",
    )


def fact_with_dimensions(fact: DataFrame, sales_types: DataFrame, dim_property: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each fact row with its sale type, every row of its property, and the parcel's rooms."""
    p = dim_property.select("propertyKey", "propertyCityName", "lotSizeQty", "propertyClassTypeKey")
    f = lookup(fact, sales_types.select("salesTypeKey", "salesTypeDsc"), "salesTypeKey")
    f = lookup(f, p, "propertyKey")
    return lookup(f, rollup.withColumnRenamed("realestatepropertycode", "realEstatePropertyCode"), "realEstatePropertyCode").select(
        "salesHistorySurKey", "salesHistoryKey", "saleDateKey", "saleAmt", "salesTypeDsc", "propertyKey",
        "propertyCityName", "lotSizeQty", "propertyClassTypeKey", "bedroomcnt", "bathroomcnt",
    )


def sales_missing_calendar_day(fact_with_day: DataFrame) -> DataFrame:
    """Fact rows without a calendar key, per month of their sale day."""
    return (
        fact_with_day.where(F.col("saleDateKey").isNull())
        .groupBy(F.trunc("sale_day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("missing"))
    )


def class_lookup_misses(properties: DataFrame, classes: DataFrame) -> DataFrame:
    """Descriptions matching no class, or several, with the number of properties carrying them."""
    p = first_per_key(properties, ["propertyKey"]).select(
        F.coalesce("propertyClassTypeDsc", F.lit(NOT_APPLICABLE)).alias("propertyClassTypeDsc")
    )
    per_dsc = p.groupBy("propertyClassTypeDsc").agg(F.count(F.lit(1)).alias("properties"))
    matches = classes.groupBy("propertyClassTypeDsc").agg(F.count(F.lit(1)).alias("matches"))
    j = lookup(per_dsc, matches, "propertyClassTypeDsc").withColumn(
        "matches", F.coalesce("matches", F.lit(0)).cast("bigint")
    )
    return j.where(F.col("matches") != 1).select("propertyClassTypeDsc", "matches", "properties")


def late_arrival_report(sales: DataFrame, late_days: int = 28) -> DataFrame:
    """Per landing date: rows, rows landing more than ``late_days`` after the sale day, max lag."""
    s = distinct_by(sales.withColumn("__day", day_from_text("saleDate")).where(F.col("__day").isNotNull()))
    lag = F.datediff("zone_date", "__day")
    return s.groupBy("zone_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_days).alias("late"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def revised_sales(sales: DataFrame) -> DataFrame:
    """Keys whose versions differ in amount or type, with first and last version."""
    v = distinct_by(sales)
    per = v.groupBy("salesHistoryKey").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("saleAmt", "salesTypeCode")).alias("__kinds"),
        F.min_by(F.struct("saleAmt", "salesTypeCode"), "arrival_seq").alias("__first"),
        F.max_by(F.struct("saleAmt", "salesTypeCode", "zone_date"), "arrival_seq").alias("__last"),
    )
    return per.where(F.col("__kinds") > 1).select(
        "salesHistoryKey",
        "versions",
        F.col("__first.saleAmt").alias("first_amt"),
        F.col("__last.saleAmt").alias("last_amt"),
        F.col("__first.salesTypeCode").alias("first_type"),
        F.col("__last.salesTypeCode").alias("last_type"),
        F.col("__last.zone_date").alias("last_zone_date"),
    )


def approx_distinct_properties_sold(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per sale year: exact row count and a HyperLogLog++ estimate of distinct properties."""
    s = sales.withColumn("__day", day_from_text("saleDate")).where(F.col("__day").isNotNull())
    return s.groupBy(F.year("__day").alias("year")).agg(
        F.approx_count_distinct("propertyKey", relative_error).alias("properties"),
        F.count(F.lit(1)).alias("rows"),
    )


# Price bands: label and inclusive lower bound, in ascending order; '<0' and '0' are special.
PRICE_BANDS = [
    ("0-100k", 0),
    ("100k-250k", 100_000),
    ("250k-500k", 250_000),
    ("500k-1m", 500_000),
    ("1m-5m", 1_000_000),
    ("5m+", 5_000_000),
]


def price_band(amount: Column) -> Column:
    band = F.when(amount < 0, F.lit("<0")).when(amount == 0, F.lit("0"))
    for label, lower in reversed(PRICE_BANDS[1:]):
        band = band.when(amount >= lower, F.lit(label))
    return band.otherwise(F.lit(PRICE_BANDS[0][0]))


def sale_price_bands(sales: DataFrame) -> DataFrame:
    """Kept sales per (sale decade, price band)."""
    s = cleaned_sales(sales).where(F.col("saleAmt").isNotNull())
    decade = (F.floor(F.year(day_from_text("saleDate")) / 10) * 10).cast("int")
    return s.groupBy(decade.alias("decade"), price_band(F.col("saleAmt")).alias("band")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def yearly_sales_by_city(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Yearly sale count and total per property city (NULL when no property or city)."""
    s = cleaned_sales(sales)
    p = first_per_key(properties, ["propertyKey"]).select("propertyKey", F.col("propertyCityName").alias("city"))
    j = lookup(s, p, "propertyKey")
    return j.groupBy("city", F.year(day_from_text("saleDate")).alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), money_total().alias("total_amt")
    )


def sales_type_share_by_year(sales: DataFrame) -> DataFrame:
    """Share of each sale type code among a year's kept sales."""
    s = cleaned_sales(sales)
    per = s.groupBy(F.year(day_from_text("saleDate")).alias("year"), "salesTypeCode").agg(
        F.count(F.lit(1)).alias("sales")
    )
    # One row per (year, code): the year window holds only a handful of rows.
    tot = F.sum("sales").over(Window.partitionBy("year"))
    return per.select("year", "salesTypeCode", "sales", (F.col("sales") / tot).alias("share"))


def properties_per_class(dim_property: DataFrame, classes: DataFrame) -> DataFrame:
    """Properties per class of the class dimension, zero for classes with none."""
    per = (
        dim_property.where(F.col("propertyClassTypeKey").isNotNull())
        .groupBy("propertyClassTypeKey")
        .agg(F.count(F.lit(1)).alias("properties"))
    )
    j = lookup(classes.select("propertyClassTypeKey", "propertyClassTypeCode"), per, "propertyClassTypeKey")
    return j.select(
        "propertyClassTypeKey", "propertyClassTypeCode", F.coalesce("properties", F.lit(0)).alias("properties")
    )


def bedroom_count_distribution(rollup: DataFrame) -> DataFrame:
    """Parcels per (total bedrooms, total bathrooms)."""
    return rollup.groupBy("bedroomcnt", "bathroomcnt").agg(F.count(F.lit(1)).alias("parcels"))


def properties_without_sales(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Properties and never-sold properties per city."""
    p = first_per_key(properties, ["propertyKey"]).select("propertyKey", "propertyCityName")
    sold = sales.select("propertyKey").distinct().withColumn("__sold", F.lit(True))
    j = p.join(sold, "propertyKey", "left")
    return j.groupBy("propertyCityName").agg(
        F.count(F.lit(1)).alias("properties"), F.count_if(F.col("__sold").isNull()).alias("unsold")
    )


def interiors_without_property(interiors: DataFrame, properties: DataFrame) -> DataFrame:
    """Floor records whose parcel code is not an integer or matches no property's code."""
    first = first_per_key(interiors, ["improvementInteriorKey"]).select(
        "improvementInteriorKey",
        F.col("realEstatePropertyCode").alias("code_text"),
    )
    codes = interiors.select("improvementInteriorKey", int_from_text("realEstatePropertyCode").alias("__code"))
    known = properties.select(int_from_text("realEstatePropertyCode").alias("__code")).where(
        F.col("__code").isNotNull()
    ).distinct()
    matched = codes.join(known, "__code", "left_semi").select("improvementInteriorKey").distinct()
    return first.join(matched, "improvementInteriorKey", "left_anti")


def orphan_sale_properties(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Sale keys whose property key has no property record (property from the first arrival)."""
    first = first_per_key(sales, ["salesHistoryKey"]).select("salesHistoryKey", "propertyKey")
    known = properties.select("propertyKey").distinct()
    return first.join(known, "propertyKey", "left_anti").select("salesHistoryKey", "propertyKey")


def sales_type_code_conflicts(sales: DataFrame) -> DataFrame:
    """Sale type codes carried with more than one description among kept sales."""
    s = cleaned_sales(sales)
    per = s.groupBy("salesTypeCode", "salesTypeDsc").agg(F.count(F.lit(1)).alias("__n"))
    codes = per.groupBy("salesTypeCode").agg(
        F.count(F.lit(1)).alias("n_descriptions"), F.sum("__n").alias("sales")
    )
    return codes.where(F.col("n_descriptions") > 1)



def new_sales_in_pages(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Page records whose sale key is not yet in the sales history, first record per key.

    The page keys (a newest-date slice) are checked against the history with a
    semi-join that ships only the page keys when they are few, so the whole
    history's key column is not shuffled.
    """
    first = first_per_key(records, ["salesHistoryKey"], ["page_skip", "pos"])
    page_keys = first.select("salesHistoryKey")
    known = lookup(sales.select("salesHistoryKey"), page_keys, "salesHistoryKey", how="left_semi").distinct()
    return first.join(known, "salesHistoryKey", "left_anti").select("salesHistoryKey", "saleAmt")


def fact_dimension_coverage(fact: DataFrame, links: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Referential check of a star: per fact key column, rows, NULL keys and keys with no dimension row.

    ``links`` holds (fact column, dimension name, dimension, dimension key).  The
    fact is first reduced to (key, rows) with a partial aggregate, so a hot key
    is one row before the join; the join then matches distinct keys only.
    """
    out = None
    for col, dim_name, dim, dim_key in links:
        per_key = fact.groupBy(F.col(col).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        keys = dim.select(F.col(dim_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        known = per_key.join(keys.withColumn("__hit", F.lit(True)), "__k", "left")
        part = known.agg(
            F.sum("__n").alias("rows"),
            F.sum(F.when(F.col("__k").isNull(), F.col("__n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(F.col("__k").isNotNull() & F.col("__hit").isNull(), F.col("__n")).otherwise(0)).alias(
                "unmatched"
            ),
        ).select(
            F.lit(col).alias("fact_column"),
            F.lit(dim_name).alias("dimension"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.col("unmatched"), F.lit(0)).cast("bigint").alias("unmatched"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def sales_by_zip_and_class(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Yearly kept sales, total and exact median amount per 5-digit zip code and property class.

    The property's first-arrived record gives its zip (the first five digits of
    a ZIP or ZIP+4, NULL otherwise) and its class description as sent (NULL
    read as 'Not Applicable'); sales without a property record are left out.
    """
    s = cleaned_sales(sales).select("propertyKey", "saleAmt", F.year(day_from_text("saleDate")).alias("year"))
    zip5 = F.regexp_extract(F.trim("propertyZipCode"), r"^([0-9]{5})(-[0-9]{4})?$", 1)
    p = first_per_key(properties, ["propertyKey"]).select(
        "propertyKey",
        F.when(zip5 != "", zip5).alias("zip5"),
        F.coalesce("propertyClassTypeDsc", F.lit(NOT_APPLICABLE)).alias("propertyClassTypeDsc"),
    )
    j = lookup(s, p, "propertyKey", how="inner")
    g = ["zip5", "propertyClassTypeDsc", "year"]
    totals = j.groupBy(*g).agg(F.count(F.lit(1)).alias("sales"), money_total().alias("total_amt"))
    med = exact_quantiles(j, g, "saleAmt", [0.5], ["median_amt"]).drop("n")
    return join_null_safe(totals, med, g, "left").select(*g, "sales", "total_amt", "median_amt")


def sales_velocity_by_city(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """How often homes trade: days between a property's consecutive sales, per city and year.

    Pairs are those of :func:`repeat_sale_price_change`; the year is the later
    sale's.  Per (city, year): pairs, exact median and mean of the days between.
    Sales of properties without a record are left out; city text is trimmed.
    """
    pairs = repeat_sale_price_change(sales).select("propertyKey", "sale_day", "days_between")
    p = first_per_key(properties, ["propertyKey"]).select("propertyKey", F.trim("propertyCityName").alias("city"))
    j = lookup(pairs, p, "propertyKey", how="inner").withColumn("year", F.year("sale_day"))
    stats = exact_quantiles(j, ["city", "year"], "days_between", [0.5], ["median_days"])
    means = j.groupBy("city", "year").agg(F.avg("days_between").alias("avg_days"))
    return join_null_safe(stats, means, ["city", "year"], "left").select(
        "city", "year", F.col("n").alias("pairs"), "median_days", "avg_days"
    )


def resale_share_by_year(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Share of a year's sales that resell a property sold before, per city.

    Sales are those :func:`repeat_sale_price_change` orders (first arrival per
    sale, readable day, positive amount); a sale is a resale when the property
    has an earlier one among them.  Sales of properties without a record are
    left out; city text is trimmed.
    """
    s = first_per_key(sales, ["salesHistoryKey"]).withColumn("sale_day", day_from_text("saleDate"))
    s = s.where(F.col("sale_day").isNotNull() & (F.col("saleAmt") > 0)).select(
        "salesHistoryKey", "propertyKey", "sale_day"
    )
    p = previous_in_group(s, ["propertyKey"], ["sale_day", "salesHistoryKey"], ["salesHistoryKey"], F.col("sale_day"))
    props = first_per_key(properties, ["propertyKey"]).select("propertyKey", F.trim("propertyCityName").alias("city"))
    j = lookup(p, props, "propertyKey", how="inner")
    out = j.groupBy("city", F.year("sale_day").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.count("prev_salesHistoryKey").alias("resales")
    )
    return out.withColumn("resale_share", F.col("resales") / F.col("sales"))


def interior_area_outliers(dim_interiors: DataFrame) -> DataFrame:
    """Floor records whose finished area is larger than their base area (both known)."""
    return dim_interiors.where(F.col("finishedAreaSquareFeetQty") > F.col("baseAreaSquareFeetQty")).select(
        "improvementInteriorKey", "realEstatePropertyCode", "baseAreaSquareFeetQty", "finishedAreaSquareFeetQty"
    )


def reconcile_sales_feed_to_fact(sales: DataFrame, sales_types: DataFrame, dim_sale_date: DataFrame) -> DataFrame:
    """What became of every sales feed row, per landing date, with the fact rows made from it.

    Outcomes, the first that applies: 'copy' (a further row of one arrival),
    'no_date', 'before_cutoff', 'repeated_key' (the sale arrived before), 'loaded'.
    A loaded sale makes one fact row for each sale type of its code.
    """
    columns = ["arrival_seq", "zone_date", "salesHistoryKey", "salesTypeCode", "saleAmt", "saleDate"]
    rows = sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("sale_day", day_from_text("saleDate"))
    firsts = sales_after(rows).groupBy("salesHistoryKey").agg(F.min("arrival_seq").alias("arrival_seq"))
    rows = rows.join(firsts.select("arrival_seq", F.lit(True).alias("first")), "arrival_seq", "left")
    types = sales_types.groupBy("salesTypeCode").agg(F.count(F.lit(1)).alias("types"))
    days = dim_sale_date.groupBy(F.col("saleDate").alias("sale_day")).agg(F.count(F.lit(1)).alias("days"))
    rows = rows.withColumn("salesTypeCode", text_or_not_applicable("salesTypeCode"))
    rows = lookup(lookup(rows, types, "salesTypeCode"), days, "sale_day")
    outcome = (
        F.when(F.col("sale_day").isNull(), "no_date")
        .when(F.col("sale_day") <= F.lit(SALE_CUTOFF), "before_cutoff")
        .when(F.col("first"), "loaded")
        .otherwise("repeated_key")
    )
    made = F.when(outcome == "loaded", F.coalesce("types", F.lit(1)) * F.coalesce("days", F.lit(1))).otherwise(0)

    def part(name, n, fact_rows):
        return F.struct(name.alias("outcome"), n.alias("n"), fact_rows.alias("made"))

    parts = F.array(part(outcome, F.lit(1).cast("bigint"), made), part(F.lit("copy"), F.col("copies") - 1, F.lit(0).cast("bigint")))
    each = rows.select("zone_date", "saleAmt", F.inline(parts)).where("n > 0")
    return each.groupBy("zone_date", "outcome").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("saleAmt") * F.col("n").cast("decimal(18,0)")).cast(MONEY_TOTAL).alias("amt"),
        F.sum("made").alias("fact_rows"),
        F.sum(F.when(F.col("made") > 0, F.col("saleAmt") * F.col("made").cast("decimal(18,0)"))).cast(MONEY_TOTAL).alias("fact_amt"),
    )


def sale_price_outliers(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Market sales priced far outside the quartiles of their property class and sale year.

    Prices spread by factors, so the fences are the quartiles times or divided by
    the third power of their ratio.
    """
    s = cleaned_sales(sales).where((F.col("salesTypeCode") == "1") & (F.col("saleAmt") > 0)).select(
        "salesHistoryKey", "propertyKey", F.year(day_from_text("saleDate")).alias("year"), "saleAmt"
    )
    p = first_per_key(properties, ["propertyKey"]).select("propertyKey", "propertyClassTypeDsc")
    s = lookup(s, p.where("propertyClassTypeDsc is not null"), "propertyKey", how="inner")
    group = ["propertyClassTypeDsc", "year"]
    quartiles = exact_quantiles(s, group, "saleAmt", [0.25, 0.75], ["q1", "q3"]).drop("n")
    spread = F.pow(F.col("q3") / F.col("q1"), 3)
    amt = F.col("saleAmt").cast("double")
    return lookup(s, quartiles, group, how="inner").where((amt > F.col("q3") * spread) | (amt < F.col("q1") / spread)).select(
        "salesHistoryKey", "propertyKey", *group, "saleAmt", "q1", "q3"
    )
