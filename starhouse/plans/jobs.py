"""Named jobs: each takes (spark, folder of feed tables) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Jobs that write
(tables, zones, exports, stream outputs) write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a folder of their own.
Jobs over the star schema build it for run date 2024-04-01 unless told
otherwise.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import day_from_text, int_from_text, is_int_text
from starhouse.functions import fill_missing_text as fill_text
from starhouse.operators import profile as P
from starhouse.operators import quality as Q
from starhouse.operators.dedup import first_per_key, latest_per_key
from starhouse.operators.history import OPEN_END, validity_intervals
from starhouse.operators.keys import gapless_index
from starhouse.operators.paging import page
from starhouse.operators.quantiles import approx_quantiles
from starhouse.plans import reports as R
from starhouse.plans import star as S
from starhouse.plans import warehouse as W
from starhouse.plans.as_known import with_property_at_landing
from starhouse.plans.comparables import value_by_comparable_sales
from starhouse.plans.declared import load_declared
from starhouse.plans.incremental import add_to_fact, land_newest, newest_rows, yearly_totals_by_version
from starhouse.plans.valuation import estimate_prices, price_features, train_price_model
from starhouse.session import new_run_path, shared_path
from starhouse.sources import landing as L
from starhouse.sources import zones as Z
from starhouse.sources.catalog import Warehouse
from starhouse.sources.dated import DatedTables
from starhouse.sources.feeds import FEEDS
from starhouse.sources.files import read_csv_as_text, read_csv_typed, write_csv
from starhouse.sources.tables import (
    CALENDAR,
    CLASSES,
    FEED_KEYS,
    FEED_PAGES,
    FEED_TABLES,
    INTERIORS,
    LANDING_PAGES,
    PROPERTIES,
    SALES,
    SOURCE_TABLES,
    VERIFIED_SALES,
    read_table,
    read_tables,
    table_glob,
)

RUN_DATE = dt.date(2024, 4, 1)


class Inputs:
    """Lazy access to the source tables and the star built from them."""

    def __init__(self, spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned sales, written once to a staging table in the shared folder.

        The sale types, the fact and its key numbering all read this table, so
        the dedup runs once and their plans start from files, not from lineage.
        """
        path = new_run_path(self.spark, "cleaned_sales")
        S.cleaned_sales(self.sales).write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def dim_sale_date(self) -> DataFrame:
        return S.build_dim_sale_date(self.table(CALENDAR))

    @cached_property
    def dim_sales_type(self) -> DataFrame:
        return S.build_dim_sales_type(self.clean)

    def fact(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return S.build_fact_sales(
            self.clean, self.dim_sales_type, self.dim_sale_date, self.run_date, extra
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.fact()

    @cached_property
    def dim_property(self) -> DataFrame:
        return S.build_dim_property(self.table(PROPERTIES), self.table(CLASSES))

    @cached_property
    def dim_dwellings_interior(self) -> DataFrame:
        interiors = self.table(INTERIORS)
        return S.build_dim_dwellings_interior(interiors, self.run_date)

    @cached_property
    def rollup(self) -> DataFrame:
        return S.room_rollup(S.floor_records(self.table(INTERIORS)))


def _warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, shared_path(spark, "starhouse", name))


# ---- star builders -------------------------------------------------------


def build_dim_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calendar dimension, written to the warehouse."""
    return _warehouse(spark).replace("dim_sale_date", Inputs(spark, folder).dim_sale_date)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside the calendar file's span that the file lacks, as generated calendar rows."""
    return S.calendar_gaps(Inputs(spark, folder).dim_sale_date)


def build_dim_sales_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sale-type dimension of the kept sales, written to the warehouse."""
    return _warehouse(spark).replace("dim_sales_type", Inputs(spark, folder).dim_sales_type)


def build_dim_property_class(spark: SparkSession, folder: str) -> DataFrame:
    """The class feed as the class dimension, written to the warehouse."""
    return _warehouse(spark).replace("dim_property_class", S.build_dim_property_class(read_table(spark, folder, CLASSES)))


def build_dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """Property dimension (class by description); non-integer parcel codes listed beside it."""
    wh = _warehouse(spark)
    wh.replace("dim_property_bad_parcel_codes", S.unparsable_codes(
        first_per_key(read_table(spark, folder, PROPERTIES), ["propertyKey"]), "propertyKey"))
    return wh.replace("dim_property", Inputs(spark, folder).dim_property)


def build_dim_dwellings_interior(spark: SparkSession, folder: str) -> DataFrame:
    """Interior dimension with stamps and surrogate key; non-integer parcel codes listed beside it."""
    wh = _warehouse(spark)
    wh.replace("dim_dwellings_interior_bad_parcel_codes", S.unparsable_codes(
        first_per_key(read_table(spark, folder, INTERIORS), ["improvementInteriorKey"]), "improvementInteriorKey"))
    return wh.replace("dim_dwellings_interior", Inputs(spark, folder).dim_dwellings_interior)


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact, replacing the stored one; kept sales with non-integer parcel codes listed beside it."""
    inp = Inputs(spark, folder)
    wh = _warehouse(spark)
    fact = wh.replace("fact_sales", inp.fact_sales)
    wh.replace(
        "fact_sales_bad_parcel_codes",
        fact.where(F.col("realEstatePropertyCode").isNull()).select("salesHistoryKey", "propertyKey").distinct(),
    )
    return fact


# ---- reports over the star -----------------------------------------------


def sales_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count, total and average amount per (calendar year, sale type description)."""
    inp = Inputs(spark, folder)
    return R.sales_by_year_and_type(inp.fact_sales, inp.dim_sale_date, inp.dim_sales_type)


def sales_summary_for_bi(spark: SparkSession, folder: str) -> DataFrame:
    """BI summary, also written as a CSV export with header."""
    inp = Inputs(spark, folder)
    out = R.sales_summary_for_bi(inp.fact_sales, inp.dim_sale_date, inp.dim_sales_type, inp.dim_property, inp.rollup)
    path = new_run_path(spark, "sales_summary_csv")
    write_csv(out, path)
    return read_csv_typed(spark, path, out.schema)


def monthly_market_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and exact median price of market sales (type '1', amount > 0) per city."""
    return R.monthly_market_sales_by_city(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def price_per_square_foot_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sale price per finished square foot by property class and sale year."""
    inp = Inputs(spark, folder)
    return R.price_per_square_foot_by_class(inp.fact_sales, inp.dim_sale_date, inp.dim_property, inp.dim_dwellings_interior)


def top_properties_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` properties with the most sales (first arrival per sale), ties by smaller key."""
    return R.top_properties_by_sales(read_table(spark, folder, SALES))


def repeat_sale_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the same property's preceding sale and the price change since."""
    return R.repeat_sale_price_change(read_table(spark, folder, SALES))


def repeat_sales_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly repeat-sales price index (first quarter = 100)."""
    from starhouse.plans.price_index import repeat_sales_price_index as index

    return index(read_table(spark, folder, SALES))


def sales_velocity_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Days between a property's consecutive sales, per city and year."""
    return R.sales_velocity_by_city(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def resale_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a year's sales that resell a property sold before, per city."""
    return R.resale_share_by_year(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def sales_per_property_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How many properties have each number of distinct sales (all versions)."""
    return R.sales_per_property_skew(read_table(spark, folder, SALES))


def fact_with_property_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with its property's address, class, city and room roll-up."""
    inp = Inputs(spark, folder)
    return R.fact_with_property_attributes(inp.fact_sales, inp.dim_property, inp.rollup)


def sales_missing_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a calendar key, per month of their sale day."""
    return R.sales_missing_calendar_day(Inputs(spark, folder).fact(extra=("sale_day",)))


def fact_dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that find no row in their dimension (sale type, calendar day, property, floor records)."""
    inp = Inputs(spark, folder)
    return R.fact_dimension_coverage(
        _warehouse(spark).replace("fact_sales", inp.fact_sales),
        [
            ("salesTypeKey", "dim_sales_type", inp.dim_sales_type, "salesTypeKey"),
            ("saleDateKey", "dim_sale_date", inp.dim_sale_date, "saleDateKey"),
            ("propertyKey", "dim_property", inp.dim_property, "propertyKey"),
            ("realEstatePropertyCode", "dim_dwellings_interior", inp.dim_dwellings_interior, "realEstatePropertyCode"),
        ],
    )


def class_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions matching no class, or several, with the number of properties carrying them."""
    return R.class_lookup_misses(read_table(spark, folder, PROPERTIES), read_table(spark, folder, CLASSES))


def room_rollup_per_property(spark: SparkSession, folder: str) -> DataFrame:
    """Bedrooms and bathrooms per parcel from the floor records (a floor with a NULL bathroom count adds none)."""
    return Inputs(spark, folder).rollup


def interior_area_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Floor records whose finished area is larger than their base area."""
    return R.interior_area_outliers(Inputs(spark, folder).dim_dwellings_interior)


def bedroom_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels per (total bedrooms, total bathrooms)."""
    return R.bedroom_count_distribution(Inputs(spark, folder).rollup)


def properties_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Properties per class of the class dimension, zero for classes with none."""
    return R.properties_per_class(Inputs(spark, folder).dim_property, read_table(spark, folder, CLASSES))


def property_validity_and_surrogate(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """dim_property with validity dates and a gapless surrogate key (D3)."""
    props = read_table(spark, folder, PROPERTIES)
    dim = S.build_dim_property(props, read_table(spark, folder, CLASSES), keep_arrival=True)
    stamped = dim.select(
        "propertyKey",
        "propertyClassTypeKey",
        F.lit(run_date).alias("effectiveDate"),
        F.lit(OPEN_END).alias("expirationDate"),
        "arrival_seq",
    )
    keyed = gapless_index(
        stamped, ["arrival_seq", "propertyClassTypeKey"], "propertySurKey"
    )
    return keyed.drop("arrival_seq")


def reconcile_sales_feed_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date, what became of the feed's rows and the fact rows made from them."""
    inp = Inputs(spark, folder)
    return R.reconcile_sales_feed_to_fact(inp.sales, inp.dim_sales_type, inp.dim_sale_date)


def sale_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Market sales priced far outside their property class and year."""
    return R.sale_price_outliers(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def value_properties_by_comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Market value of each property from the latest sales of the most similar ones."""
    return value_by_comparable_sales(
        read_table(spark, folder, VERIFIED_SALES), read_table(spark, folder, PROPERTIES), read_table(spark, folder, INTERIORS)
    )


# ---- feed reports --------------------------------------------------------


def sales_by_zip_and_class(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales, total and median price per zip code and property class."""
    return R.sales_by_zip_and_class(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def yearly_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sale count and total per property city (NULL when no property or city)."""
    return R.yearly_sales_by_city(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def sales_type_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sale type code among a year's kept sales."""
    return R.sales_type_share_by_year(read_table(spark, folder, SALES))


def sale_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sales per (sale decade, price band)."""
    return R.sale_price_bands(read_table(spark, folder, SALES))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date: rows, rows landing more than ``late_days`` after the sale day, max lag."""
    return R.late_arrival_report(read_table(spark, folder, SALES))


def revised_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose versions differ in amount or type, with first and last version."""
    return R.revised_sales(read_table(spark, folder, SALES))


def approx_distinct_properties_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale year: exact row count and a HyperLogLog++ estimate of distinct properties."""
    return R.approx_distinct_properties_sold(read_table(spark, folder, SALES))


def properties_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Properties and never-sold properties per city."""
    return R.properties_without_sales(read_table(spark, folder, PROPERTIES), read_table(spark, folder, SALES))


def interiors_without_property(spark: SparkSession, folder: str) -> DataFrame:
    """Floor records whose parcel code is not an integer or matches no property's code."""
    return R.interiors_without_property(read_table(spark, folder, INTERIORS), read_table(spark, folder, PROPERTIES))


def orphan_sale_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Sale keys whose property key has no property record (property from the first arrival)."""
    return R.orphan_sale_properties(read_table(spark, folder, SALES), read_table(spark, folder, PROPERTIES))


def sales_type_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale type codes carried with more than one description among kept sales."""
    return R.sales_type_code_conflicts(read_table(spark, folder, SALES))


def property_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each property's distinct versions (valid from, valid to, current)."""
    v = validity_intervals(read_table(spark, folder, PROPERTIES), "propertyKey")
    return v.select("propertyKey", "valid_from", "valid_to", "is_current", "lotSizeQty")


# ---- column operators ----------------------------------------------------


def first_arrival_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrived row of every sale key, the same under any partitioning."""
    return first_per_key(read_table(spark, folder, SALES), ["salesHistoryKey"])


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    """The property feed with NULL text replaced by 'Not Applicable'; numbers, dates and '' untouched."""
    return fill_text(read_table(spark, folder, PROPERTIES))


def sale_day_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sale timestamp text with the wall-clock day written in it."""
    texts = read_table(spark, folder, SALES).select("saleDate").where(F.col("saleDate").isNotNull()).distinct()
    return texts.select("saleDate", day_from_text("saleDate").alias("sale_day"))


def sale_date_cutoff(spark: SparkSession, folder: str, cutoff: dt.date = S.SALE_CUTOFF) -> DataFrame:
    """Sales whose sale day (the date at the start of ``saleDate``) is after ``cutoff``."""
    return S.sales_after(read_table(spark, folder, SALES), cutoff).select("salesHistoryKey", "saleDate", "arrival_seq")


def parse_parcel_code_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Report form of the strict parcel-code parse (the strict form is ``int_from_text_strict``)."""
    codes = read_table(spark, folder, PROPERTIES).select("realEstatePropertyCode").distinct()
    return codes.select(
        "realEstatePropertyCode",
        int_from_text("realEstatePropertyCode").alias("code_num"),
        is_int_text("realEstatePropertyCode").alias("ok"),
    )


def drop_all_null_columns(spark: SparkSession, folder: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Per column: kept = it has a non-NULL value, or it is protected."""
    rows = read_table(spark, folder, SALES).where(F.col("zone_date") == F.lit(day))
    return P.all_null_column_report(rows)


def page_offset_limit(spark: SparkSession, folder: str, skip: int = 100, top: int = 10000) -> DataFrame:
    """One page of the sales feed in arrival order: rows 101 to 10,100, with their positions."""
    sales = read_table(spark, folder, SALES)
    return page(sales, skip, top).select("position", "salesHistoryKey", "arrival_seq")


# ---- quality and profiles ------------------------------------------------


def check_unique_sales_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return Q.unique_violations(Inputs(spark, folder).fact_sales, "salesHistoryKey")


def check_not_null_sales_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return Q.null_rows(Inputs(spark, folder).fact_sales, "salesHistoryKey").select("salesHistorySurKey")


def check_non_negative_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows whose ``column`` is below zero; zero and NULL pass."""
    return Q.below_zero(Inputs(spark, folder).fact_sales, "saleAmt")


def quality_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per check: failures (offending values for unique, rows otherwise) and passed."""
    return Q.check_report("fact_sales", Inputs(spark, folder).fact_sales, Q.FACT_SALES_CHECKS)


def profile_table_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: name, position, SQL type, non-NULL count and the table's row count."""
    return P.structure_profile(read_table(spark, folder, PROPERTIES))


INTERIOR_MEASURES = [
    "baseAreaSquareFeetQty",
    "bedroomCnt",
    "finishedAreaSquareFeetQty",
    "twoFixtureBathroomCnt",
    "threeFixtureBathroomCnt",
    "fourFixtureBathroomCnt",
    "fiveFixtureBathroomCnt",
    "floorKey",
]


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column."""
    return P.summary_statistics(read_table(spark, folder, INTERIORS), INTERIOR_MEASURES)


def approx_summary_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles of sale amounts per sale type (rank error 1%), with exact min and max."""
    q = approx_quantiles(
        read_table(spark, folder, SALES), ["salesTypeCode"], "saleAmt", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )
    return q.select(
        "salesTypeCode",
        "n",
        F.col("__min").alias("min_amt"),
        "q25",
        "q50",
        "q75",
        F.col("__max").alias("max_amt"),
    )


def missing_and_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (table, column): NULL count, rows, rows repeating a key, rows repeating a whole row."""
    t = read_tables(spark, folder, (SALES, PROPERTIES, INTERIORS))
    return P.missing_and_duplicate_counts(
        {
            SALES: (t[SALES], "salesHistoryKey"),
            PROPERTIES: (t[PROPERTIES], "propertyKey"),
            INTERIORS: (t[INTERIORS], "improvementInteriorKey"),
        }
    )


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored more than once, identical in every column: table, row id, copies."""
    t = read_tables(spark, folder, (SALES, PROPERTIES, INTERIORS, LANDING_PAGES))
    return P.exact_duplicate_rows(
        {
            SALES: (t[SALES], "arrival_seq"),
            PROPERTIES: (t[PROPERTIES], "arrival_seq"),
            INTERIORS: (t[INTERIORS], "arrival_seq"),
            LANDING_PAGES: (t[LANDING_PAGES], "object_key"),
        }
    )


def conform_to_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of dim_property's declared key and text limit; the conformed table is stored."""
    from starhouse.plans.declared import DIM_PROPERTY_DECLARED

    dim = Inputs(spark, folder).dim_property
    _warehouse(spark).replace("dim_property_conformed", Q.conform(dim, DIM_PROPERTY_DECLARED))
    return Q.schema_violations(dim, "propertyKey")


# ---- landed pages --------------------------------------------------------


def parse_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the stored pages; failed or unreadable objects are listed beside them."""
    pages = read_table(spark, folder, LANDING_PAGES)
    _warehouse(spark).replace("landing_page_problems", L.page_problems(pages))
    return L.parse_pages(pages)


def page_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected page offsets that are missing, failed or unreadable, per (feed, zone_date)."""
    return L.page_completeness(read_table(spark, folder, LANDING_PAGES))


def new_sales_in_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Page records whose sale key is not yet in the sales history, first record per key."""
    recs = L.parse_pages(read_table(spark, folder, LANDING_PAGES)).where(F.col("salesHistoryKey").isNotNull())
    return R.new_sales_in_pages(recs, read_table(spark, folder, SALES))


def append_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records carrying the page's landing date and arrival place."""
    earlier = read_table(spark, folder, SALES).withColumn("batch", F.lit(0))
    recs = L.records_with_landing_date(read_table(spark, folder, LANDING_PAGES)).withColumn("batch", F.lit(1))
    both = earlier.unionByName(recs, allowMissingColumns=True)
    return both.select("batch", "salesHistoryKey", "saleAmt", "saleDate", "zone_date")


# ---- warehouse jobs ------------------------------------------------------


def replace_load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the class table of the warehouse with the class feed in one step; returns it as stored."""
    return _warehouse(spark).replace("dim_property_class", read_table(spark, folder, CLASSES))


def discover_and_scan_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed tables into a schema, list its tables and count each one's rows in one job."""
    wh = _warehouse(spark, "feeds")
    for name, df in read_tables(spark, folder, SOURCE_TABLES).items():
        wh.replace(name, df)
    return wh.row_counts([t for t in wh.tables() if t in SOURCE_TABLES])


def full_warehouse_reload(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Rebuild and replace the six tables; returns (rows per table, fact check report)."""
    feeds = read_tables(spark, folder, SOURCE_TABLES)
    counts, report = W.full_reload(spark, feeds, _warehouse(spark), run_date, new_run_path(spark, "reload"))
    _warehouse(spark).replace("fact_sales_checks", report)
    return counts


def compare_warehouse_reloads(
    spark: SparkSession, folder: str, earlier: dt.date = dt.date(2024, 3, 25), later: dt.date = RUN_DATE
) -> DataFrame:
    """Reload the star as it stood after two landing dates, keep both versions, and count what changed per table."""
    feeds = read_tables(spark, folder, SOURCE_TABLES)
    wh = _warehouse(spark, "versions")
    for day in (earlier, later):
        W.build_and_load(spark, W.feeds_as_of(feeds, day), wh, day, new_run_path(spark, "reload"), label=day.isoformat())
    return W.compare_versions(wh, earlier.isoformat(), later.isoformat())


def publish_warehouse_if_checks_pass(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Build the six star tables and replace them in ``warehouse``; returns the stored tables."""
    feeds = read_tables(spark, folder, SOURCE_TABLES)
    wh = _warehouse(spark)
    W.build_and_load(spark, feeds, wh, run_date, new_run_path(spark, "reload"))
    return W.publish_if_checks_pass(wh, _warehouse(spark, "analysis"))


def export_warehouse_to_columnar(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Build the six star tables and replace them in ``warehouse``; returns the stored tables."""
    feeds = read_tables(spark, folder, SOURCE_TABLES)
    wh = _warehouse(spark, "star")
    W.build_and_load(spark, feeds, wh, run_date, new_run_path(spark, "reload"))
    copies = _warehouse(spark, "columnar")
    copies.copy_from(wh)
    return copies.row_counts()


def export_table_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the property dimension to CSV with a header and read it back with every column as text."""
    dim = _warehouse(spark).replace("dim_property", Inputs(spark, folder).dim_property)
    path = new_run_path(spark, "dim_property_csv")
    write_csv(dim, path)
    return read_csv_as_text(spark, path, dim.columns)


def stage_feeds_to_dated_zones(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stage every feed to the landing zone, then copy the landed records to the working zone."""
    feeds = read_tables(spark, folder, FEED_TABLES)
    return Z.stage_feeds(spark, feeds, shared_path(spark, "starhouse", "zones"), run_date)


def load_declared_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star into its declared tables; rows offered, loaded and refused per table."""
    inp = Inputs(spark, folder)
    star = {
        "dim_sale_date": inp.dim_sale_date,
        "dim_sales_type": inp.dim_sales_type,
        "dim_property_class": S.build_dim_property_class(inp.table(CLASSES)),
        "dim_dwellings_interior": inp.dim_dwellings_interior,
        "dim_property": inp.dim_property,
        "fact_sales": inp.fact_sales,
    }
    return load_declared(_warehouse(spark, "declared"), star, new_run_path(spark, "declared"))


def restore_warehouse_from_pages(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Rebuild the star from the archived pages of all feeds; returns the fact with its dimensions.

    Page offsets without a readable object are listed in the table ``lost_pages``.
    """
    others = read_table(spark, folder, FEED_PAGES)
    feeds, lost = {CALENDAR: read_table(spark, folder, CALENDAR)}, None
    staging = new_run_path(spark, "restored")
    for spec in FEEDS:
        pages = read_table(spark, folder, LANDING_PAGES) if spec.table == SALES else others.where(F.col("feed") == spec.endpoint)
        L.restored_feed(pages, spec.fields).write.parquet(f"{staging}/{spec.table}")
        feeds[spec.table] = spark.read.parquet(f"{staging}/{spec.table}")
        gone = L.lost_pages(pages, spec.fields)
        lost = gone if lost is None else lost.unionByName(gone)
    wh = _warehouse(spark, "restored")
    wh.replace("lost_pages", lost)
    star = W.build_and_load(spark, feeds, wh, run_date, staging)
    return R.fact_with_dimensions(
        star["fact_sales"], star["dim_sales_type"], star["dim_property"], S.room_rollup(star["dim_dwellings_interior"])
    )


def audit_archive_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Property, floor and class records that a restore from the archived pages would lose or change."""
    found = None
    for spec in FEEDS:
        if spec.table == SALES:
            continue
        key = FEED_KEYS[spec.table]
        stored = read_table(spark, folder, spec.table)
        if "arrival_seq" in stored.columns:
            stored = latest_per_key(stored, key)
        pages = read_table(spark, folder, FEED_PAGES).where(F.col("feed") == spec.endpoint)
        archived = first_per_key(L.restored_feed(pages, spec.fields).where(F.col(key).isNotNull()), [key])
        part = L.archive_differences(stored, archived, key, spec.fields).select(F.lit(spec.endpoint).alias("feed"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def sales_as_known_at_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept sale with its property's class, lot size and rooms as the feeds held them when it landed."""
    kept = first_per_key(S.sales_after(read_table(spark, folder, SALES)), ["salesHistoryKey"])
    return with_property_at_landing(kept, read_table(spark, folder, PROPERTIES), read_table(spark, folder, INTERIORS))


# ---- incremental ---------------------------------------------------------


def _dated_tables(spark: SparkSession, root: str | None) -> DatedTables:
    return DatedTables(spark, root or new_run_path(spark, "dated_tables"))


def upsert_current_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current sales (newest arrival per key) with version counts, kept up by landing date.

    ``root`` is the folder of the stored table; a later run adds only what landed
    since.  Without it the table starts empty in a new folder.
    """
    cols = ["salesHistoryKey", "propertyKey", "salesTypeCode", "saleAmt", "saleDate", "zone_date", "arrival_seq"]
    landed = land_newest(_dated_tables(spark, root), "sales", read_table(spark, folder, SALES), "salesHistoryKey", cols)
    return newest_rows(landed, "salesHistoryKey", cols)


def upsert_current_properties(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current properties (newest arrival per key), kept up by landing date under ``root``."""
    props = read_table(spark, folder, PROPERTIES)
    landed = land_newest(_dated_tables(spark, root), "properties", props, "propertyKey", props.columns)
    return newest_rows(landed, "propertyKey", props.columns).select(
        "propertyKey", "lotSizeQty", "propertyClassTypeDsc", "zone_date", "arrival_seq"
    )


def yearly_totals_by_warehouse_version(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Yearly sales and totals as the sales table stood after each landing date, to show restatements."""
    cols = ["salesHistoryKey", "saleAmt", "saleDate", "arrival_seq"]
    landed = land_newest(_dated_tables(spark, root), "sales", read_table(spark, folder, SALES), "salesHistoryKey", cols)
    return yearly_totals_by_version(landed)


def incremental_fact_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The sales fact under ``root`` after adding the landing dates it lacks; stored rows and keys stay."""
    return add_to_fact(_dated_tables(spark, root), read_table(spark, folder, SALES), Inputs(spark, folder).dim_sale_date)


# ---- model ---------------------------------------------------------------


def sale_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Price estimate of every kept sale, with the model's accuracy on held-out sales against the mean."""
    t = read_tables(spark, folder, (SALES, PROPERTIES, CLASSES, INTERIORS))
    feats = price_features(t[SALES], t[PROPERTIES], t[CLASSES], t[INTERIORS])
    model = train_price_model(feats)
    return estimate_prices(model, feats)


# ---- streaming -----------------------------------------------------------


def stream_landing_pages_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored sales pages into a sales table, each object once; returns the table."""
    from starhouse.streaming.pages import pages_to_sales_stream, read_stream_output

    pages = read_table(spark, folder, LANDING_PAGES)
    run = new_run_path(spark, "pages_stream")
    q = pages_to_sales_stream(spark, table_glob(folder, LANDING_PAGES), pages.schema, f"{run}/out", f"{run}/ckpt")
    q.awaitTermination()
    return read_stream_output(spark, f"{run}/out")


def stream_sales_counts_by_landing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed and count new keys, revisions and new amount per landing date."""
    from starhouse.streaming.counts import new_key_counts_stream, read_counts

    sales = read_table(spark, folder, SALES)
    run = new_run_path(spark, "counts_stream")
    q = new_key_counts_stream(spark, table_glob(folder, SALES), sales.schema, f"{run}/out", f"{run}/ckpt")
    q.awaitTermination()
    return read_counts(spark, f"{run}/out")

