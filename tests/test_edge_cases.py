"""Hand-written edge cases of the operators, on small frames built here."""

import datetime as dt
import os
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starhouse.functions import (
    day_from_text,
    fill_missing_text,
    int_from_text,
    int_from_text_strict,
    int_without_commas_strict,
)
from starhouse.operators.dedup import first_per_key
from starhouse.operators.keys import gapless_index
from starhouse.operators.profile import all_null_column_report, drop_all_null_columns, summary_statistics
from starhouse.operators.quality import FACT_SALES_CHECKS, below_zero, check_report, unique_violations
from starhouse.plans import star as S

D = decimal.Decimal
SALES_DDL = (
    "salesHistoryKey bigint, propertyKey bigint, realEstatePropertyCode string, salesTypeCode string, "
    "salesTypeDsc string, saleAmt decimal(18,2), saleDate string, zone_date date, arrival_seq bigint"
)
Z = dt.date(2024, 1, 8)


def sale(key, seq, amt="100.00", code="1", dsc="Market Sale", day="2020-03-05T00:00:00-05:00", prop=1, parcel="00000001"):
    return (key, prop, parcel, code, dsc, D(amt) if amt is not None else None, day, Z, seq)


def test_first_arrival_wins_under_any_partitioning(spark):
    rows = [sale(7, 2, "200.00"), sale(7, 1, "100.00"), sale(8, 3, "5.00")]
    df = spark.createDataFrame(rows, SALES_DDL)
    for parts in (1, 3, 7):
        out = first_per_key(df.repartition(parts), ["salesHistoryKey"]).orderBy("salesHistoryKey").collect()
        assert [(r.salesHistoryKey, r.saleAmt) for r in out] == [(7, D("100.00")), (8, D("5.00"))]


def test_null_keys_form_one_group_and_fail_not_null(spark):
    df = spark.createDataFrame([sale(None, 1), sale(None, 2)], SALES_DDL)
    kept = first_per_key(df, ["salesHistoryKey"])
    assert [r.arrival_seq for r in kept.collect()] == [1]


def test_sale_types_keyed_by_first_arrival(spark):
    rows = [sale(1, 1, code="B", dsc="b"), sale(2, 2, code="A", dsc="a"), sale(3, 3, code="B", dsc="b"),
            sale(4, 4, code=None, dsc=None)]
    types = S.build_dim_sales_type(S.cleaned_sales(spark.createDataFrame(rows, SALES_DDL)))
    got = {r.salesTypeCode: r.salesTypeKey for r in types.collect()}
    assert got == {"B": 1, "A": 2, "Not Applicable": 3}


def test_code_with_two_descriptions_doubles_its_sales(spark, data_dir):
    rows = [sale(1, 1, code="A", dsc="x"), sale(2, 2, code="A", dsc="y")]
    sales = spark.createDataFrame(rows, SALES_DDL)
    clean = S.cleaned_sales(sales)
    types = S.build_dim_sales_type(clean)
    cal = S.build_dim_sale_date(spark.read.parquet(f"{data_dir}/sf0.001/sale_calendar.parquet"))
    fact = S.build_fact_sales(clean, types, cal, "2024-04-01")
    assert types.count() == 2 and fact.count() == 4
    assert sorted(r.salesHistorySurKey for r in fact.collect()) == [0, 1, 2, 3]
    assert unique_violations(fact, "salesHistoryKey").count() == 2


def test_class_lookup_by_exact_description(spark):
    props = spark.createDataFrame(
        [(1, "00000001", "old", "Common Area", None, 10, "1 MAIN", None, "X", "22201", Z, 1),
         (2, "00000002", "old", None, None, 10, "2 MAIN", None, "X", "22201", Z, 2),
         (3, "00000003", "old", "common area", None, 10, "3 MAIN", None, "X", "22201", Z, 3)],
        "propertyKey bigint, realEstatePropertyCode string, propertyClassTypeCode string, propertyClassTypeDsc string, "
        "legalDsc string, lotSizeQty int, propertyStreetNbrNameText string, propertyUnitNbr string, "
        "propertyCityName string, propertyZipCode string, zone_date date, arrival_seq bigint",
    )
    classes = spark.createDataFrame([(24, "581", "Common Area"), (25, "582", "Common Area")],
                                    "propertyClassTypeKey bigint, propertyClassTypeCode string, propertyClassTypeDsc string")
    dim = S.build_dim_property(props, classes)
    by_key = {}
    for r in dim.collect():
        by_key.setdefault(r.propertyKey, []).append(r)
    assert sorted(r.propertyClassTypeKey for r in by_key[1]) == [24, 25]
    assert [(r.propertyClassTypeDsc, r.propertyClassTypeKey, r.propertyClassTypeCode) for r in by_key[2]] == [
        ("Not Applicable", None, None)]
    assert by_key[3][0].propertyClassTypeKey is None
    assert by_key[1][0].legalDsc == "Not Applicable" and by_key[1][0].lotSizeQty == 10


def test_sale_without_calendar_day_is_kept(spark, data_dir):
    sales = spark.createDataFrame([sale(1, 1, day="2024-03-01T00:00:00")], SALES_DDL)
    clean = S.cleaned_sales(sales)
    cal = S.build_dim_sale_date(spark.read.parquet(f"{data_dir}/sf0.001/sale_calendar.parquet"))
    fact = S.build_fact_sales(clean, S.build_dim_sales_type(clean), cal, "2024-04-01").collect()
    assert len(fact) == 1 and fact[0].saleDateKey is None


def test_integer_text(spark):
    df = spark.createDataFrame([("01001001",), (" 42 ",), ("12A",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(int_from_text("c")).collect()] == [1001001, 42, None, None, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("12A",)], "c string").select(int_from_text_strict("c")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([(None,)], "c string").select(int_from_text_strict("c")).collect()
    keys = spark.createDataFrame([("19,800,101",), ("999",)], "c string").select(int_without_commas_strict("c"))
    assert [r[0] for r in keys.collect()] == [19800101, 999]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_day_from_text_ignores_offset_and_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(
            [("2020-03-05T23:30:00-05:00",), ("2020-03-05T23:30:00.000Z",), ("2020-03-05T00:00:00",),
             ("2021-02-30T00:00:00",), ("junk",), (None,)], "t string")
        got = [r[0] for r in df.select(day_from_text("t")).collect()]
        assert got == [dt.date(2020, 3, 5)] * 3 + [None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fill_touches_text_only(spark):
    df = spark.createDataFrame([(None, None, ""), ("1", 3, " ")], "floorNbr string, bedroomCnt int, other string")
    out = fill_missing_text(df).collect()
    assert out[0].floorNbr == "Not Applicable" and out[0].bedroomCnt is None and out[0].other == ""
    assert out[1].other == " " and fill_missing_text(df).columns == df.columns


def test_drop_all_null_columns(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, None, "")], "a string, b int, c string")
    assert drop_all_null_columns(df).columns == ["b", "c"]
    assert drop_all_null_columns(df, protected=["a"]).columns == ["a", "b", "c"]
    assert {r.column_name: r.kept for r in all_null_column_report(df).collect()} == {"a": False, "b": True, "c": True}


def test_cutoff_keeps_days_strictly_after(spark):
    rows = [sale(1, 1, day="1979-12-31T00:00:00"), sale(2, 2, day="1980-01-01T00:00:00"),
            sale(3, 3, day="1980-01-02T00:00:00"), sale(4, 4, day=None)]
    kept = S.sales_after(spark.createDataFrame(rows, SALES_DDL)).collect()
    assert [r.salesHistoryKey for r in kept] == [3]


def test_rollup_null_bathroom_count_adds_nothing(spark):
    df = spark.createDataFrame([(1, 2, 1, 1, 0, 0), (1, 1, 1, None, 0, 0)],
                               "realEstatePropertyCode bigint, bedroomCnt int, twoFixtureBathroomCnt int, "
                               "threeFixtureBathroomCnt int, fourFixtureBathroomCnt int, fiveFixtureBathroomCnt int")
    r = S.room_rollup(df).collect()[0]
    assert (r.bedroomcnt, r.bathroomcnt) == (3, 2)


def test_unique_and_non_negative_checks(spark):
    df = spark.createDataFrame([(1, D("-1")), (1, D("0")), (1, None), (None, D("5")), (None, D("1"))],
                               "salesHistoryKey bigint, saleAmt decimal(18,2)")
    assert [(r.salesHistoryKey, r.n) for r in unique_violations(df, "salesHistoryKey").collect()] == [(1, 3)]
    assert [r.saleAmt for r in below_zero(df, "saleAmt").collect()] == [D("-1.00")]
    rep = {r.check_name: (r.failures, r.passed) for r in check_report("t", df, FACT_SALES_CHECKS).collect()}
    assert rep == {"unique": (1, False), "not_null": (2, False), "non_negative": (1, False)}
    with pytest.raises(ValueError):
        check_report("t", df, [FACT_SALES_CHECKS[0].__class__("nope", "unique")])


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    r = summary_statistics(df, ["v"]).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert r.std == pytest.approx(1.2909944487)


def test_gapless_index_matches_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), F.col("id").alias("payload"))
    out = gapless_index(df.repartition(5), ["k"], "key", 1).collect()
    assert sorted(r.key for r in out) == list(range(1, 5001))
    assert all(a.k < b.k for a, b in zip(sorted(out, key=lambda r: r.key), sorted(out, key=lambda r: r.key)[1:]))


def test_one_far_off_value_does_not_unbalance_the_numbering(spark):
    from starhouse.session import checkpoint_root

    values = [*range(100_000), 10**15]
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(6)
    before = set(os.listdir(checkpoint_root(spark)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keys = gapless_index(df, ["k"], "key").orderBy("key").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.key for r in keys] == list(range(len(values))) and [r.k for r in keys] == values
    (made,) = (name for name in set(os.listdir(checkpoint_root(spark))) - before if name.startswith("numbered"))
    stored = spark.read.parquet(f"{checkpoint_root(spark)}/{made}")
    sizes = [r["count"] for r in stored.groupBy(F.shiftright("__at", 33)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_previous_in_group_matches_brute_force_with_a_hot_group(spark):
    import random

    from starhouse.operators.sequence import previous_in_group

    rnd = random.Random(5)
    # Made-up sales: property 1 holds most rows, several per day; others are sparse.
    rows = [(k, 1 if k % 3 else rnd.randint(2, 40), dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randint(0, 60)))
            for k in range(3000)]
    # Some rows without a property form one group of their own.
    rows += [(k, None, dt.date(2000, 1, 1) + dt.timedelta(days=k % 7)) for k in range(3000, 3030)]
    df = spark.createDataFrame(rows, "key bigint, prop bigint, day date")
    out = previous_in_group(df, ["prop"], ["day", "key"], ["key", "day"], F.col("day")).collect()
    got = {r.key: (r.prev_key, r.prev_day) for r in out}
    want = {}
    by_prop = {}
    for k, p, d in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[0])):
        prev = by_prop.get(p)
        want[k] = (prev[0], prev[2]) if prev else (None, None)
        by_prop[p] = (k, p, d)
    assert got == want


def test_page_counts_copies_as_rows_even_in_a_huge_copy_group(spark):
    from starhouse.operators.paging import page

    # Made-up feed: arrival 5 is stored 4000 times, the rest once.
    rows = [(k, k) for k in range(0, 300) if k != 5] + [(5, 5)] * 4000
    df = spark.createDataFrame(rows, "salesHistoryKey bigint, arrival_seq bigint")
    ordered = sorted(rows, key=lambda r: r[1])
    for skip, top in ((0, 10), (3, 4000), (4003, 50), (4290, 100), (5000, 10)):
        got = sorted((r.position, r.salesHistoryKey) for r in page(df, skip, top, width=64).collect())
        want = [(i + 1, ordered[i][0]) for i in range(skip, min(skip + top, len(ordered)))]
        assert got == want


def test_generated_calendar_matches_the_calendar_file(spark, data_dir):
    cal = S.build_dim_sale_date(spark.read.parquet(f"{data_dir}/sf0.001/sale_calendar.parquet"))
    gen = S.generate_calendar(spark, "1970-01-01", "2023-12-31")
    # The file lacks July 1999 and nothing else.
    missing = gen.exceptAll(cal)
    assert missing.count() == 31
    assert {(r.year, r.Month) for r in missing.collect()} == {(1999, 7)}
    assert cal.exceptAll(gen).count() == 0


def test_declared_tables_are_created_once(spark, scratch):
    from starhouse.plans.declared import DECLARED, create_declared_tables
    from starhouse.sources.catalog import Warehouse

    warehouse = Warehouse(spark, scratch)
    assert sorted(create_declared_tables(warehouse)) == sorted(DECLARED)
    assert create_declared_tables(warehouse) == []
    for name, (schema, _key) in DECLARED.items():
        t = warehouse.read(name)
        assert t.count() == 0 and [f.name for f in t.schema] == schema.fieldNames()


def test_declared_load_joins_rows_once(spark, scratch, monkeypatch):
    """Made-up classes with a NULL key, a repeated one and a text over the limit; the stores receive finished rows."""
    from starhouse.plans.declared import load_declared
    from starhouse.sources.catalog import Change, Warehouse

    plans, put = [], Change.put
    monkeypatch.setattr(Change, "put", lambda self, name, df: plans.append(df._jdf.queryExecution().toString()) or put(self, name, df))
    rows = [(1, "A", "a"), (1, "B", "b"), (2, "C", "c"), (None, "D", "d"), (3, "E", "e" * 256)]
    classes = spark.createDataFrame(rows, "propertyClassTypeKey long, propertyClassTypeCode string, propertyClassTypeDsc string")
    warehouse = Warehouse(spark, f"{scratch}/declared")
    found = load_declared(warehouse, {"dim_property_class": classes}, f"{scratch}/staging").collect()
    assert [tuple(r) for r in found] == [("dim_property_class", 5, 2, 1, 1, 1)]
    assert len(plans) == 2 and not any("Join" in p for p in plans)
    refused = {r.reason: r.propertyClassTypeKey for r in warehouse.read("dim_property_class_refused").collect()}
    assert refused == {"repeated_key": 1, "null_key": None, "too_long": 3}


def test_conform_adds_declared_columns_as_null(spark, data_dir):
    from starhouse.operators.quality import conform
    from starhouse.plans.declared import DIM_PROPERTY_DECLARED

    folder = f"{data_dir}/sf0.001"
    dim = S.build_dim_property(spark.read.parquet(f"{folder}/properties.parquet"),
                               spark.read.parquet(f"{folder}/property_classes.parquet"))
    out = conform(dim, DIM_PROPERTY_DECLARED)
    assert out.schema == DIM_PROPERTY_DECLARED or [f.name for f in out.schema] == DIM_PROPERTY_DECLARED.fieldNames()
    assert [f.dataType for f in out.schema] == [f.dataType for f in DIM_PROPERTY_DECLARED]
    assert out.where("propertySurKey IS NOT NULL OR effectiveDate IS NOT NULL").count() == 0
    assert out.count() == dim.count()


def test_average_is_rounded_once(spark):
    """Made-up amounts whose mean lies just below half a cent, and on it."""
    from starhouse.plans.reports import money_average

    rows = spark.range(20_001).selectExpr("cast(if(id < 10000, 0.01, 0) as decimal(18,2)) as saleAmt")
    assert str(rows.agg(money_average()).first()[0]) == "0.00"
    tie = spark.createDataFrame([("0.01",), ("0.00",), (None,)], "a string").selectExpr("cast(a as decimal(18,2)) saleAmt")
    assert str(tie.agg(money_average()).first()[0]) == "0.01"
    assert tie.where("saleAmt is null").agg(money_average()).first()[0] is None


def test_price_index_is_null_without_a_chain_to_the_base(spark):
    import datetime as dt

    from starhouse.plans.price_index import price_index_from_pairs

    day = lambda year: dt.date(year, 1, 1)
    pairs = [(day(2000), day(2001), 0.1), (day(2010), day(2011), 0.2)]
    index = price_index_from_pairs(spark.createDataFrame(pairs, "prev_day date, sale_day date, log_ratio double"))
    found = {r.quarter.year: r.price_index for r in index.collect()}
    assert found[2000] == 100 and found[2001] > 100 and found[2010] is None and found[2011] is None
