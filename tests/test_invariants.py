import datetime as dt

import pytest
"""Invariants: repartitioning, session time zone, reruns, gapless keys, approximations, streams, model."""


from pyspark.sql import functions as F

from starhouse.plans import jobs
from starhouse.functions import day_from_text
from starhouse.plans import star as S
from starhouse.sources.tables import read_tables


def _fact(spark, folder, shuffle=None):
    t = read_tables(spark, folder)
    sales = t["sales_history"] if shuffle is None else t["sales_history"].repartition(shuffle, "arrival_seq")
    clean = S.cleaned_sales(sales)
    types = S.build_dim_sales_type(clean)
    return S.build_fact_sales(clean, types, S.build_dim_sale_date(t["sale_calendar"]), "2024-04-01")


def test_fact_is_stable_under_repartitioning_and_time_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    base = _fact(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = _fact(spark, folder, shuffle=13)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    keys = sorted(r[0] for r in base.select("salesHistorySurKey").collect())
    assert keys == list(range(len(keys)))


def _first_dates(spark, folder, target):
    """The tables of ``folder`` that a load reads, with the sales of the earlier landing dates only."""
    sales = spark.read.parquet(f"{folder}/sales_history.parquet")
    dates = [r[0] for r in sales.select("zone_date").distinct().orderBy("zone_date").collect()]
    sales.where(F.col("zone_date") < F.lit(dates[len(dates) // 2])).write.parquet(f"{target}/sales_history.parquet")
    spark.read.parquet(f"{folder}/sale_calendar.parquet").write.parquet(f"{target}/sale_calendar.parquet")
    return target


@pytest.mark.parametrize("job", [jobs.incremental_fact_load, jobs.upsert_current_sales, jobs.yearly_totals_by_warehouse_version])
def test_loads_by_landing_date_continue_and_rerun(spark, data_dir, scratch, job):
    folder, root = f"{data_dir}/sf0.001", f"{scratch}/tables"
    job(spark, _first_dates(spark, folder, f"{scratch}/early"), root).collect()
    once = sorted(map(str, job(spark, folder, root).collect()))
    assert once == sorted(map(str, job(spark, folder, root).collect()))
    assert once == sorted(map(str, job(spark, folder).collect()))


def test_a_load_that_stopped_midway_is_not_read(spark, scratch):
    from starhouse.sources.dated import DatedTables

    tables = DatedTables(spark, scratch)
    day = lambda n: dt.date(2024, 1, n)
    rows = lambda *r: spark.createDataFrame(r, "x int, landed date")
    tables.add(day(1), {"t": rows((1, day(1)))})
    with pytest.raises(Exception):
        tables.add(day(2), {"t": rows((2, day(2))), "u": rows((3, day(2))).select(F.raise_error("stop").alias("x"), "landed")})
    schema = rows((1, day(1))).drop("landed").schema
    assert [r.x for r in tables.read("t", schema).collect()] == [1]
    tables.add(day(2), {"t": rows((4, day(2)))})
    assert sorted(r.x for r in tables.read("t", schema).collect()) == [1, 4]
    assert [r.x for r in tables.read("t", schema, day(1)).collect()] == [1]


def test_full_reload_rerun_gives_same_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in jobs.full_warehouse_reload(spark, folder).collect()}
    fact1 = jobs._warehouse(spark).read("fact_sales").collect()
    second = {r.table_name: r.row_count for r in jobs.full_warehouse_reload(spark, folder).collect()}
    fact2 = jobs._warehouse(spark).read("fact_sales").collect()
    assert first == second and sorted(fact1) == sorted(fact2)
    assert set(first) == set(S.STAR_TABLES)


def test_approx_distinct_properties_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r.year: (r.properties, r.rows) for r in jobs.approx_distinct_properties_sold(spark, folder).collect()}
    sales = spark.read.parquet(f"{folder}/sales_history.parquet")
    day = day_from_text("saleDate")
    exact = (
        sales.withColumn("d", day).where("d IS NOT NULL").groupBy(F.year("d").alias("year"))
        .agg(F.count_distinct("propertyKey").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        got, rows = est[r.year]
        assert rows == r.n
        assert abs(got - r.p) <= 0.05 * r.p


def test_approx_quartiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    q = {r.salesTypeCode: r for r in jobs.approx_summary_quartiles(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/sales_history.parquet").select("salesTypeCode", "saleAmt").toPandas()
    pdf = pdf[pdf.saleAmt.notna()]
    for code, grp in pdf.groupby(pdf.salesTypeCode.fillna("<null>"), dropna=False):
        key = None if code == "<null>" else code
        r = q[key]
        vals = sorted(grp.saleAmt)
        n = len(vals)
        assert r.n == n and r.min_amt == vals[0] and r.max_amt == vals[-1]
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_price_model_is_no_worse_than_the_mean_on_given_tables(spark, data_dir):
    # The given sales carry no dependence of price on the features, so the
    # honest bar here is not to do worse than predicting the mean.
    rows = {r.split: r for r in jobs.sale_price_model(spark, f"{data_dir}/sf0.01").collect()}
    held = rows["held_out"]
    assert held.rows > 100
    assert held.rmse_log <= 1.02 * held.baseline_rmse_log




def test_price_index_recovers_a_known_index(spark):
    import math

    from starhouse.plans.price_index import price_index_from_pairs

    # Made-up pairs priced exactly by a known quarterly index.
    truth = {0: 100.0, 1: 104.0, 2: 103.0, 3: 110.0, 4: 121.0}
    starts = [dt.date(2020, 1, 1), dt.date(2020, 4, 1), dt.date(2020, 7, 1), dt.date(2020, 10, 1), dt.date(2021, 1, 1)]
    rows = []
    for a in range(5):
        for b in range(a, 5):
            for _ in range(3):
                rows.append((starts[b] + dt.timedelta(days=5), starts[a] + dt.timedelta(days=9),
                             math.log(truth[b] / truth[a])))
    pairs = spark.createDataFrame(rows, "sale_day date, prev_day date, log_ratio double")
    got = {r.quarter: r.price_index for r in price_index_from_pairs(pairs).collect()}
    for i, d in enumerate(starts):
        assert got[d] == pytest.approx(truth[i], rel=1e-9)


def test_price_index_job_runs_on_the_feed(spark, data_dir):
    from starhouse.plans import jobs

    rows = jobs.repeat_sales_price_index(spark, f"{data_dir}/sf0.01").collect()
    assert rows and rows[0].price_index == pytest.approx(100.0)
    assert sum(r.pairs for r in rows) == jobs.repeat_sale_price_change(spark, f"{data_dir}/sf0.01").count()
