"""Round trips of the sources and sinks, each in a new temporary folder."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from starhouse.plans import star as S
from starhouse.sources import zones as Z
from starhouse.sources.catalog import Warehouse
from starhouse.sources.tables import FEED_TABLES, SALES_FIELDS, read_tables
from pyspark.sql.types import StructField, StructType

RUN = dt.date(2024, 4, 1)


def test_stage_and_load_zones_round_trip(spark, data_dir, scratch):
    feeds = read_tables(spark, f"{data_dir}/sf0.001", FEED_TABLES)
    counts = {(r.zone, r.feed): r.rows for r in Z.stage_feeds(spark, feeds, scratch, RUN).collect()}
    for name, df in feeds.items():
        assert counts[("landing", name)] == counts[("working", name)] == df.count()
        back = Z.load_working_zone(spark, scratch, RUN, {name: df.schema})[name]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # Another day stays; a same-day rerun replaces.
    Z.stage_feeds(spark, {"property_classes": feeds["property_classes"].limit(3)}, scratch, "2024-04-02")
    Z.stage_feeds(spark, {"property_classes": feeds["property_classes"].limit(5)}, scratch, RUN)
    assert Z.read_zone(spark, Z.zone_path(scratch, "working", RUN, "property_classes"), feeds["property_classes"].schema).count() == 5
    assert Z.read_zone(spark, Z.zone_path(scratch, "working", "2024-04-02", "property_classes"), feeds["property_classes"].schema).count() == 3
    # A broken object (made up for the test) is reported; the others load.
    with open(os.path.join(Z.zone_path(scratch, "working", RUN), "broken.json"), "w") as f:
        f.write("{not json\n")
    rep = {r.feed: (r.rows, r.ok) for r in Z.working_zone_report(spark, scratch, RUN).collect()}
    assert rep["broken.json"] == (None, False)
    assert rep["sales_history"] == (feeds["sales_history"].count(), True)


def test_warehouse_replace_truncate_export(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace("t", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    wh.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert wh.read("t").columns == ["x"] and wh.read("t").count() == 2
    with pytest.raises(Exception):
        wh.replace("t", spark.range(3).select(F.raise_error("boom").alias("x")))
    assert wh.read("t").count() == 2
    wh.truncate(["t"])
    assert wh.read("t").count() == 0 and wh.read("t").columns == ["x"]
    wh.replace("u", spark.range(4))
    assert Warehouse(spark.newSession(), f"{scratch}/wh").tables() == ["t", "u"]
    wh.register_views("wh_")
    assert spark.sql("SELECT sum(id) FROM wh_u").first()[0] == 6


def test_tables_change_together_or_not_at_all(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    with wh.change("monday") as new:
        new.put("a", spark.range(1))
        new.put("b", spark.range(2))
    with pytest.raises(RuntimeError):
        with wh.change("tuesday") as new:
            new.put("a", spark.range(10))
            raise RuntimeError("stopped between two tables")
    assert {r.table_name: r.rows for r in wh.row_counts().collect()} == {"a": 1, "b": 2} and wh.labels() == ["monday"]
    with wh.change("tuesday", empty_others=True) as new:
        new.put("a", spark.range(10))
        assert wh.read("a").count() == 1
    later = Warehouse(spark.newSession(), f"{scratch}/wh")
    assert {r.table_name: r.rows for r in later.row_counts().collect()} == {"a": 10, "b": 0}
    assert later.read("a", "monday").count() == 1 and later.read("b", "monday").count() == 2
    with pytest.raises(LookupError):
        later.read("c")


def test_copies_are_written_only_where_rows_differ(spark, scratch):
    import pathlib

    wh, copies = Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/copies")
    wh.replace("t", spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "k long, v string"))
    wh.replace("u", spark.range(100))
    wh.replace("e", spark.range(0))
    assert copies.copy_from(wh) == ["e", "t", "u"]
    wh.replace("t", spark.createDataFrame([(2, "b"), (1, None), (2, "b")], "k long, v string").repartition(3))
    assert copies.copy_from(wh) == []
    wh.replace("t", spark.createDataFrame([(1, None), (1, None), (2, "b")], "k long, v string"))
    assert copies.copy_from(wh) == ["t"]
    # Damage made up for this test: one file of a copy is cut short.
    damaged = next(p for p in pathlib.Path(copies.locations()["u"]).glob("part-*") if p.stat().st_size)
    damaged.write_bytes(damaged.read_bytes()[:100])
    (damaged.parent / f".{damaged.name}.crc").unlink()
    assert copies.copy_from(wh) == ["u"]
    assert {r.table_name: r.rows for r in copies.row_counts().collect()} == {"e": 0, "t": 3, "u": 100}


def test_json_array_objects_in_arrival_order_with_bad_object_reported(spark, scratch):
    from starhouse.sources.json_objects import json_array_report, read_json_arrays

    os.makedirs(f"{scratch}/working/2024-04-01")
    with open(f"{scratch}/working/2024-04-01/sales_a.json", "w") as f:
        json.dump([{"salesHistoryKey": 1, "saleAmt": 5.5}, {"salesHistoryKey": 2, "saleDate": None}], f)
    with open(f"{scratch}/working/2024-04-01/sales_b.json", "w") as f:
        json.dump([{"salesHistoryKey": 3}], f)
    # A broken object, made up for the test.
    with open(f"{scratch}/working/2024-04-01/sales_c.json", "w") as f:
        f.write('[{"salesHistoryKey": 4')
    recs = read_json_arrays(spark, f"{scratch}/working/2024-04-01", SALES_FIELDS).orderBy("path", "pos").collect()
    assert [(r.salesHistoryKey, r.pos) for r in recs] == [(1, 0), (2, 1), (3, 0)]
    rep = {os.path.basename(r.path): (r.rows, r.ok) for r in json_array_report(spark, f"{scratch}/working/2024-04-01", SALES_FIELDS).collect()}
    assert rep == {"sales_a.json": (2, True), "sales_b.json": (1, True), "sales_c.json": (None, False)}


def test_warehouse_restored_from_pages(spark, data_dir):
    from starhouse.plans import jobs

    folder = f"{data_dir}/sf0.001"
    rows = jobs.restore_warehouse_from_pages(spark, folder).collect()
    parsed = jobs.parse_landing_pages(spark, folder)
    sales = S.sales_after(parsed).select("salesHistoryKey").distinct().count()
    assert len({r.salesHistoryKey for r in rows}) == sales
    assert any(r.bedroomcnt is not None for r in rows) and any(r.propertyCityName is not None for r in rows)


def test_zones_are_compressed_in_files_of_bounded_size(spark, scratch, monkeypatch):
    from starhouse.sources import zones

    monkeypatch.setattr(zones, "RECORDS_PER_FILE", 100)
    rows = spark.range(1000).selectExpr("id", "repeat('word ', 20) AS text", "CAST(NULL AS INT) AS nothing").coalesce(1)
    zones.write_zone(rows, f"{scratch}/zone")
    files = [os.path.join(scratch, "zone", f) for f in os.listdir(f"{scratch}/zone") if f.startswith("part-")]
    assert len(files) == 10 and sum(map(os.path.getsize, files)) < 20_000
    assert sorted(map(tuple, zones.read_zone(spark, f"{scratch}/zone", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
