"""Dated landing and working zones of JSON records.

A run writes each feed as JSON Lines to ``<root>/landing/<yyyy-MM-dd>/<feed>``
and the same rows to ``<root>/working/<yyyy-MM-dd>/<feed>``.  NULL fields are
written (``ignoreNullFields=false``) so that all-NULL columns survive, and the
feed's ``arrival_seq`` is stored with each record.  Files are compressed with gzip
and hold a bounded number of records, so a feed is read by many tasks.  A same-day rerun overwrites that
day's folders; other days are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANDING = "landing"
WORKING = "working"
#: One task reads a compressed file, so files stay small.
RECORDS_PER_FILE = 1_000_000


def zone_path(root: str, zone: str, run_date: dt.date | str, feed: str | None = None) -> str:
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    base = f"{root.rstrip('/')}/{zone}/{day}"
    return base if feed is None else f"{base}/{feed}"


def write_zone(df: DataFrame, path: str) -> None:
    """Write records as compressed JSON Lines, keeping NULL fields, replacing the folder."""
    df.write.mode("overwrite").options(ignoreNullFields="false", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).json(path)


def read_zone(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged records with their declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def stage_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    root: str,
    run_date: dt.date | str,
) -> DataFrame:
    """Stage every feed to the landing zone, then copy the landed records to the working zone.

    The working copy is filled from the landed files, so the source is read
    once.  Returns (zone, feed, rows) with the rows found in each written folder.
    """
    counts = []
    for name, df in feeds.items():
        landing = zone_path(root, LANDING, run_date, name)
        working = zone_path(root, WORKING, run_date, name)
        write_zone(df, landing)
        write_zone(read_zone(spark, landing, df.schema), working)
        for zone, path in ((LANDING, landing), (WORKING, working)):
            counts.append(
                read_zone(spark, path, df.schema).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(zone).alias("zone"), F.lit(name).alias("feed"), "rows"
                )
            )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def working_zone_report(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """One row per object under a run date's working zone: path, feed, rows, ok.

    An object is a feed folder (or a stray file) directly under the date
    folder.  Every line of every file is read once, in parallel, and checked to
    be a JSON object; an object with any unreadable line gets ok = false and
    rows NULL, while the other objects still load.  There is no listing limit.
    """
    base = zone_path(root, WORKING, run_date)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(base)
        .select("value", F.col("_metadata.file_path").alias("__file"))
    )
    rel = F.regexp_extract(F.col("__file"), r"^(.*?/" + WORKING + r"/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+)", 1)
    good = F.from_json("value", "map<string,string>").isNotNull() & F.trim("value").startswith("{")
    per = lines.groupBy(rel.alias("path")).agg(
        F.count(F.lit(1)).alias("__lines"), F.count_if(~F.coalesce(good, F.lit(False))).alias("__bad")
    )
    # Text files without a line give no row above; the listing has every file.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base).select(F.col("path").alias("__file"))
    per = files.select(rel.alias("path")).distinct().join(per, "path", "left")
    per = per.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("__lines", "__bad")})
    ok = F.col("__bad") == 0
    return per.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("feed"),
        F.when(ok, F.col("__lines")).cast("bigint").alias("rows"),
        ok.alias("ok"),
    )


def load_working_zone(
    spark: SparkSession, root: str, run_date: dt.date | str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """The typed records of each known feed staged for ``run_date``."""
    return {name: read_zone(spark, zone_path(root, WORKING, run_date, name), s) for name, s in schemas.items()}
