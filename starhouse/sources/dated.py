"""Tables that grow by landing date and are never rewritten.

Each table keeps its rows in one partition per landing date (``landed``).  A load
writes the partitions of its dates and then records how far the tables go, so a
load that stops midway is never read, and its rerun replaces what it left.  The
tables are found again from their folder alone, in any later session.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


class DatedTables:
    """Tables under one folder that are loaded together, landing date by landing date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loaded_until(self) -> dt.date | None:
        """The last landing date of the complete loads; None before the first."""
        try:
            loads = self.spark.read.schema("until date").parquet(f"{self.root}/loads")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return loads.agg(F.max("until")).first()[0]

    def not_loaded(self, feed: DataFrame) -> DataFrame:
        """The rows of ``feed`` that landed after the last complete load."""
        done = self.loaded_until()
        return feed if done is None else feed.where(F.col("zone_date") > F.lit(done))

    def add(self, until: dt.date, tables: Mapping[str, DataFrame]) -> None:
        """Store rows by their ``landed`` column, then record that all tables go up to ``until``."""
        for name, rows in tables.items():
            # Small dates share a task and a large one is split over several.
            rows.hint("rebalance", "landed").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("landed").parquet(f"{self.root}/{name}")
        self.spark.range(0, 1, 1, 1).select(F.lit(until).alias("until")).write.mode("append").parquet(f"{self.root}/loads")

    def read(self, name: str, schema: StructType, until: dt.date | None = None) -> DataFrame:
        """The table as it was after landing date ``until`` (by default, the last one), with ``landed``."""
        schema = StructType([*schema.fields, StructField("landed", DateType())])
        done = self.loaded_until()
        if done is None:
            return self.spark.createDataFrame([], schema)
        last = done if until is None else min(done, until)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(F.col("landed") <= F.lit(last))
