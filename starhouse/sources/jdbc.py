"""Warehouse tables in a relational database, through Spark's JDBC source.

The same three operations as the Parquet warehouse: replace a table with a
frame, empty tables while keeping their definitions, and read a table whole,
split into parallel range reads on a numeric column.  Connection details
(URL, user, password, driver) come from the caller; nothing is built in.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000) -> None:
    """Replace a table's rows and schema with ``df`` (drop, create, bulk insert in parallel)."""
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties))
    )


def truncate_tables(spark: SparkSession, url: str, tables: Iterable[str], properties: Mapping[str, str]) -> None:
    """Empty tables, keeping their definitions: an overwrite of no rows with ``truncate=true``."""
    for table in tables:
        current = spark.read.jdbc(url, table, properties=dict(properties))
        (
            current.limit(0)
            .write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(url, table, properties=dict(properties))
        )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a whole table; with ``column`` and bounds, as ``partitions`` parallel range reads."""
    if column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties),
    )
