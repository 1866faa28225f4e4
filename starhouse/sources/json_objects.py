"""Objects that each hold one JSON array of records, read in arrival order.

This is the layout of landed feed objects written as a single array per file.
Each file is read whole as one text value (an array cannot be split), and
``posexplode(from_json(...))`` turns it into records with their place in the
array; files are read in parallel, one task per file.  Records are keyed by
(path, position), which is their arrival order across files.  A file that is
not a JSON array of objects yields no records and is reported, while the
others load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _objects(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("__body"))
    )


def _readable(body, schema: StructType):
    t = F.trim(body, F.lit(" \t\r\n"))
    parsed = F.from_json(body, ArrayType(schema))
    return F.coalesce(t.startswith("[") & t.endswith("]") & parsed.isNotNull(), F.lit(False))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of every JSON-array object under ``path``, with ``path`` and 0-based ``pos``."""
    objs = _objects(spark, path).where(_readable(F.col("__body"), schema))
    exploded = objs.select("path", F.posexplode(F.from_json("__body", ArrayType(schema))).alias("pos", "__r"))
    return exploded.select(*[F.col(f"__r.{f.name}").alias(f.name) for f in schema.fields], "path", "pos")


def json_array_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per object under ``path``: records parsed (NULL when unreadable) and ok."""
    objs = _objects(spark, path)
    ok = _readable(F.col("__body"), schema)
    return objs.select(
        "path",
        F.when(ok, F.size(F.from_json("__body", ArrayType(schema)))).cast("bigint").alias("rows"),
        ok.alias("ok"),
    )
