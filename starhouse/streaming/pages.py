"""Streaming parse of stored sales pages into a typed sales table.

New page objects are read as a stream; each micro-batch is parsed with the
same JVM-side parser as the batch job.  Good records are appended to the
sales output and failed or unreadable objects to a quarantine output.  An
object stored twice counts once: each batch drops objects already recorded by
earlier batches (a stored table of object keys, one folder per batch).  All
writes go to folders named after the micro-batch id and replace them, so a
batch replayed after a restart rewrites the same folders: no row is lost or
doubled, and no streaming state store is needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starhouse.sources.landing import distinct_objects, page_problems, parse_pages


def _objects_before(spark: SparkSession, seen_path: str, batch_id: int) -> DataFrame | None:
    try:
        seen = spark.read.parquet(seen_path)
    except AnalysisException as e:  # no batch has recorded objects yet
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return seen.where(F.col("batch") < batch_id).select("object_key")


def pages_to_sales_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream from the Parquet page files at ``source`` (returns the running query).

    ``output`` receives ``sales/batch=<id>``, ``quarantine/batch=<id>`` and
    ``objects/batch=<id>`` folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(source)
    seen_path = f"{output}/objects"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        objs = distinct_objects(batch)
        before = _objects_before(spark, seen_path, batch_id)
        fresh = objs if before is None else objs.join(before, "object_key", "left_anti")
        fresh.select("object_key").write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        fresh = spark.read.parquet(f"{seen_path}/batch={batch_id}").join(objs, "object_key")
        parse_pages(fresh).write.mode("overwrite").parquet(f"{output}/sales/batch={batch_id}")
        page_problems(fresh).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")

    return (
        pages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, output: str, part: str = "sales") -> DataFrame:
    """The accumulated output of the stream (all micro-batches)."""
    return spark.read.parquet(f"{output}/{part}").drop("batch")
