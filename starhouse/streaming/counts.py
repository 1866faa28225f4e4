"""Streaming counts of new sale keys and revisions per landing date.

Each micro-batch of feed rows is reduced to the first arrival of each key in
the batch; keys already seen in earlier batches (a stored table of first
arrivals, one folder per batch) are revisions, the others are new on the
landing date of their first arrival.  Per-batch partial counts are written to
folders named after the batch id and replaced on replay, so restarts neither
lose nor double counts; the result sums the partials per landing date.
Everything is JVM-side DataFrame work: no Python state function.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starhouse.operators.dedup import distinct_by, first_per_key


def _seen_before(spark: SparkSession, seen_path: str, batch_id: int) -> DataFrame | None:
    """Keys and arrival positions of earlier batches; None before any batch has written some."""
    try:
        seen = spark.read.parquet(seen_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return seen.where(F.col("batch") < batch_id).drop("batch")


def new_key_counts_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    key: str = "salesHistoryKey",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream over feed files at ``source``; partial counts go under ``output``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source)
    seen_path = f"{output}/seen"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = distinct_by(batch)
        before = _seen_before(spark, seen_path, batch_id)
        if before is not None:  # a copy of a row counted in an earlier batch is no new version
            versions = versions.join(before, [key, "arrival_seq"], "left_anti")
        firsts = first_per_key(versions, [key])
        new = firsts if before is None else firsts.join(before.select(key), key, "left_anti")
        versions.select(key, "arrival_seq").write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        marked = versions.join(new.select(key, F.col("arrival_seq").alias("__first")), key, "left")
        is_new = F.col("arrival_seq") == F.col("__first")
        partial = marked.groupBy("zone_date").agg(
            F.count_if(is_new).alias("new_keys"),
            F.count_if(~F.coalesce(is_new, F.lit(False))).alias("revisions"),
            F.sum(F.when(is_new, F.col("saleAmt"))).alias("new_amt"),
        )
        partial.write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")

    return (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """New keys, revisions and new amount per landing date, summed over all batches."""
    parts = spark.read.parquet(f"{output}/counts")
    return parts.groupBy("zone_date").agg(
        F.sum("new_keys").cast("bigint").alias("new_keys"),
        F.sum("revisions").cast("bigint").alias("revisions"),
        F.sum("new_amt").cast("decimal(38,2)").alias("new_amt"),
    )
