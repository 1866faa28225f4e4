"""Table profiles: structure, summary statistics, missing values and duplicates.

Each profile is one aggregate pass over the table (plus one grouped pass for
distinct counts), unpivoted into one row per column.  Only the schema - never
rows - is read on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starhouse.operators.quantiles import exact_quantiles


def _q(name: str) -> str:
    return f"`{name}`"


def _columns_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column name, 1-based position and lower-case SQL type of each column (from the schema)."""
    rows = [(f.name, i + 1, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("position", IntegerType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, non_null, rows (one pass over the table)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(_q(c))).alias(f"__nn{i}") for i, c in enumerate(df.columns)],
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__nn{i}").alias("non_null"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("r"),
        F.col("__rows").alias("rows"),
    ).select("r.column_name", "r.non_null", "rows")


def structure_profile(df: DataFrame) -> DataFrame:
    """Per column: name, position, SQL type, non-NULL count and the table's row count."""
    meta = _columns_frame(df.sparkSession, df)
    counts = non_null_counts(df)
    return meta.join(counts, "column_name").select(
        "column_name", "position", "data_type", "non_null", "rows"
    )


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value DOUBLE)."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.*")


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column."""
    long_ = long_values(df, columns)
    basic = long_.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # Equal values are counted before they are shuffled.
    values = long_.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    quart = exact_quantiles(values, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "rows")
    return basic.join(quart.drop("n"), "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def missing_and_duplicate_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per (table, column): NULL count, rows, rows repeating a key, rows repeating a whole row."""
    out = None
    for name, (df, key) in tables.items():
        per_col = df.agg(
            *[F.count_if(F.col(_q(c)).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        ).select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("r")
        ).select(F.lit(name).alias("table_name"), "r.*")
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        keys = df.groupBy(key).agg(F.lit(1).alias("__k")).agg(F.count(F.lit(1)).alias("__keys"))
        whole = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
        tbl = (
            rows.withColumn("table_name", F.lit(name))
            .join(keys.withColumn("table_name", F.lit(name)), "table_name")
            .join(whole.withColumn("table_name", F.lit(name)), "table_name")
            .select(
                "table_name",
                "rows",
                (F.col("rows") - F.col("__keys")).alias("dup_key_rows"),
                (F.col("rows") - F.col("__distinct")).alias("dup_rows"),
            )
        )
        part = per_col.join(tbl, "table_name")
        out = part if out is None else out.unionByName(part)
    return out


def exact_duplicate_rows(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows stored more than once, identical in every column: table, row id, copies."""
    out = None
    for name, (df, row_id) in tables.items():
        cols = [F.col(_q(c)) for c in df.columns]
        part = (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), F.col(_q(row_id)).cast("string").alias("row_id"), "copies")
        )
        out = part if out is None else out.unionByName(part)
    return out


def all_null_column_report(df: DataFrame, protected: Sequence[str] = ()) -> DataFrame:
    """Per column: kept = it has a non-NULL value, or it is protected."""
    counts = non_null_counts(df)
    return counts.select(
        "column_name",
        ((F.col("non_null") > 0) | F.col("column_name").isin(list(protected) or [""])).alias("kept"),
    )


def drop_all_null_columns(df: DataFrame, protected: Sequence[str] = ()) -> DataFrame:
    """Drop every column that is NULL in all rows, except protected ones.

    The output schema depends on the data, so this runs one aggregate pass
    (one row of counts comes back to the driver) before the plan continues.
    """
    kept = {r["column_name"] for r in all_null_column_report(df, protected).where("kept").collect()}
    return df.select(*[F.col(_q(c)) for c in df.columns if c in kept])
