"""Data-quality checks.

A check is a query for offending rows; it passes when it finds none.  The
report form fuses the row checks of a table into one aggregate pass plus one
grouped pass per uniqueness check, and returns a small DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def unique_violations(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def failing_rows(df: DataFrame, predicate: Callable[[Column], Column], column: str) -> DataFrame:
    """Whole rows for which ``predicate(column)`` is true (NULL counts as passing)."""
    return df.where(F.coalesce(predicate(F.col(column)), F.lit(False)))


def below_zero(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is below zero; zero and NULL pass."""
    return failing_rows(df, lambda c: c < 0, column)


@dataclass(frozen=True)
class Check:
    """A declared check: ``kind`` is 'unique', 'not_null' or 'non_negative'."""

    column: str
    kind: str


# The checks declared on the sales fact.
FACT_SALES_CHECKS = (
    Check("salesHistoryKey", "unique"),
    Check("salesHistoryKey", "not_null"),
    Check("saleAmt", "non_negative"),
)

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("check_name", StringType(), False),
        StructField("failures", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)

_ROW_CHECKS = {
    "not_null": lambda c: c.isNull(),
    "non_negative": lambda c: c < 0,
}


def check_report(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check: failures (offending values for unique, rows otherwise) and passed.

    The first unique check's grouped pass (one shuffle on its column, with
    partial aggregation) also carries the row checks, so a table with one key
    is read once.  An unknown column or check kind is an error.
    """
    for c in checks:
        if c.column not in df.columns:
            raise ValueError(f"table {table_name!r} has no column {c.column!r}")
        if c.kind not in _ROW_CHECKS and c.kind != "unique":
            raise ValueError(f"unknown check {c.kind!r}")
    row_checks = [c for c in checks if c.kind != "unique"]
    uniques = [c for c in checks if c.kind == "unique"]

    def row_counts(c: Check) -> Column:
        return F.count_if(F.coalesce(_ROW_CHECKS[c.kind](F.col(c.column)), F.lit(False)))

    results: list[tuple[Check, Column]] = []
    parts: list[DataFrame] = []
    if uniques:
        first = uniques[0]
        key = F.col(first.column)
        per = df.groupBy(key.alias("__k")).agg(
            F.count(F.lit(1)).alias("__n"), *[row_counts(c).alias(f"__r{i}") for i, c in enumerate(row_checks)]
        )
        totals = per.agg(
            F.count_if(F.col("__k").isNotNull() & (F.col("__n") > 1)).alias("__u"),
            *[F.sum(f"__r{i}").alias(f"__r{i}") for i in range(len(row_checks))],
        )
        results = [(first, F.col("__u"))] + [(c, F.col(f"__r{i}")) for i, c in enumerate(row_checks)]
        parts.append(_stack(totals, results))
        for c in uniques[1:]:
            n = unique_violations(df, c.column).agg(F.count(F.lit(1)).alias("__u"))
            parts.append(_stack(n, [(c, F.col("__u"))]))
    elif row_checks:
        totals = df.agg(*[row_counts(c).alias(f"__r{i}") for i, c in enumerate(row_checks)])
        parts.append(_stack(totals, [(c, F.col(f"__r{i}")) for i, c in enumerate(row_checks)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def _stack(one_row: DataFrame, results: list[tuple[Check, Column]]) -> DataFrame:
    """Turn one row of per-check counts into one row per check."""
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.column).alias("column_name"),
                        F.lit(c.kind).alias("check_name"),
                        v.cast("bigint").alias("failures"),
                    )
                    for c, v in results
                ]
            )
        ).alias("r")
    ).select("r.*")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to a declared schema; declared columns it lacks come as NULL."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_violations(df: DataFrame, key: str, text_limit: int = 255) -> DataFrame:
    """Primary-key and text-length violations of a table.

    kind 'duplicate_key' (one row per repeated key value), 'null_key' (one row
    per row with NULL key) or 'too_long' (one row per row and text column whose
    value has more than ``text_limit`` characters).
    """
    dup = unique_violations(df, key).select(
        F.lit("duplicate_key").alias("kind"), F.lit(key).alias("column_name"), F.col(key)
    )
    nul = null_rows(df, key).select(
        F.lit("null_key").alias("kind"), F.lit(key).alias("column_name"), F.col(key)
    )
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    parts = [dup, nul]
    if texts:
        long_ = df.select(
            F.col(key),
            F.explode(
                F.array(
                    *[
                        F.when(F.length(F.col(f"`{t}`")) > text_limit, F.lit(t))
                        for t in texts
                    ]
                )
            ).alias("column_name"),
        ).where(F.col("column_name").isNotNull())
        parts.append(long_.select(F.lit("too_long").alias("kind"), "column_name", F.col(key)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
