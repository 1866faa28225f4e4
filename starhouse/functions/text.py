"""Filling of missing text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text that stands for a missing value in the warehouse.
NOT_APPLICABLE = "Not Applicable"


def text_or_not_applicable(c: Column | str) -> Column:
    """A text column with NULL replaced by 'Not Applicable'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(NOT_APPLICABLE))


def fill_missing_text(df: DataFrame, value: str = NOT_APPLICABLE) -> DataFrame:
    """Replace NULL in every STRING column; numbers, dates and '' stay as they are.

    Column order, names and types are unchanged.
    """
    return df.select(
        *[
            F.coalesce(F.col(f"`{f.name}`"), F.lit(value)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
