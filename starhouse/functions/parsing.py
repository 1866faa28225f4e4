"""Parsing of feed text into typed values, all as JVM-side expressions.

Feeds send parcel codes, calendar keys and sale timestamps as text.  These
helpers turn them into integers and dates without Python UDFs, and without
depending on the ANSI setting or the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in base 10: digits only, after trimming spaces.
_INT_TEXT = r"^[0-9]+$"
# A calendar date at the start of a text: yyyy-MM-dd.
_DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the trimmed text is a base-10 integer that fits in a BIGINT."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def int_from_text(c: Column | str) -> Column:
    """Trimmed text read as a base-10 BIGINT ('00001017' -> 1017); NULL if not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def int_from_text_strict(c: Column | str, what: str = "value") -> Column:
    """As :func:`int_from_text`, but a NULL or non-integer text fails the job."""
    src = _col(c)
    parsed = int_from_text(src)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(src, F.lit("NULL"))))
    )


def int_without_commas_strict(c: Column | str, what: str = "key") -> Column:
    """Text with thousands commas ('19,750,101') read as a BIGINT; anything else fails."""
    return int_from_text_strict(F.replace(_col(c), F.lit(","), F.lit("")), what)


def day_from_text(c: Column | str) -> Column:
    """The calendar day written at the start of a timestamp text.

    Offset and time of day are ignored, so '2020-03-05T23:30:00-05:00' gives
    2020-03-05 whatever the session time zone.  Text that does not start with a
    valid yyyy-MM-dd gives NULL.
    """
    src = _col(c)
    return F.when(src.rlike(_DAY_PREFIX), F.substring(src, 1, 10).try_cast("date"))


def run_date_lit(run_date: dt.date | str | None) -> Column:
    """The job's run date as a DATE literal; today when not given."""
    if run_date is None:
        run_date = dt.date.today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date)
