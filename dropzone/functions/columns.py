"""Scalar column helpers.

All of them compile to Spark built-in expressions, so they stay inside
whole-stage code generation. Time helpers work on epoch microseconds and do
not depend on the session time zone: a "day" is always a UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_code(col: str | Column) -> Column:
    """Lookup key of a raw code: blanks trimmed, upper case."""
    return F.upper(F.trim(_c(col)))


def finite(col: str | Column) -> Column:
    """True when the value is non-null and not NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def epoch_seconds(col: str | Column) -> Column:
    """Fractional seconds since the epoch of a timestamp."""
    return F.unix_micros(_c(col)) / F.lit(1_000_000.0)


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(_US_PER_DAY)).cast("int"))


def utc_monday(col: str | Column) -> Column:
    """Monday (UTC) of the week holding a timestamp. 1970-01-01 was a Thursday."""
    day = F.floor(F.unix_micros(_c(col)) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def utc_slot(col: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long slot, aligned to UTC midnight, holding a timestamp."""
    us = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / us) * us)


def valid_json_object(col: str | Column) -> Column:
    """True when the whole text parses as one JSON object.

    The parser stops behind the first value, so the text becomes the first of
    two array elements. The second, a hash of the text, is found at its place
    only if nothing follows the object.
    """
    text = _c(col)
    mark = F.xxhash64(text).cast("string")
    closed = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark
    return F.coalesce(text.rlike(r"^\s*\{") & closed, F.lit(False))


def json_text(col: str | Column, path: str) -> Column:
    """Text at a JSON path, null when the document is invalid or the path is missing."""
    return F.get_json_object(_c(col), path)


def json_double(col: str | Column, path: str) -> Column:
    """Number at a JSON path, null when invalid, missing or not numeric."""
    return F.get_json_object(_c(col), path).try_cast("double")


def json_int(col: str | Column, path: str) -> Column:
    """Integer at a JSON path (fractions truncated), null when not numeric."""
    return json_double(col, path).try_cast("long").try_cast("int")


def distance_m(x1: str | Column, y1: str | Column, x2: str | Column, y2: str | Column) -> Column:
    """Planar distance in metres between two points given in centimetres."""
    return F.sqrt((_c(x1) - _c(x2)) ** 2 + (_c(y1) - _c(y2)) ** 2) / F.lit(100.0)
