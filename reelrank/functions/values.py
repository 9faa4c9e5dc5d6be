"""Column expressions that validate and type raw rating values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647
# Doubles from here on round to infinity as floats.
FLOAT_LIMIT = 3.4028235677973366e38

# A plain decimal as written in the rating file: digits, optionally a point
# and more digits. No sign, comma, exponent or NaN.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

# Any decimal number: with a sign, a leading or trailing point, or an exponent,
# but no type suffix, hexadecimal digits, NaN or infinity.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_int32(c: str | Column) -> Column:
    """True when the id is non-null and fits a positive 32-bit int (1..2^31-1)."""
    c = _col(c)
    return c.isNotNull() & (c >= 1) & (c <= INT32_MAX)


def decimal_number(c: str | Column) -> Column:
    """The text, blanks trimmed, read as a double; NULL unless it is a decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def fits_float(c: str | Column) -> Column:
    """True for a number that is finite as a float; NULL stays NULL, so a filter on
    this alone drops it. Names its argument once: Spark evaluates it as often as it
    stands in the plan."""
    return F.abs(_col(c)) < FLOAT_LIMIT


def rating_number(c: str | Column) -> Column:
    """``decimal_number``, but NULL where a float can't hold it."""
    value = decimal_number(c)
    return F.when(fits_float(value), value)


def is_plain_decimal(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal such as 4, 3.5 or 4.0."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL), F.lit(False))


def is_half_star(c: str | Column) -> Column:
    """True for one of 0.5, 1.0, 1.5, ..., 5.0."""
    c = _col(c)
    return (c >= 0.5) & (c <= 5.0) & (F.floor(c * 2) == c * 2)


def hash_bucket(seed: int, *cols: str | Column, buckets: int = 10000) -> Column:
    """Reproducible bucket in [0, buckets) of a row, by md5 of ``seed:c1:c2``.

    Unlike ``randomSplit`` or ``sample``, the bucket depends only on the row's
    values, never on partitioning, so splits, samples and folds are stable
    across cluster sizes and reruns. All rows of one key share a bucket.
    """
    parts = [F.lit(str(seed))] + [_col(c).cast("string") for c in cols]
    hex8 = F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") % buckets


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds (UTC) to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))
