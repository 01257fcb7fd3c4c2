"""Conversions to the stored column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_measure(value: Column) -> Column:
    """Null and NaN become 0; every other double is kept."""
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def to_stored_decimal(value: Column, dtype: T.DecimalType) -> Column:
    """Round a double half up (ties away from zero) to ``dtype``.

    Spark rounds the shortest decimal text of the double, so 10.1235 becomes 10.124. Infinity
    and values that exceed the precision give null rather than an error, whatever the session's
    ANSI setting; callers treat a null from a non-null input as out of range.
    """
    return value.try_cast(dtype)
