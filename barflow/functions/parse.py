"""Strict parsing of feed text: dates, minutes of the day and numbers.

Every function returns null for text it rejects, so callers can tell "absent" (null in, null
out) from "malformed" (non-null in, null out) and decide whether to fail. Patterns end in ``\\z``,
because ``$`` would also accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Non-numeric words the feed may send for a number, read as IEEE specials.
SPECIAL_NUMBER_WORDS = ("NaN", "Infinity", "-Infinity")

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"^[0-9]{8}\z"
# 24-hour H:mm or HH:mm, hour 0 to 23 and minute 0 to 59.
CLOCK_MINUTE = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def parse_feed_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyyMMdd`` naming a real calendar day, as a date; otherwise null.

    The compact form is rewritten to the ISO form; the cast rejects impossible days.
    """
    iso = (
        F.when(text.rlike(ISO_DATE), text)
        .when(
            text.rlike(COMPACT_DATE),
            F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2)),
        )
    )
    return iso.try_cast("date")


def parse_feed_minute(text: Column) -> Column:
    """24-hour ``H:mm`` or ``HH:mm`` as ``HH:mm:ss`` text with zero seconds; otherwise null."""
    hour = F.lpad(F.substring_index(text, ":", 1), 2, "0")
    return F.when(
        text.rlike(CLOCK_MINUTE),
        F.concat(hour, F.lit(":"), F.substring_index(text, ":", -1), F.lit(":00")),
    )


def decimal_text_to_double(text: Column) -> Column:
    """Decimal text, ``NaN`` or an infinity word as a double; any other text gives null.

    Values stay in double precision; nothing is narrowed to single precision.
    """
    return F.when(
        text.rlike(DECIMAL_TEXT) | text.isin(*SPECIAL_NUMBER_WORDS), text.try_cast("double")
    )


def is_finite_decimal_text(text: Column) -> Column:
    """True when the text reads as a finite decimal number (the exponent may still overflow)."""
    value = decimal_text_to_double(text)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
