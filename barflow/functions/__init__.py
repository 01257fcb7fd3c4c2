"""Column expressions shared by the operators. All are built-in Spark SQL functions, so they run
inside whole-stage code generation with no Python on the executors."""

from barflow.functions.parse import (
    decimal_text_to_double,
    is_finite_decimal_text,
    parse_feed_date,
    parse_feed_minute,
)
from barflow.functions.conform import fill_measure, to_stored_decimal
from barflow.functions.text import redact_tokens, valid_symbol

__all__ = [
    "decimal_text_to_double",
    "is_finite_decimal_text",
    "parse_feed_date",
    "parse_feed_minute",
    "fill_measure",
    "to_stored_decimal",
    "redact_tokens",
    "valid_symbol",
]
