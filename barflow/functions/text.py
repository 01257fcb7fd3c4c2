"""Text expressions: symbol checks and secret redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fetchable symbol: one upper-case letter, then up to nine upper-case letters, digits or dots.
VALID_SYMBOL = r"^[A-Z][A-Z0-9.]{0,9}\z"

# Query-string access token: the value after 'token=' up to the next '&' or the end.
TOKEN_VALUE = r"token=[^&]*"


def valid_symbol(symbol: Column) -> Column:
    return symbol.rlike(VALID_SYMBOL)


def redact_tokens(text: Column) -> Column:
    """Replace every access-token value with ``***``; null stays null."""
    return F.regexp_replace(text, TOKEN_VALUE, "token=***")
