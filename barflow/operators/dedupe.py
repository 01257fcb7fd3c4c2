"""Reduction of many deliveries of a bar to its latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.schema import BAR_COLUMNS, KEY


def latest_per_key(
    bars: DataFrame,
    order_by: Sequence[str] = ("delivery", "seq"),
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Written as a ``max_by`` aggregate rather than a ranking window so Spark combines rows on the
    map side before the shuffle: redeliveries of a bar collapse early, and a heavily polled
    symbol spreads over its many (date, minute) keys instead of one task.
    """
    values = [c for c in bars.columns if c not in keys]
    reduced = bars.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order_by)).alias("_latest")
    )
    return reduced.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])


def latest_delivery_bars(cleaned: DataFrame) -> DataFrame:
    """Cleaned bars with delivery and seq, reduced per key; 12 bar columns and delivery."""
    return latest_per_key(cleaned).select(*BAR_COLUMNS, "delivery")
