"""Point-in-time bars: every version of a bar and the deliveries between which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.schema import BAR_COLUMNS, KEY, VALUE_COLUMNS


def bar_versions(delivered: DataFrame) -> DataFrame:
    """One row per version of each bar, from ``delivered`` bars with delivery, seq and requested_at.

    A bar starts a new version when any non-key column differs from the delivery before it, so a
    return to older values is a new version. ``version`` counts from 1 per key, ``valid_from`` is
    the delivery that started it and ``valid_to`` the one that started the next, null for the
    current one. If a delivery holds a key several times, its last position counts; copies of a
    delivery change nothing. All steps share one shuffle and one sort by key and delivery.
    """
    in_order = Window.partitionBy(*KEY).orderBy("delivery", "seq")
    last_of_delivery = ~F.col("delivery").eqNullSafe(F.lead("delivery").over(in_order))
    bars = delivered.withColumn("_last", last_of_delivery).where("_last").withColumn("_values", F.struct(*VALUE_COLUMNS))
    changed = (F.row_number().over(in_order) == 1) | ~F.col("_values").eqNullSafe(F.lag("_values").over(in_order))
    return bars.withColumn("_changed", changed).where("_changed").select(
        *BAR_COLUMNS,
        F.row_number().over(in_order).alias("version"),
        F.col("delivery").alias("valid_from"),
        "requested_at",
        F.lead("delivery").over(in_order).alias("valid_to"),
    )
