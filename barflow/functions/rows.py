"""Row selection that the optimizer cannot move below the columns it depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true; the flag column is dropped.

    A Filter on a computed column is pushed below the projection that computes it, with the
    expression copied into the filter, so costly expressions (a JSON parse, regular
    expressions) would run twice per row. Emitting each kept row once through a generator
    keeps the computation where it is.
    """
    once = F.when(F.col(flag), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(once).alias("_once")).drop("_once", flag)
