"""Forecasts that use only what earlier trading days showed, and tests of how good they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.analytics import SYMBOL_DAY


def volatility_forecast(returns: DataFrame) -> DataFrame:
    """Each symbol's volatility of a day, as forecast from the minute returns of earlier days.

    ``realized`` is the root of the day's summed squared returns and ``previous`` that of the
    symbol's day before. The forecast lies between the mean of all the symbol's earlier days and
    the previous one. How far it follows the previous day is learned by least squares from the
    forecasts that were due on earlier dates, of all symbols; before there are any it is the
    mean. Symbols have no row for their first day. A window holds one symbol's days, or one row
    for each date.
    """
    realized = returns.groupBy(*SYMBOL_DAY).agg(F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized"))
    days = Window.partitionBy("Ticker").orderBy("date")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    known = realized.select(
        *SYMBOL_DAY, "realized", F.lag("realized").over(days).alias("previous"), F.avg("realized").over(earlier).alias("mean")
    ).where("previous IS NOT NULL")

    step, came = F.col("previous") - F.col("mean"), F.col("realized") - F.col("mean")
    per_date = known.groupBy("date").agg(F.sum(step * came).alias("xy"), F.sum(step * step).alias("xx"))
    dates_before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    xy, xx = (F.sum(c).over(dates_before) for c in ("xy", "xx"))
    follow = per_date.select("date", F.when(xx > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), xy / xx))).otherwise(0.0).alias("follow"))
    return known.join(follow, "date").select(
        *SYMBOL_DAY, (F.col("mean") + F.col("follow") * step).alias("forecast"), "previous", "realized"
    )


def volume_schedule_backtest(bars: DataFrame) -> DataFrame:
    """How close an order spread by the symbol's past volume curve comes to the day's average price.

    ``bars`` holds each key once. A minute's share of the order follows the volume that it had on
    all earlier dates; minutes without a trade that day leave theirs to the others.
    ``schedule_price`` is the mean price at those shares, ``vwap`` the day's volume-weighted
    average, and ``minutes`` the number of traded minutes with a share. Without any, as on a
    symbol's first day, the schedule has no price. A window holds one minute of one symbol.
    """
    same_minute = Window.partitionBy("Ticker", "minute").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    traded = bars.where("average > 0 AND volume > 0").select(
        *SYMBOL_DAY,
        F.col("average").cast("double").alias("price"),
        F.col("volume").cast("double").alias("volume"),
        F.sum("volume").over(same_minute).cast("double").alias("weight"),
    )
    days = traded.groupBy(*SYMBOL_DAY).agg(
        F.count("weight").alias("minutes"),
        (F.sum(F.col("price") * F.col("weight")) / F.sum("weight")).alias("schedule_price"),
        (F.sum(F.col("price") * F.col("volume")) / F.sum("volume")).alias("vwap"),
    )
    return days.withColumn("price_ratio", F.col("schedule_price") / F.col("vwap"))
