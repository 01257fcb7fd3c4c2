"""Market analytics over stored or delivered minute bars.

All windows are partitioned by (Ticker, date), so a window group is one symbol-day: at most
1,440 minutes however many symbols or days the table holds, and a heavily traded symbol's rows
spread over its many days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.schema import SESSION_FIRST_MINUTE, SESSION_LAST_MINUTE

SYMBOL_DAY = ("Ticker", "date")

# Symbol used as the market index for excess returns.
INDEX_SYMBOL = "KVQ"


def minute_of_day(minute: Column) -> Column:
    """Minutes since midnight of an ``HH:mm:ss`` text."""
    return F.substring(minute, 1, 2).cast("int") * 60 + F.substring(minute, 4, 2).cast("int")


def minute_text(index: Column) -> Column:
    """``HH:mm:00`` text of a minute-of-day number."""
    return F.format_string("%02d:%02d:00", F.floor(index / 60).cast("int"), (index % 60).cast("int"))


def minute_grid(first: str, last: str) -> Column:
    """Array of ``HH:mm:ss`` texts of every minute from ``first`` to ``last`` inclusive."""
    start = minute_of_day(F.lit(first))
    stop = minute_of_day(F.lit(last))
    return F.transform(F.sequence(start, stop), minute_text)


def session_grid() -> Column:
    return minute_grid(SESSION_FIRST_MINUTE, SESSION_LAST_MINUTE)


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """One daily bar per (Ticker, date).

    Open and close come from priced rows (all five prices present and above 0): open of the
    earliest minute and close of the latest, the smaller value on ties; high and low are the
    extremes over priced rows; the amounts are summed over all rows.
    """
    priced = F.col("high").isNotNull()
    for c in ("high", "low", "open_price", "close_price", "average"):
        priced = priced & F.col(c).isNotNull() & (F.col(c) > 0)
    return bars.groupBy(*SYMBOL_DAY).agg(
        F.min_by("open_price", F.when(priced, F.struct("minute", "open_price"))).alias("open"),
        F.max(F.when(priced, F.col("high"))).alias("high"),
        F.min(F.when(priced, F.col("low"))).alias("low"),
        F.max_by("close_price", F.when(priced, F.struct(F.col("minute"), -F.col("close_price")))).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("notional").alias("notional"),
        F.sum("numberOfTrades").alias("trades"),
    )


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average price per (Ticker, date), from notional and from the average."""
    traded = bars.where(
        (F.col("volume") > 0) & F.col("notional").isNotNull() & F.col("average").isNotNull()
    )
    sums = traded.groupBy(*SYMBOL_DAY).agg(
        F.sum("notional").alias("n"),
        F.sum("volume").alias("v"),
        F.sum(F.col("average") * F.col("volume")).alias("av"),
    )
    return sums.select(
        *SYMBOL_DAY,
        (F.col("n").cast("double") / F.col("v").cast("double")).alias("vwap_notional"),
        (F.col("av").cast("double") / F.col("v").cast("double")).alias("vwap_average"),
    )


def most_active_symbols(bars: DataFrame, top: int = 10) -> DataFrame:
    """Per date, the ``top`` Tickers by summed notional (ties by smaller Ticker)."""
    totals = (
        bars.where(F.col("notional").isNotNull())
        .groupBy("date", "Ticker")
        .agg(F.sum("notional").alias("notional"))
    )
    ranked = totals.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("date").orderBy(F.desc("notional"), F.asc("Ticker"))),
    )
    return ranked.where(F.col("rank") <= top).select("date", "rank", "Ticker", "notional")


def top_volume_minutes(bars: DataFrame, top: int = 3) -> DataFrame:
    """Per (Ticker, date), the ``top`` minutes by volume (ties by earlier minute)."""
    w = Window.partitionBy(*SYMBOL_DAY).orderBy(F.desc("volume"), F.asc("minute"))
    ranked = bars.where(F.col("volume").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(*SYMBOL_DAY, "rank", "minute", "volume")


def minute_returns(bars: DataFrame) -> DataFrame:
    """Log return from each priced minute (close above 0) to the next, within a symbol-day."""
    priced = bars.where(F.col("close_price") > 0)
    w = Window.partitionBy(*SYMBOL_DAY).orderBy("minute")
    with_prev = priced.select(
        *SYMBOL_DAY,
        "minute",
        "close_price",
        F.lag("minute").over(w).alias("prev_minute"),
        F.lag("close_price").over(w).alias("prev_close"),
    )
    return with_prev.where(F.col("prev_minute").isNotNull()).select(
        *SYMBOL_DAY,
        "minute",
        "prev_minute",
        F.ln(F.col("close_price").cast("double") / F.col("prev_close").cast("double")).alias("log_return"),
    )


def rolling_volatility(returns: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Sample standard deviation and count of the returns in the last ``window_minutes``."""
    w = (
        Window.partitionBy(*SYMBOL_DAY)
        .orderBy(minute_of_day(F.col("minute")))
        .rangeBetween(-(window_minutes - 1), 0)
    )
    return returns.select(
        *SYMBOL_DAY,
        "minute",
        F.count("log_return").over(w).cast("int").alias("returns"),
        F.stddev_samp("log_return").over(w).alias("volatility"),
    )


def forward_fill_session_bars(bars: DataFrame) -> DataFrame:
    """A full 09:30-15:59 grid per symbol-day; minutes without a bar carry the last close."""
    days = bars.select(*SYMBOL_DAY).distinct()
    grid = days.select(*SYMBOL_DAY, F.explode(session_grid()).alias("minute"))
    session = bars.where(
        (F.col("minute") >= SESSION_FIRST_MINUTE) & (F.col("minute") <= SESSION_LAST_MINUTE)
    ).select(*SYMBOL_DAY, "minute", "close_price", "volume", F.lit(True).alias("_bar"))
    joined = grid.join(session, on=[*SYMBOL_DAY, "minute"], how="left")
    w = Window.partitionBy(*SYMBOL_DAY).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(F.col("close_price"), ignorenulls=True).over(w)
    has_bar = F.col("_bar").isNotNull()
    return joined.select(
        *SYMBOL_DAY,
        "minute",
        F.when(has_bar, F.col("close_price")).otherwise(carried).alias("close_price"),
        F.when(has_bar, F.col("volume")).otherwise(F.lit(0).cast("decimal(15,1)")).alias("volume"),
        (~has_bar).alias("filled"),
    )


def excess_return_vs_index(returns: DataFrame, index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Each non-index return minus the index's return at the same or latest earlier minute.

    The as-of match is exact and needs no theta join: the index's returns are laid on a full
    grid of the day's 1,440 minutes and carried forward (one window per date over one symbol),
    then every other row joins that grid on (date, minute).
    """
    index = returns.where(F.col("Ticker") == index_symbol)
    days = index.select("date").distinct()
    grid = days.select("date", F.explode(minute_grid("00:00:00", "23:59:00")).alias("minute"))
    marks = index.select(
        "date",
        "minute",
        F.col("minute").alias("_index_minute"),
        F.col("log_return").alias("_index_return"),
    )
    w = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    asof = grid.join(marks, on=["date", "minute"], how="left").select(
        "date",
        "minute",
        F.last("_index_minute", ignorenulls=True).over(w).alias("index_minute"),
        F.last("_index_return", ignorenulls=True).over(w).alias("index_return"),
    )
    others = returns.where(F.col("Ticker") != index_symbol)
    joined = others.join(asof, on=["date", "minute"], how="left")
    return joined.select(
        *SYMBOL_DAY,
        "minute",
        "index_minute",
        "index_return",
        (F.col("log_return") - F.col("index_return")).alias("excess_return"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close log return of each symbol between consecutive stored trading days.

    Daily closes come from ``daily_ohlcv``; days without a priced close are skipped. The window
    is one symbol's days, which grows with the length of the history, not with its rows.
    """
    closes = daily_ohlcv(bars).where(F.col("close") > 0).select("Ticker", "date", "close")
    w = Window.partitionBy("Ticker").orderBy("date")
    with_prev = closes.select(
        "Ticker",
        "date",
        "close",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("close").over(w).alias("prev_close"),
    )
    return with_prev.where(F.col("prev_date").isNotNull()).select(
        "Ticker",
        "date",
        "prev_date",
        "close",
        "prev_close",
        F.ln(F.col("close").cast("double") / F.col("prev_close").cast("double")).alias("log_return"),
    )


def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Per symbol and minute of day: days seen, average volume and share of the symbol's volume.

    The share is the minute's summed volume over the symbol's summed volume, the curve a
    volume-weighted order schedule follows. The window is one symbol's minutes (at most 1,440).
    """
    per_minute = (
        bars.where(F.col("volume").isNotNull())
        .groupBy("Ticker", "minute")
        .agg(F.count_distinct("date").alias("days"), F.sum("volume").alias("total_volume"))
    )
    symbol_total = F.sum("total_volume").over(Window.partitionBy("Ticker"))
    return per_minute.select(
        "Ticker",
        "minute",
        F.col("days").cast("bigint").alias("days"),
        (F.col("total_volume").cast("double") / F.col("days")).alias("avg_volume"),
        (F.col("total_volume").cast("double") / symbol_total.cast("double")).alias("volume_share"),
    )
