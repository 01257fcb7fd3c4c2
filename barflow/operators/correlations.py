"""How strongly the returns of each two symbols move together.

The symbols are dealt into blocks. One task takes two blocks and one day, lays their returns out
as a matrix of symbols by minutes, and gives the moments of every pair between them; the moments
of all days are then added up. A return is thus sent once for each block, not once for each other
symbol, and no task sees more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.shipping import ship_by_value

ship_by_value(__name__)

#: Symbols in a block, on average.
BLOCK_SYMBOLS = 200

SUMS = ("shared", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
MOMENTS = "ticker_a string, ticker_b string, shared bigint, " + ", ".join(
    f"{c} double" for c in (*SUMS[1:], "low_a", "high_a", "low_b", "high_b")
)


def _pair_moments(returns: pa.Table) -> pa.Table:
    """Moments over the shared returns of every pair between two blocks (column ``block``; all
    pairs within it if there is just one)."""
    tickers, row = np.unique(returns.column("Ticker").to_numpy(), return_inverse=True)
    spans, column = np.unique(returns.column("span").to_numpy(), return_inverse=True)
    value, known = np.zeros((2, len(tickers), len(spans)))
    value[row, column] = returns.column("log_return").to_numpy()
    known[row, column] = 1
    block = np.zeros(len(tickers), np.int64)
    block[row] = returns.column("block").to_numpy()
    across = returns.column("first")[0] != returns.column("second")[0]
    found = []
    for a in range(len(tickers)):
        later = a + 1 + np.flatnonzero(block[a + 1 :] != block[a] if across else np.ones(len(tickers) - a - 1, bool))
        at = np.flatnonzero(known[a])
        x, y, both = value[a, at], value[np.ix_(later, at)], known[np.ix_(later, at)]
        shared = both.sum(axis=1)
        sums = [shared, both @ x, y.sum(axis=1), both @ (x * x), (y * y).sum(axis=1), y @ x]
        ends = [f(np.where(both > 0, v, e), axis=1, initial=e) for v in (x, y) for f, e in ((np.min, np.inf), (np.max, -np.inf))]
        met = shared > 0
        found.append((np.full(met.sum(), a), later[met], *(c[met] for c in (*sums, *ends))))
    a, b, shared, *rest = map(np.concatenate, zip(*found))
    names = MOMENTS.replace(",", "").split()[::2]
    return pa.table([pa.array(tickers[a], pa.string()), pa.array(tickers[b], pa.string()), pa.array(shared.astype(np.int64)), *map(pa.array, rest)], names)


def return_correlations(returns: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """(ticker_a, ticker_b, shared, correlation) for every two symbols with two shared returns.

    Returns are shared if they agree in date, minute and prev_minute. ``correlation`` is Pearson's,
    null if either symbol's shared returns are all the same. ``returns`` is read twice.
    """
    blocks = max(1, -(-returns.select("Ticker").distinct().count() // block_symbols))
    own, other = F.pmod(F.xxhash64("Ticker"), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    dealt = (
        returns.select("Ticker", "date", F.concat_ws(" ", "prev_minute", "minute").alias("span"), "log_return", own.alias("block"))
        .withColumn("other", other)
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .drop("other")
    )
    moments = dealt.groupBy("first", "second", "date").applyInArrow(_pair_moments, MOMENTS)
    ends = [F.min("low_a").alias("low_a"), F.max("high_a").alias("high_a"), F.min("low_b").alias("low_b"), F.max("high_b").alias("high_b")]
    total = moments.groupBy("ticker_a", "ticker_b").agg(*(F.sum(c).alias(c) for c in SUMS), *ends).where("shared > 1")
    spread = lambda x, y: F.col(f"sum_{x}{y}") - F.col(f"sum_{x}") * F.col(f"sum_{y}") / F.col("shared")
    pearson = spread("a", "b") / F.sqrt(spread("a", "a") * spread("b", "b"))
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return total.select("ticker_a", "ticker_b", "shared", F.when(varies, bounded).alias("correlation"))
