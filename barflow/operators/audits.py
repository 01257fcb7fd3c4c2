"""Data-quality audits of the stored bar table and of delivered bars.

The store never enforced its key, and an old update rule wrote ``low`` into ``open_price``;
these reports measure what that left behind. Every report is an aggregation with map-side
combining, so a symbol or date holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.analytics import session_grid
from barflow.operators.merge import split_by_dates
from barflow.schema import BAR_COLUMNS, KEY, PRICES, VALUE_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def date_partition_profile(bars: DataFrame) -> DataFrame:
    """Per date: rows, distinct Tickers, the Ticker with most rows (ties: smallest) and its rows."""
    per_symbol = bars.groupBy("date", "Ticker").agg(F.count(F.lit(1)).alias("n"))
    return per_symbol.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("Ticker").cast("bigint").alias("symbols"),
        F.min_by("Ticker", F.struct(-F.col("n"), F.col("Ticker"))).alias("top_symbol"),
        F.max("n").cast("bigint").alias("top_symbol_rows"),
    )


def distinct_keys_per_date(bars: DataFrame) -> DataFrame:
    """Per date: rows, distinct (Ticker, minute) pairs and pairs held by two or more rows."""
    per_key = bars.groupBy("date", "Ticker", "minute").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        _count_if(F.col("n") >= 2).alias("repeated_keys"),
    )


def history_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Keys held by two or more rows: copies and distinct versions over all 12 columns.

    Grouping treats two nulls as equal, for the key and for the versions alike.
    """
    per_version = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(*KEY)
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("copies") >= 2)
    )


def open_price_defect_scan(bars: DataFrame) -> DataFrame:
    """Per (Ticker, date): rows, rows with open_price equal to low, and their share."""
    equal = F.col("open_price").isNotNull() & F.col("low").isNotNull() & (F.col("open_price") == F.col("low"))
    counts = bars.groupBy("Ticker", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _count_if(equal).alias("open_equals_low")
    )
    return counts.withColumn(
        "open_equals_low_share", F.col("open_equals_low").cast("double") / F.col("rows").cast("double")
    )


def _all_present(*cols: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _outside(col: str) -> Column:
    return _all_present(col, "low", "high") & ((F.col(col) < F.col("low")) | (F.col(col) > F.col("high")))


SANITY_RULES = (
    "low_above_high",
    "open_outside_range",
    "close_outside_range",
    "average_outside_range",
    "negative_amount",
    "zero_price_with_volume",
)


def sanity_rule_checks() -> list[tuple[str, Column]]:
    """(rule, condition) pairs; a rule is checked only when all its values are present."""
    amounts = ("volume", "notional", "numberOfTrades")
    return [
        ("low_above_high", _all_present("low", "high") & (F.col("low") > F.col("high"))),
        ("open_outside_range", _outside("open_price")),
        ("close_outside_range", _outside("close_price")),
        ("average_outside_range", _outside("average")),
        (
            "negative_amount",
            _all_present(*amounts) & reduce(lambda a, b: a | b, [F.col(c) < 0 for c in amounts]),
        ),
        (
            "zero_price_with_volume",
            _all_present("volume", *PRICES)
            & (F.col("volume") > 0)
            & reduce(lambda a, b: a | b, [F.col(c) == 0 for c in PRICES]),
        ),
    ]


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """One row per bar and broken rule; repeated rows repeat."""
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sanity_rule_checks()]),
        lambda r: r.isNotNull(),
    )
    return bars.select(*KEY, F.explode(broken).alias("rule"))


def average_consistency_check(bars: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Bars whose average is more than ``tolerance`` (relative) away from notional / volume."""
    implied = F.col("notional").cast("double") / F.col("volume").cast("double")
    checked = bars.where(
        (F.col("volume") > 0) & F.col("average").isNotNull() & F.col("notional").isNotNull()
    ).withColumn("implied_average", implied)
    return checked.where(
        F.abs(F.col("average").cast("double") - F.col("implied_average"))
        > F.lit(tolerance) * F.col("implied_average")
    ).select(*KEY[:3], "average", "implied_average")


def minute_coverage(bars: DataFrame) -> DataFrame:
    """Per (Ticker, date): rows, distinct minutes, first and last minute."""
    per_minute = bars.groupBy("Ticker", "date", "minute").agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("Ticker", "date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("minute").cast("bigint").alias("minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    )


def missing_session_minutes(bars: DataFrame) -> DataFrame:
    """Regular-session minutes for which a stored symbol-day has no bar."""
    days = bars.select("Ticker", "date").distinct()
    grid = days.select("Ticker", "date", F.explode(session_grid()).alias("minute"))
    present = bars.select(*KEY)
    return grid.join(present, on=list(KEY), how="left_anti")


def stale_symbols(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Active watchlist symbols: last stored date and days behind the store's latest date."""
    last = bars.groupBy("Ticker").agg(F.max("date").alias("last_date"))
    latest = last.select(F.max("last_date")).scalar()
    active = watchlist.where(F.col("active")).select("symbol")
    joined = active.join(last, active["symbol"] == last["Ticker"], "left")
    return joined.select(
        "symbol", "last_date", F.datediff(latest, F.col("last_date")).cast("int").alias("days_behind")
    )


def bar_corrections_audit(cleaned: DataFrame) -> DataFrame:
    """Keys delivered in two or more versions (distinct combinations of the nine values)."""
    # Both sets are bounded by how often one bar was delivered.
    return (
        cleaned.groupBy(*KEY)
        .agg(
            F.size(F.collect_set(F.struct(*VALUE_COLUMNS))).cast("bigint").alias("versions"),
            F.size(F.collect_set("delivery")).cast("bigint").alias("deliveries"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
        )
        .where(F.col("versions") >= 2)
    )


def compat_divergence(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Source keys present in the target whose delivered open_price differs from their low.

    These are exactly the keys on which the historical update rule (open_price from low) and
    the corrected rule store different open prices. ``batch`` should be materialized: a join
    copies the conditions it infers into whatever computes its input.
    """
    stored, _ = split_by_dates(target.select(*KEY), batch)
    matched = batch.join(stored, on=list(KEY), how="left_semi")
    return matched.where(~F.col("open_price").eqNullSafe(F.col("low"))).select(
        *KEY, F.col("open_price").alias("open_default"), F.col("low").alias("open_compat")
    )
