"""Upsert of a bar batch into a bar table on (Ticker, date, minute).

Semantics follow a SQL ``MERGE`` with plain equality on the key:

* a target row whose key equals a source key takes the source's non-key values, whatever they
  hold (a source 0 or null overwrites a real value); repeated target rows are each updated;
* a source row that matches no target row is inserted unchanged;
* every other target row stays as it is; nothing is deleted;
* a null key part never matches, so such source rows are always inserted.

The source must hold each key at most once, otherwise the update is ambiguous and the merge
fails. ``updates`` maps a target column to the source column it takes on a match; the default
maps every non-key column to itself. ``COMPAT_UPDATES`` reproduces the historical update rule
that set ``open_price`` from the delivered ``low``.

A source touches few of the dates of a long history. Only target rows of those dates are joined;
the others pass through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.schema import BAR_COLUMNS, KEY, VALUE_COLUMNS

DEFAULT_UPDATES: Mapping[str, str] = {c: c for c in VALUE_COLUMNS}

# Historical update rule: a matched row's open_price was set from the source's low.
COMPAT_UPDATES: Mapping[str, str] = {**DEFAULT_UPDATES, "open_price": "low"}


class DuplicateSourceKeyError(ValueError):
    """The merge source holds a key more than once."""


def duplicate_keys(source: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys held by two or more source rows, with their number of copies.

    Keys with a null part are grouped like any other value.
    """
    return (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def staging_key_check(source: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys that make a staged upsert ambiguous or impossible, with their number of copies.

    A key held by two or more rows is reported, and so is every key with a null part, even
    when it occurs once: the staged upsert refuses both.
    """
    null_part = F.col(keys[0]).isNull()
    for k in keys[1:]:
        null_part = null_part | F.col(k).isNull()
    return (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(null_part).alias("_null_part"))
        .where((F.col("copies") > 1) | F.col("_null_part"))
        .select(*keys, "copies")
    )


def assert_unique_keys(source: DataFrame, keys: Sequence[str] = KEY) -> None:
    """Raise ``DuplicateSourceKeyError`` if any key occurs twice (one aggregation job)."""
    found = duplicate_keys(source, keys).take(1)
    if found:
        row = found[0]
        shown = ", ".join(f"{k}={row[k]!r}" for k in keys)
        raise DuplicateSourceKeyError(
            f"merge source holds key ({shown}) {row['copies']} times; the update is ambiguous"
        )


def split_by_dates(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Target rows on the dates of ``source``, and all others (those without a date included).

    Collects the source's distinct dates, which the calendar bounds.
    """
    dates = [r["date"] for r in source.select("date").distinct().collect() if r["date"] is not None]
    touched = F.coalesce(F.col("date").isin(dates), F.lit(False))
    return target.where(F.col("date").isin(dates)), target.where(~touched)


def _marked(df: DataFrame, marker: str) -> DataFrame:
    return df.select(*BAR_COLUMNS, F.lit(True).alias(marker))


def _pick(column: str, updates: Mapping[str, str]) -> Column:
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    source_value = F.col(f"s.{updates[column]}") if column in updates else F.col(f"t.{column}")
    return (
        F.when(matched, source_value)
        .when(F.col("_in_s").isNotNull(), F.col(f"s.{column}"))
        .otherwise(F.col(f"t.{column}"))
        .alias(column)
    )


def merged_with_markers(
    target: DataFrame,
    source: DataFrame,
    updates: Mapping[str, str] = DEFAULT_UPDATES,
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Full outer join of target and source with the merged bar columns and two markers.

    ``_in_t`` / ``_in_s`` are true where the row has a target / source side. One join and one
    shuffle per side produce updated, inserted and untouched rows together.
    """
    joined = _marked(target, "_in_t").alias("t").join(
        _marked(source, "_in_s").alias("s"), on=list(keys), how="full_outer"
    )
    values = [c for c in BAR_COLUMNS if c not in keys]
    return joined.select(
        *keys, *[_pick(c, updates) for c in values], F.col("_in_t"), F.col("_in_s")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    updates: Mapping[str, str] = DEFAULT_UPDATES,
    keys: Sequence[str] = KEY,
    validate: bool = True,
) -> DataFrame:
    """The target after merging the source: updated, inserted and untouched rows."""
    if validate:
        assert_unique_keys(source, keys)
    touched, rest = split_by_dates(target, source)
    merged = merged_with_markers(touched, source, updates, keys).select(*BAR_COLUMNS)
    return merged.unionByName(rest.select(*BAR_COLUMNS))


def update_matched(
    target: DataFrame,
    source: DataFrame,
    updates: Mapping[str, str] = DEFAULT_UPDATES,
    keys: Sequence[str] = KEY,
    validate: bool = True,
) -> DataFrame:
    """Only the target rows that match a source key, after taking the source values."""
    if validate:
        assert_unique_keys(source, keys)
    touched, _ = split_by_dates(target, source)
    joined = touched.alias("t").join(source.alias("s"), on=list(keys), how="inner")
    values = [c for c in BAR_COLUMNS if c not in keys]
    return joined.select(
        *keys,
        *[
            (F.col(f"s.{updates[c]}") if c in updates else F.col(f"t.{c}")).alias(c)
            for c in values
        ],
    )


def insert_unmatched(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Every target row plus the source rows whose key the target lacks; nothing is updated."""
    touched, _ = split_by_dates(target, source)
    new_rows = source.join(touched.select(*keys), on=list(keys), how="left_anti")
    return target.select(*BAR_COLUMNS).unionByName(new_rows.select(*BAR_COLUMNS))


def change_summary(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per date: target rows updated, source rows inserted, target rows left untouched.

    Counts are of rows, as defined by key equality, so they stay well defined even when the
    source repeats a key: source keys are first reduced to (key, copies).
    """
    source_keys = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    touched, rest = split_by_dates(target.select(*keys, F.lit(True).alias("_in_t")), source)
    joined = touched.join(source_keys, on=list(keys), how="full_outer").unionByName(rest, allowMissingColumns=True)
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_copies").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return joined.groupBy("date").agg(
        total(F.when(in_t & in_s, 1).otherwise(0)).alias("updated_rows"),
        total(F.when(in_s & ~in_t, F.col("_copies")).otherwise(0)).alias("inserted_rows"),
        total(F.when(in_t & ~in_s, 1).otherwise(0)).alias("untouched_rows"),
    )


def row_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """(change, the bar columns): what an upsert of ``source`` adds to ``target`` or alters in it.

    A source row that matches no target row gives one row, ``insert``. A target row that gets
    another value in any column, null included, gives two, ``before`` and ``after``; copies of a
    row each give their own. Taking the ``before`` rows from the target and adding the others
    gives the merged table. ``target`` need only hold the dates of ``source``.
    """
    joined = _marked(target, "_in_t").alias("t").join(source.select(*BAR_COLUMNS).alias("s"), on=list(KEY), how="right")

    def change(kind: str, side: str) -> Column:
        return F.struct(F.lit(kind).alias("change"), *(F.col(f"{side}.{c}").alias(c) for c in VALUE_COLUMNS))

    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    changes = F.when(F.col("_in_t").isNull(), F.array(change("insert", "s"))).when(
        ~same, F.array(change("before", "t"), change("after", "s"))
    )
    return joined.select(*KEY, F.inline(changes)).select("change", *BAR_COLUMNS)
