"""Cleaning of decoded bar records into the stored bar schema.

The steps, in order: tag each record with the requested symbol as ``Ticker`` and rename
``open``/``close``; parse ``date`` and ``minute`` strictly; coerce the eight measures from text
to doubles; fill null and NaN measures with 0 and a null label with ``'0'``; drop records whose
eight measures are all 0; round to the stored decimal types.

Every step is a column expression, so the whole chain is one narrow stage with no shuffle and
no Python. Input is the record frame of ``barflow.sources.responses.decode_records``: delivery, seq, symbol and the eleven feed fields as text.

Validation covers every record, including those later dropped as empty: a malformed date or
minute, an out-of-range or infinite measure, or over-long text fails the job; a null key fails
it only on a record that is kept. ``validate_records`` lists the reasons per record, and
``clean_records`` raises on the first invalid record, so the job fails before any output row
is produced.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import (
    decimal_text_to_double,
    fill_measure,
    is_finite_decimal_text,
    parse_feed_date,
    parse_feed_minute,
    to_stored_decimal,
)
from barflow.functions.rows import keep_rows
from barflow.schema import (
    BAR_COLUMNS,
    FEED_FIELDS,
    FEED_MEASURES,
    FEED_RENAMES,
    MAX_TEXT_LENGTH,
    STORED_TYPES,
)

POSITION = ("delivery", "seq")


def stored_name(feed_field: str) -> str:
    return FEED_RENAMES.get(feed_field, feed_field)


def tag_and_rename(records: DataFrame) -> DataFrame:
    """Ticker (the requested symbol, unchanged) first, then the feed fields under stored names.

    A record field called Ticker is never read, so the requested symbol always wins.
    """
    return records.select(
        *POSITION,
        F.col("symbol").alias("Ticker"),
        *[F.col(f).alias(stored_name(f)) for f in FEED_FIELDS],
    )


def _coerced(feed_field: str) -> Column:
    return decimal_text_to_double(F.col(feed_field))


# Cleaning runs in explicit stages over named columns. Each expensive expression (a regular
# expression, a parse, a cast) is computed once per record in the first stage; later stages
# only read its result. Dropping empty records uses ``keep_rows`` rather than a Filter, which
# Catalyst would push below those stages with the expressions copied into it.

_P = "_p_"  # prefix of the parsed columns of the first stage


def _parsed_stage(records: DataFrame) -> DataFrame:
    """Stage 1: the raw text plus parsed keys and coerced measures, each computed once."""
    return records.select(
        *POSITION,
        "symbol",
        F.col("date").alias(f"{_P}date_text"),
        F.col("minute").alias(f"{_P}minute_text"),
        F.col("label").alias(f"{_P}label_text"),
        parse_feed_date(F.col("date")).alias(f"{_P}date"),
        parse_feed_minute(F.col("minute")).alias(f"{_P}minute"),
        *[_coerced(f).alias(f"{_P}{stored_name(f)}") for f in FEED_MEASURES],
        *[F.col(f).alias(f"{_P}t_{stored_name(f)}") for f in FEED_MEASURES],
    )


_MEASURES = tuple(stored_name(f) for f in FEED_MEASURES)


def _written_decimal(measure: str) -> Column:
    """The written decimal value rounded half up to the stored type; null when out of range."""
    value = F.col(f"{_P}{measure}")
    absent = value.isNull() | F.isnan(value)
    dtype = STORED_TYPES[measure]
    return F.when(absent, F.lit(0).cast(dtype)).otherwise(F.col(f"{_P}t_{measure}").try_cast(dtype))


def _filled_stage(parsed: DataFrame, from_text: bool = True) -> DataFrame:
    """Stage 2: filled doubles, stored decimals and the filled label, each computed once.

    Decimals come from the written text, or with ``from_text`` off from the filled doubles.
    """
    filled = {m: fill_measure(F.col(f"{_P}{m}")) for m in _MEASURES}
    stored = {m: _written_decimal(m) if from_text else to_stored_decimal(filled[m], STORED_TYPES[m]) for m in _MEASURES}
    return parsed.select(
        *POSITION,
        "symbol",
        f"{_P}date_text",
        f"{_P}minute_text",
        f"{_P}date",
        f"{_P}minute",
        F.coalesce(F.col(f"{_P}label_text"), F.lit("0")).alias(f"{_P}label"),
        *[filled[m].alias(f"{_P}f_{m}") for m in _MEASURES],
        *[stored[m].alias(f"{_P}s_{m}") for m in _MEASURES],
    )


def _kept_condition() -> Column:
    return ~reduce(and_, [F.col(f"{_P}f_{m}") == 0 for m in _MEASURES])


def _validation_checks() -> list[tuple[str, Column]]:
    """(reason, condition) pairs over the stage-2 columns."""
    return [
        ("bad_date", F.col(f"{_P}date_text").isNotNull() & F.col(f"{_P}date").isNull()),
        ("bad_minute", F.col(f"{_P}minute_text").isNotNull() & F.col(f"{_P}minute").isNull()),
        (
            "null_key",
            (F.col("symbol").isNull() | F.col(f"{_P}date_text").isNull() | F.col(f"{_P}minute_text").isNull())
            & _kept_condition(),
        ),
        ("out_of_range", reduce(lambda a, b: a | b, [F.col(f"{_P}s_{m}").isNull() for m in _MEASURES])),
        (
            "too_long",
            (F.char_length("symbol") > MAX_TEXT_LENGTH) | (F.char_length(f"{_P}label") > MAX_TEXT_LENGTH),
        ),
    ]


def _invalid() -> Column:
    return reduce(lambda a, b: a | b, [cond for _, cond in _validation_checks()])


def _reasons() -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in _validation_checks()]), lambda r: r.isNotNull())


def validate_records(records: DataFrame) -> DataFrame:
    """One row per offending record and reason: delivery, seq, symbol, reason."""
    staged = _filled_stage(_parsed_stage(records)).withColumn("_bad", _invalid())
    offending = keep_rows(staged, "_bad")
    return offending.select(*POSITION, "symbol", F.explode(_reasons()).alias("reason"))


def _fail_on_invalid(reasons: Column) -> Column:
    message = F.concat(
        F.lit("invalid bar record: delivery "),
        F.col("delivery").cast("string"),
        F.lit(" seq "),
        F.col("seq").cast("string"),
        F.lit(": "),
        F.array_join(reasons, ","),
    )
    return F.raise_error(message)


def parse_keys(records: DataFrame) -> DataFrame:
    """delivery, seq, parsed date and HH:mm:ss minute; fails on any malformed non-null text."""
    parsed = _parsed_stage(records)
    bad = (F.col(f"{_P}date_text").isNotNull() & F.col(f"{_P}date").isNull()) | (
        F.col(f"{_P}minute_text").isNotNull() & F.col(f"{_P}minute").isNull()
    )
    message = F.concat(
        F.lit("malformed date or minute: delivery "),
        F.col("delivery").cast("string"),
        F.lit(" seq "),
        F.col("seq").cast("string"),
    )
    fail = F.raise_error(message)
    return parsed.select(
        *POSITION,
        F.when(bad, fail).otherwise(F.col(f"{_P}date")).alias("date"),
        F.when(bad, fail).otherwise(F.col(f"{_P}minute")).alias("minute"),
    )


def coerce_measures(records: DataFrame) -> DataFrame:
    """The eight measures as doubles under stored names; text that is not a number is null."""
    return records.select(*POSITION, *[_coerced(f).alias(stored_name(f)) for f in FEED_MEASURES])


def fill_nulls(records: DataFrame) -> DataFrame:
    """Label with null as '0' and the eight measures with null and NaN as 0."""
    staged = _filled_stage(_parsed_stage(records))
    return staged.select(
        *POSITION,
        F.col(f"{_P}label").alias("label"),
        *[F.col(f"{_P}f_{m}").alias(m) for m in _MEASURES],
    )


def drop_empty_bars(records: DataFrame) -> DataFrame:
    """Filled records except those whose eight measures are all 0."""
    filled = fill_nulls(records)
    measures = [stored_name(f) for f in FEED_MEASURES]
    kept = ~reduce(and_, [F.col(m) == 0 for m in measures])
    return filled.where(kept)


def clean_records(records: DataFrame, keep_position: bool = False, from_text: bool = True) -> DataFrame:
    """Records to stored bars: tag, rename, parse, coerce, fill, drop empty, round.

    Every output column carries the validation check: the first invalid record raises, so no
    output is produced when any record fails validation, including records later dropped as
    empty. Because the check sits in the columns themselves, a predicate that the optimizer
    moves below this step (such as an inferred ``isnotnull`` on a key before a join) still
    evaluates it and no invalid record can be dropped silently. With ``keep_position`` the
    result also carries delivery and seq. Values are rounded from the written text, or with
    ``from_text`` off from their doubles.
    """
    invalid = _invalid()
    fail = _fail_on_invalid(_reasons())

    def checked(value: Column) -> Column:
        return F.when(invalid, fail).otherwise(value)

    outputs = [
        ("Ticker", F.col("symbol")),
        ("date", F.col(f"{_P}date")),
        ("minute", F.col(f"{_P}minute")),
        ("label", F.col(f"{_P}label")),
    ] + [(m, F.col(f"{_P}s_{m}")) for m in _MEASURES]
    staged = _filled_stage(_parsed_stage(records), from_text).select(
        *POSITION,
        *[checked(v).alias(name) for name, v in outputs],
        checked(_kept_condition()).alias("_keep"),
    )
    kept = keep_rows(staged, "_keep")
    position = list(POSITION) if keep_position else []
    return kept.select(*position, *[name for name, _ in outputs])


def conform_schema(records: DataFrame) -> DataFrame:
    """Kept records with delivery and seq, their doubles rounded to the stored types (fails as
    clean_records)."""
    return clean_records(records, keep_position=True, from_text=False)


def coercion_quarantine(records: DataFrame) -> DataFrame:
    """Every delivered measure whose non-null text is not a finite decimal number.

    These are the values coercion turns into null and filling stores as 0: 'NaN', empty text,
    'n/a', '-', infinities and the like. One row per record and field, in feed naming.
    """
    flagged = [
        F.when(
            F.col(f).isNotNull() & ~is_finite_decimal_text(F.col(f)),
            F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")),
        )
        for f in FEED_MEASURES
    ]
    bad = F.filter(F.array(*flagged), lambda x: x.isNotNull())
    return records.select(*POSITION, "symbol", F.explode(bad).alias("q")).select(
        *POSITION, "q.field", "symbol", "q.raw_value"
    )
